"""Entry point for ``python -m keepwell`` and spark-submit."""

from keepwell.cli import main

raise SystemExit(main())
