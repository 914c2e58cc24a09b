"""Structured Streaming jobs.

No job sets a watermark, so late data is never dropped. Writes are idempotent, so a replayed micro-batch
creates no duplicates and the stored result is independent of restarts and batch boundaries.
"""
