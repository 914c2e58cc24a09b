"""Job settings and JSON config loading."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from pathlib import Path

from keepwell.errors import MissingInputError, SettingsError

DEFAULT_SEED = 42
# About 25 MB in a task's closure. A model of 1,000 trees of depth five has at most 63,000 nodes.
MAX_MODEL_NODES = 500_000


def parse_utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


@dataclass(frozen=True)
class FeatureDates:
    """Reference dates used to build a feature table.

    ``cutoff`` is only used to compute tenures: later payments and usage are still included. Usage is aggregated
    from ``usage_start``, and the recent usage window begins at ``recent_start``.
    """

    cutoff: date = date(2017, 3, 31)
    usage_start: date = date(2016, 12, 1)
    recent_start: date = date(2017, 3, 1)

    @classmethod
    def ending_on(cls, cutoff: date) -> FeatureDates:
        """Start the recent window on the first of the cutoff month, and the usage window three months earlier."""
        year, month = divmod(cutoff.year * 12 + cutoff.month - 1 - 3, 12)
        return cls(
            cutoff,
            usage_start=date(year, month + 1, 1),
            recent_start=cutoff.replace(day=1),
        )


@dataclass(frozen=True)
class UsageSample:
    """Restricts usage aggregation to a random ``fraction`` of the labelled subscribers."""

    fraction: float = 0.1
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for the churn classifier. Each boosting round adds one tree.

    Training stops ``patience`` rounds after the lowest holdout loss, or at ``max_trees``. By default, ``tasks`` is
    derived from the data size and cluster parallelism. Rows are sampled per task, so set it explicitly to get
    reproducible trees across cluster sizes.
    """

    learning_rate: float = 0.05
    max_depth: int = 5
    input_fraction: float = 0.9
    row_fraction: float = 0.8
    max_trees: int = 1000
    patience: int = 50
    min_leaf_rows: int = 20
    max_bins: int = 255
    tasks: int | None = None
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if min(self.max_trees, self.patience) < 1:
            raise ValueError("max_trees and patience must be at least 1")
        if not 0 < self.learning_rate <= 1:
            raise ValueError("learning_rate must lie in (0, 1], or a round overshoots")


@dataclass(frozen=True)
class RawLayout:
    """Location and format of the raw tables.

    Each table is the file, directory or glob ``files[name]`` under ``folder``, defaulting to ``<name>.<format>``.
    ``stored_names`` maps declared column names to source column names where they differ, e.g.
    ``{"log_date": "date"}``. ``extra_columns`` declares additional member or label columns, e.g.
    ``{"members": "devices int"}``; the feature build passes them through, and numeric ones become model features.
    List a table in ``multiline`` only if its quoted CSV fields contain line breaks, as this makes its files
    non-splittable. Files delivered up to ``exported_at`` are already in these tables and are not merged again.
    """

    folder: str
    format: str = "parquet"
    files: Mapping[str, str] = field(default_factory=dict)
    stored_names: Mapping[str, str] = field(default_factory=dict)
    extra_columns: Mapping[str, str] = field(default_factory=dict)
    multiline: Collection[str] = ()
    exported_at: str | None = None

    def __post_init__(self) -> None:
        if self.format not in ("parquet", "csv"):
            raise ValueError(f"format must be 'parquet' or 'csv', not {self.format!r}")
        if isinstance(self.multiline, bool | str):
            raise ValueError("multiline must be a list of table names")
        if self.exported_at is not None:
            parse_utc_timestamp(self.exported_at)

    def path(self, table: str) -> str:
        """Return the path of a raw table."""
        name = self.files.get(table, f"{table}.{self.format}")
        return f"{self.folder.rstrip('/')}/{name}"


@dataclass(frozen=True)
class Settings:
    """Job configuration: inputs, output directory, parameters and ``spark`` properties.

    ``published`` maps outputs such as ``features`` or ``scores`` to their own paths outside the workspace.
    Every executor holds the full model, so models exceeding ``max_model_nodes`` nodes are not saved or loaded.
    """

    raw: RawLayout
    workspace: str
    dates: FeatureDates = FeatureDates()
    boosting: BoostingParams = BoostingParams()
    usage_sample: UsageSample | None = None
    published: Mapping[str, str] = field(default_factory=dict)
    max_model_nodes: int = MAX_MODEL_NODES
    spark: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse settings from JSON. Only ``raw`` and ``workspace`` are required; unknown keys are rejected."""
        config = json.loads(text)
        section_factories = {
            "raw": RawLayout,
            "dates": lambda **dates: FeatureDates(
                **{k: date.fromisoformat(v) for k, v in dates.items()}
            ),
            "boosting": BoostingParams,
            "usage_sample": UsageSample,
        }
        for section, factory in section_factories.items():
            if config.get(section) is not None:
                config[section] = factory(**config[section])
        return cls(**config)

    @classmethod
    def from_file(cls, path: str | Path) -> Settings:
        """Read settings from a JSON file on the machine that submits the job."""
        if not Path(path).is_file():
            raise MissingInputError(f"There is no settings file at {path}")
        try:
            return cls.from_json(Path(path).read_text(encoding="utf-8"))
        except (TypeError, ValueError) as error:
            raise SettingsError(f"{path} is not valid: {error}") from error
