"""Builders for small test tables and models. All keys and values are synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keepwell.models.trees import Ensemble, Node
from keepwell.runtime import create_local_df
from keepwell.schemas import (
    AGE_GROUP,
    AGE_LEVELS,
    DOUBLE,
    LABELS,
    STRING,
    TABLE_SCHEMAS,
    schema,
)


def _as_dicts(
    row_schema: StructType, rows: Iterable[Sequence | Mapping]
) -> list[Mapping]:
    return [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(row_schema.names, row, strict=True))
        )
        for row in rows
    ]


def make_df(
    spark: SparkSession,
    row_schema: StructType | str,
    rows: Iterable[Sequence | Mapping],
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    row_schema = (
        StructType.fromDDL(row_schema) if isinstance(row_schema, str) else row_schema
    )
    return create_local_df(spark, _as_dicts(row_schema, rows), row_schema)


def add_file(
    data_dir: Path, table: str, rows: Iterable[Sequence | Mapping] | pa.Table
) -> None:
    """Atomically add a Parquet file to a raw table, so a running stream never reads a partial file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            _as_dicts(TABLE_SCHEMAS[table], rows), to_arrow_schema(TABLE_SCHEMAS[table])
        )
    file_name = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(rows, table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    values = (df.select(*columns) if columns else df).toArrow().to_pydict().values()
    return sorted(
        zip(*values), key=lambda row: [(value is not None, value) for value in row]
    )


def april_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2017, 4, day, hour, tzinfo=UTC)


def leaf(value: float, cover: int) -> Node:
    return Node(value=value, cover=cover)


def split(
    feature: str, condition: float | tuple[int, ...], left: Node, right: Node
) -> Node:
    rule = (
        {"left_codes": condition}
        if isinstance(condition, tuple)
        else {"threshold": float(condition)}
    )
    return Node(
        feature=feature, left=left, right=right, cover=left.cover + right.cover, **rule
    )


TWO_TREE_MODEL = Ensemble(
    ("last_is_cancel", "last_is_auto_renew", "tenure_days"),
    (
        split(
            "last_is_cancel",
            0.5,
            split("last_is_auto_renew", 0.5, leaf(-0.25, 23), leaf(-2.0, 56)),
            leaf(1.5, 18),
        ),
        split(
            "tenure_days",
            1000,
            leaf(0.25, 26),
            split("last_is_auto_renew", 0.5, leaf(0.125, 22), leaf(-0.5, 49)),
        ),
    ),
)


def constant_model(log_odds: float) -> Ensemble:
    return Ensemble(("bd",), (leaf(log_odds, 1),))


def random_model(seed: int, features: Sequence[str], num_trees: int = 4) -> Ensemble:
    """Generate unbalanced trees that reuse features along a path, plus a single-leaf tree and an unused feature."""
    rng = random.Random(seed)

    def grow(num_leaves: int) -> Node:
        if num_leaves == 1:
            return leaf(rng.uniform(-1, 1), rng.randint(1, 200))
        name = rng.choice(features)
        num_left = rng.choice([1, num_leaves // 2, num_leaves - 1])
        codes = tuple(sorted(rng.sample(range(len(AGE_LEVELS)), 2)))
        return split(
            name,
            codes if name == AGE_GROUP else rng.randint(0, 3),
            grow(num_left),
            grow(num_leaves - num_left),
        )

    return Ensemble(
        (*features, "unused"),
        (*(grow(rng.randint(2, 16)) for _ in range(num_trees)), leaf(0.125, 9)),
    )


def random_features(
    spark: SparkSession, seed: int, features: Sequence[str], num_rows: int
) -> DataFrame:
    """Generate labelled rows whose values are often null or exactly on the split thresholds of ``random_model``."""
    rng = random.Random(seed)

    def sample(name: str) -> str | float | None:
        return rng.choice(
            [*AGE_LEVELS, None]
            if name == AGE_GROUP
            else [-1.0, 0.0, 1.0, 1.5, 2.0, 3.0, 9.0, None]
        )

    row_schema = schema(
        LABELS, **{name: STRING if name == AGE_GROUP else DOUBLE for name in features}
    )
    return make_df(
        spark,
        row_schema,
        [
            (f"s{n:03d}", rng.randint(0, 1), *map(sample, features))
            for n in range(num_rows)
        ],
    )
