"""General-purpose DataFrame helpers shared by the other operators."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwell.functions.dates import as_date
from keepwell.schemas import KEY, UNKNOWN

# A function that returns a column by name, like ``F.col``.
ColumnReader = Callable[[str], Column]


def masked_column_reader(condition: Column) -> ColumnReader:
    """Return a column reader that gives null for rows that fail ``condition``, so aggregates skip them."""
    return lambda name: F.when(condition, F.col(name))


def parse_dates(frame: DataFrame, *names: str) -> DataFrame:
    """Parse ``yyyyMMdd`` columns as dates; invalid dates become null."""
    return frame.withColumns({name: as_date(frame, name) for name in names})


def fill_unknown(frame: DataFrame, *names: str) -> DataFrame:
    """Replace nulls in the named string columns with ``unknown``."""
    return frame.fillna(UNKNOWN, list(names))


def fill_numeric(frame: DataFrame) -> DataFrame:
    """Replace null and NaN with 0 in every numeric column, leaving other columns unchanged."""
    return frame.fillna(0)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), frames)


def filter_to_users(frame: DataFrame, users: DataFrame) -> DataFrame:
    """Keep the rows whose subscriber key appears in ``users``.

    Intended for tables with few rows per subscriber. Aggregate raw logs first to avoid skew from hot keys.
    """
    return frame.join(users.select(KEY), KEY, "left_semi").select(*frame.columns)


def get_latest_per_key(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, with nulls sorting lowest.

    Uses an aggregate rather than a window, so each task reduces to one row per key before the shuffle.
    """
    value_cols = [name for name in frame.columns if name not in (*keys, *order_by)]
    latest_df = frame.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*frame.columns)


def evaluate_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Spark pushes a later filter through a plain projection by inlining the projected expressions, once per
    reference. A generator blocks this predicate pushdown, so the columns are emitted by a single-row generator.
    """
    row = F.struct(*(column.alias(name) for name, column in columns.items()))
    return frame.select("*", F.inline(F.array(row)))
