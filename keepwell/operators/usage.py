"""Listening totals per subscriber.

The usage log is by far the largest input. It is scanned once and aggregated map-side, so only one row per
subscriber and task is shuffled, even for heavily skewed accounts.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwell.functions.cleaning import clip_seconds
from keepwell.functions.dates import is_on_or_after
from keepwell.operators.frames import ColumnReader, parse_dates, union_all
from keepwell.schemas import KEY, PLAY_COUNTS
from keepwell.settings import FeatureDates

SUMMED_COLUMNS = (*PLAY_COUNTS, "total_secs")
# Usage features that can be summed across log batches.
ADDITIVE_FEATURES = (*(f"{name}_sum" for name in SUMMED_COLUMNS), "recent_total_secs")


def usage_since(logs: DataFrame, start: date) -> DataFrame:
    """Keep usage rows with a key and a valid date on or after ``start``, and parse ``log_date``."""
    valid_logs = logs.filter(
        F.col(KEY).isNotNull() & is_on_or_after(logs, "log_date", start)
    )
    return parse_dates(valid_logs, "log_date")


def cap_usage_seconds(logs: DataFrame) -> DataFrame:
    """Clip each row's ``total_secs`` to between 0 and 24 hours."""
    return logs.withColumn("total_secs", clip_seconds(F.col("total_secs")))


def _sum_or_zero(value: str | Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def _total_aggregates(read_column: ColumnReader = F.col) -> list[Column]:
    return [
        _sum_or_zero(read_column(name)).alias(f"{name}_sum") for name in SUMMED_COLUMNS
    ]


def usage_aggregates(
    recent_start: date, read_column: ColumnReader = F.col
) -> list[Column]:
    """Return aggregates for usage totals and recent seconds, read via ``read_column``. Expects parsed dates."""
    recent_secs = F.when(F.col("log_date") >= recent_start, read_column("total_secs"))
    return [
        *_total_aggregates(read_column),
        _sum_or_zero(recent_secs).alias("recent_total_secs"),
    ]


def usage_totals(logs: DataFrame) -> DataFrame:
    """Sum play counts and seconds per subscriber. Duplicate rows are included."""
    return logs.groupBy(KEY).agg(*_total_aggregates())


def recent_usage(logs: DataFrame, recent_start: date) -> DataFrame:
    """Compute ``recent_total_secs`` for subscribers with usage on or after ``recent_start``."""
    return (
        usage_since(logs, recent_start)
        .groupBy(KEY)
        .agg(_sum_or_zero("total_secs").alias("recent_total_secs"))
    )


def usage_summary(logs: DataFrame, recent_start: date) -> DataFrame:
    """Compute usage totals and recent seconds in a single aggregation to avoid a join. Expects parsed dates."""
    return logs.groupBy(KEY).agg(*usage_aggregates(recent_start))


def recent_usage_ratio(summary: DataFrame) -> DataFrame:
    """Add ``recent_secs_ratio``: recent seconds divided by total seconds, or 0 if the total is 0."""
    ratio = F.try_divide("recent_total_secs", "total_secs_sum")
    return summary.withColumn("recent_secs_ratio", F.coalesce(ratio, F.lit(0.0)))


def usage_features(logs: DataFrame, dates: FeatureDates) -> DataFrame:
    """Compute the nine usage features per subscriber with valid, in-range usage. ``logs`` may be a stream."""
    return (
        logs.transform(usage_since, dates.usage_start)
        .transform(cap_usage_seconds)
        .transform(usage_summary, dates.recent_start)
        .transform(recent_usage_ratio)
    )


def merge_usage_partials(*partials: DataFrame) -> DataFrame:
    """Merge partial usage features from separate log batches into overall features per subscriber."""
    combined = union_all(
        partial.select(KEY, *ADDITIVE_FEATURES) for partial in partials
    )
    return recent_usage_ratio(
        combined.groupBy(KEY).agg(
            *(_sum_or_zero(name).alias(name) for name in ADDITIVE_FEATURES)
        )
    )
