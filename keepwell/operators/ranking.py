"""Exact row numbers for groups of any size.

A window function processes each group in a single task. To handle skew, large groups are instead split into
range partitions of roughly equal size; rows are numbered per partition and offset by the preceding row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepwell.runtime import materialize, shuffle_partitions

RANGE_PARTITION_ID = "_slice"


def row_index_in_partition() -> Column:
    """Return the 0-based row index within each partition: the low 33 bits of ``monotonically_increasing_id``."""
    return F.monotonically_increasing_id().bitwiseAND(2**33 - 1)


def with_range_partition_id(
    frame: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Range-partition the rows by ``order_by`` and add the ``RANGE_PARTITION_ID`` column.

    Spark resamples the range boundaries on every execution, so materialize the result before reusing it.
    """
    return frame.repartitionByRange(*order_by).withColumn(
        RANGE_PARTITION_ID, F.spark_partition_id()
    )


def exclusive_running_sum(
    value: str | Column, keys: Sequence[str], order_by: Sequence[str | Column]
) -> Column:
    """Sum ``value`` over a group's preceding rows (0 for the first row). Use only for groups of bounded size."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))


def with_row_number(
    frame: DataFrame,
    output_col: str,
    order_by: Sequence[str | Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based bigint row number within each group; ``order_by`` must break all ties.

    Groups no larger than the average shuffle partition use a regular window. Larger ones are range-partitioned.
    """
    if not keys:
        return _with_global_row_number(frame, output_col, order_by)
    group_key = F.struct(*keys).alias("_group")
    avg_partition_size = frame.count() / shuffle_partitions(frame.sparkSession)
    # There are always fewer skewed groups than shuffle partitions, which bounds this window and the broadcast.
    skewed_groups = materialize(
        frame.groupBy(*keys)
        .count()
        .filter(F.col("count") > avg_partition_size)
        .select(group_key, exclusive_running_sum("count", [], keys).alias("_before"))
    )
    window_row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("bigint")
    )
    if skewed_groups.isEmpty():
        return frame.withColumn(output_col, window_row_number)
    with_offsets = (
        frame.select("*", group_key)
        .join(F.broadcast(skewed_groups), "_group", "left")
        .drop("_group")
    )
    skewed_rows = _with_global_row_number(
        with_offsets.filter(F.isnotnull("_before")), output_col, [*keys, *order_by]
    )
    return (
        with_offsets.filter(F.isnull("_before"))
        .withColumn(output_col, window_row_number)
        .unionByName(
            skewed_rows.withColumn(output_col, F.col(output_col) - F.col("_before"))
        )
        .drop("_before")
    )


def _with_global_row_number(
    frame: DataFrame, output_col: str, order_by: Sequence[str | Column]
) -> DataFrame:
    partitioned = materialize(
        with_range_partition_id(frame, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, row_index_in_partition())
    )
    # The window and the broadcast hold only one row per range partition.
    offsets = (
        partitioned.groupBy(RANGE_PARTITION_ID)
        .count()
        .select(
            RANGE_PARTITION_ID,
            (exclusive_running_sum("count", [], [RANGE_PARTITION_ID]) + 1).alias(
                "_start"
            ),
        )
    )
    return partitioned.join(F.broadcast(offsets), RANGE_PARTITION_ID).select(
        *frame.columns, (F.col(output_col) + F.col("_start")).alias(output_col)
    )
