"""Random samples, holdouts and folds of exact size that do not depend on row order or partitioning.

Each subscriber gets a sort key: a hash of their key, the seed and a per-operation salt. Selecting the first n
rows then means "sort key at most the n-th smallest". That threshold is found in two passes over a few columns
and applied as a plain comparison, so the table being split is never shuffled or sorted. Keys must be unique.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepwell.schemas import KEY, LABEL
from keepwell.settings import DEFAULT_SEED

IN_SAMPLE = "in_sample"
IS_VALID = "is_valid"
FOLD = "fold"

CLASSES = (0, 1)
# Hashes are bucketed by their leading bits; only buckets that contain a requested rank are sorted.
BUCKET_BITS = 12

# Maps class sizes to the ranks after which each class is divided into consecutive splits.
CutRanks = Callable[[Mapping[int, int]], Mapping[int, Sequence[int]]]


def _binary_label(label: str) -> Column:
    return F.when(F.col(label) == 1, 1).otherwise(0)


def _exact_fraction(fraction: float) -> Fraction:
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction must lie between 0 and 1, not {fraction}")
    return Fraction(str(fraction))


def _split_index(
    frame: DataFrame, group: Column, salt: str, seed: int, cut_ranks: CutRanks
) -> Column:
    """Return an expression for each row's 0-based split index when its group is divided at ``cut_ranks``."""
    key_hash = F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}:{seed}"), KEY), 1)
    bucket = F.shiftright(key_hash, 63 - BUCKET_BITS).cast("int")
    hashed_df = frame.select(
        group.alias("group"), bucket.alias("bucket"), key_hash.alias("draw"), KEY
    )

    counts = np.zeros((len(CLASSES), 2**BUCKET_BITS), dtype=np.int64)
    for group_id, bucket_id, row_count in (
        hashed_df.groupBy("group", "bucket").count().collect()
    ):
        counts[group_id, bucket_id] = row_count
    ranks = cut_ranks({group_id: int(counts[group_id].sum()) for group_id in CLASSES})

    positions = {}
    for group_id, group_ranks in ranks.items():
        for rank in filter(None, group_ranks):
            bucket_id = int(np.searchsorted(counts[group_id].cumsum(), rank))
            positions[group_id, rank] = (
                group_id,
                bucket_id,
                rank - int(counts[group_id, :bucket_id].sum()),
            )
    thresholds = _sort_keys_at_positions(hashed_df, set(positions.values()))

    sort_key = F.struct(key_hash.alias("draw"), F.col(KEY))
    split_index = F.lit(0)
    for group_id, group_ranks in ranks.items():
        for rank in group_ranks:
            above_threshold = (
                sort_key > thresholds[positions[group_id, rank]]
                if rank
                else F.lit(True)
            )
            split_index += ((group == group_id) & above_threshold).cast("int")
    return split_index


def _sort_keys_at_positions(
    hashed_df: DataFrame, places: set[tuple[int, int, int]]
) -> dict[tuple[int, int, int], Column]:
    """Return the sort key, as a literal, at each (group, bucket, 1-based position) in ``places``."""
    if not places:
        return {}
    row_number = F.row_number().over(
        Window.partitionBy("group", "bucket").orderBy("draw", KEY)
    )
    matched_df = (
        hashed_df.filter(F.col("bucket").isin([bucket for _, bucket, _ in places]))
        .select(F.array("group", "bucket", row_number).alias("place"), "draw", KEY)
        .filter(F.col("place").isin([F.lit(list(position)) for position in places]))
    )
    return {
        tuple(position): F.struct(
            F.lit(key_hash).cast("bigint").alias("draw"), F.lit(key).alias(KEY)
        )
        for position, key_hash, key in matched_df.collect()
    }


def sample_predicate(
    labels: DataFrame, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> Column:
    """Return a key predicate matching exactly ``fraction`` of ``labels``, with the count rounded half to even.

    It can filter any other table with the same key, such as the usage log, without a join.
    """
    ratio = _exact_fraction(fraction)
    return (
        _split_index(
            labels,
            F.lit(0),
            "sample",
            seed,
            lambda sizes: {0: [round(ratio * sizes[0])]},
        )
        == 0
    )


def sample_users(
    labels: DataFrame, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``in_sample``, true for a random ``fraction`` of the subscribers."""
    return labels.withColumn(IN_SAMPLE, sample_predicate(labels, fraction, seed))


def stratified_split(
    frame: DataFrame, holdout: float = 0.2, seed: int = DEFAULT_SEED, label: str = LABEL
) -> DataFrame:
    """Add ``is_valid``, true for a ``holdout`` fraction of the rows (rounded up), stratified by class."""
    ratio = _exact_fraction(holdout)

    def allocate_holdout(sizes: Mapping[int, int]) -> dict[int, list[int]]:
        row_count = sum(sizes.values())
        holdout_size = math.ceil(ratio * row_count)
        # With two classes, rounding one allocation gives the extra row to the class with the larger remainder.
        churners = round(Fraction(holdout_size * sizes[1], row_count or 1))
        return {0: [holdout_size - churners], 1: [churners]}

    return frame.withColumn(
        IS_VALID,
        _split_index(frame, _binary_label(label), "holdout", seed, allocate_holdout)
        == 0,
    )


def stratified_folds(
    frame: DataFrame, folds: int = 5, seed: int = DEFAULT_SEED, label: str = LABEL
) -> DataFrame:
    """Add a 1-based ``fold`` column. Fold sizes differ by at most one, within each class and in total."""
    if folds < 2:
        raise ValueError(f"At least two folds are needed, not {folds}")

    def get_fold_boundaries(sizes: Mapping[int, int]) -> dict[int, list[int]]:
        boundaries, offset = {}, 0
        for group_id, row_count in sizes.items():
            # Assign the remainder round-robin, continuing from the fold where the previous class stopped.
            base_size, remainder = divmod(row_count, folds)
            fold_sizes = [
                base_size + ((fold - offset) % folds < remainder)
                for fold in range(folds)
            ]
            boundaries[group_id] = list(accumulate(fold_sizes[:-1]))
            offset += remainder
        return boundaries

    return frame.withColumn(
        FOLD,
        _split_index(frame, _binary_label(label), "folds", seed, get_fold_boundaries)
        + 1,
    )


def class_sizes(frame: DataFrame, label: str = LABEL) -> tuple[int, int]:
    """Return the counts of non-churners and churners."""
    row_count, churners = frame.agg(F.count("*"), F.count_if(F.col(label) == 1)).first()
    return row_count - churners, churners


def balancing_weights(
    non_churners: int, churners: int, label: str = LABEL
) -> dict[str, Column]:
    """Return expressions for ``class_rows`` and a ``weight`` that scales each class to the majority class size."""
    class_rows = (
        F.when(F.col(label) == 1, churners).otherwise(non_churners).cast("bigint")
    )
    return {
        "class_rows": class_rows,
        "weight": F.try_divide(F.lit(max(non_churners, churners)), class_rows),
    }


def class_weights(train_df: DataFrame, label: str = LABEL) -> DataFrame:
    """Add ``class_rows`` and ``weight``, so that churners and non-churners have equal total weight."""
    return train_df.withColumns(balancing_weights(*class_sizes(train_df, label), label))
