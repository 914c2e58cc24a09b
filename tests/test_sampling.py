import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keepwell.operators.sampling import (
    class_weights,
    sample_users,
    stratified_folds,
    stratified_split,
)
from keepwell.schemas import LABELS
from tests.builders import make_df, sorted_rows

CLASS_SIZES = [(0, 0), (1, 0), (0, 3), (3, 4), (13, 9), (1337, 166)]


def make_labels(spark, non_churners, churners):
    return make_df(
        spark,
        LABELS,
        [(f"ключ {n}", int(n >= non_churners)) for n in range(non_churners + churners)],
    )


@pytest.mark.parametrize(
    ("rows", "drawn"),
    [(0, 0), (4, 0), (5, 0), (15, 2), (25, 2), (26, 3), (30005, 3000)],
)
def test_sample_size_is_exact_and_rounds_half_to_even(spark, rows, drawn):
    counts = Counter(
        in_sample
        for (in_sample,) in sorted_rows(
            sample_users(make_labels(spark, rows, 0)), "in_sample"
        )
    )
    assert counts == Counter({True: drawn, False: rows - drawn})


@pytest.mark.parametrize("fraction", [0.0, 1.0])
def test_sampling_handles_boundary_fractions(spark, fraction):
    assert (
        sample_users(make_labels(spark, 40, 0), fraction).where("in_sample").count()
        == 40 * fraction
    )


@pytest.mark.parametrize(("stayers", "churners"), CLASS_SIZES)
def test_holdout_rows_are_allocated_by_largest_remainder(spark, stayers, churners):
    row_count = stayers + churners
    holdout_size = math.ceil(row_count / 5)
    split_df = stratified_split(make_labels(spark, stayers, churners))
    holdout_counts = Counter(
        label
        for label, is_holdout in sorted_rows(split_df, "is_churn", "is_valid")
        if is_holdout
    )
    assert holdout_counts.total() == holdout_size
    assert abs(holdout_counts[1] * row_count - holdout_size * churners) <= row_count / 2


@pytest.mark.parametrize(("stayers", "churners"), CLASS_SIZES)
def test_folds_are_balanced_by_class_and_in_total(spark, stayers, churners):
    counts = Counter(
        sorted_rows(
            stratified_folds(make_labels(spark, stayers, churners)), "is_churn", "fold"
        )
    )
    for classes, row_count in (
        ([0], stayers),
        ([1], churners),
        ([0, 1], stayers + churners),
    ):
        fold_sizes = [
            sum(counts[label, fold] for label in classes) for fold in range(1, 6)
        ]
        assert sum(fold_sizes) == row_count
        assert max(fold_sizes) - min(fold_sizes) <= 1


@pytest.mark.parametrize("draw", [sample_users, stratified_split, stratified_folds])
def test_sampling_depends_on_seed_but_not_partitioning(spark, draw):
    labels_df = make_labels(spark, 400, 100)
    assert sorted_rows(draw(labels_df)) == sorted_rows(
        draw(labels_df.repartition(7).sortWithinPartitions(F.desc("msno")))
    )
    assert sorted_rows(draw(labels_df)) != sorted_rows(draw(labels_df, seed=43))


def test_sample_split_and_fold_assignments_are_uncorrelated(spark):
    assignments_df = (
        make_labels(spark, 18000, 2000)
        .transform(sample_users)
        .transform(stratified_split)
        .transform(stratified_folds)
    )
    flags_df = assignments_df.select(
        *(
            F.expr(f"int({flag})")
            for flag in ("in_sample", "is_valid", "fold = 1", "is_churn")
        )
    )
    correlations = flags_df.toPandas().corr().to_numpy()
    assert (abs(correlations) > 0.03).sum() == len(correlations)


@pytest.mark.parametrize(
    ("stayers", "churners", "expected"),
    [
        (6, 2, [(0, 6, 1.0), (1, 2, 3.0)]),
        (2, 5, [(0, 2, 2.5), (1, 5, 1.0)]),
        (3, 0, [(0, 3, 1.0)]),
        (0, 0, []),
    ],
)
def test_minority_class_is_upweighted(spark, stayers, churners, expected):
    assert (
        sorted_rows(
            class_weights(make_labels(spark, stayers, churners)).drop("msno").distinct()
        )
        == expected
    )


def test_invalid_sampling_parameters_are_rejected(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sample_users(make_labels(spark, 3, 3), fraction=1.5)
    with pytest.raises(ValueError, match="two folds"):
        stratified_folds(make_labels(spark, 3, 3), folds=1)
