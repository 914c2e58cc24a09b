import math
import random
from collections import Counter

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from keepwell.operators import metrics
from keepwell.operators.model_records import apply_early_stopping, cv_summary
from keepwell.schemas import RUN_METRICS
from tests import brute_force
from tests.builders import april_timestamp, make_df, sorted_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


def scored(spark, groups):
    rows = [
        (group, label, probability)
        for group, pairs in groups.items()
        for label, probability in pairs
    ]
    keyed_rows = [(f"s{n:04d}", *row) for n, row in enumerate(rows)]
    return make_df(
        spark,
        "msno string, group string, is_churn int, churn_probability double",
        keyed_rows,
    )


def make_noisy_scores(seed, count, score_fn):
    rng = random.Random(seed)
    probabilities = [rng.random() for _ in range(count)]
    return [(int(rng.random() < p), score_fn(p)) for p in probabilities]


GROUPS = {
    "spread": make_noisy_scores(1, 1500, lambda p: p),
    "tied": make_noisy_scores(2, 300, lambda p: round(p, 1)),
    "crowded": make_noisy_scores(3, 1500, lambda p: 0.5 + p * 1e-9),
    "stayers only": [(0, 0.2), (0, 1.0)],
    None: [(1, 0.0), (0, 0.0)],
}


def test_score_metrics_match_known_values(spark):
    row = metrics.score_metrics(
        scored(spark, {"g": [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)]})
    ).first()
    assert (row.scored, row.churners, row.flagged, row.auc) == (4, 2, 1, 0.875)
    assert row.log_loss == pytest.approx(0.438905, abs=1e-6)


def test_grouped_metrics_match_brute_force(spark):
    scores_df = scored(spark, GROUPS)
    expected_aucs = {name: brute_force.auc(pairs) for name, pairs in GROUPS.items()}
    expected_losses = {
        name: brute_force.log_loss(pairs) for name, pairs in GROUPS.items()
    }
    assert dict(sorted_rows(metrics.roc_auc(scores_df, ["group"]))) == pytest.approx(
        expected_aucs, abs=1e-13
    )
    assert dict(sorted_rows(metrics.log_loss(scores_df, ["group"]))) == pytest.approx(
        expected_losses, rel=1e-12
    )
    metrics_df = metrics.score_metrics(scores_df, ["group"])
    assert dict(sorted_rows(metrics_df, "group", "log_loss")) == pytest.approx(
        expected_losses, rel=1e-12
    )


def test_auc_matches_mllib_without_binning(spark):
    scores_df = scored(spark, GROUPS)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="churn_probability", labelCol="is_churn", numBins=0
    )
    assert metrics.roc_auc(scores_df).first().auc == pytest.approx(
        evaluator.evaluate(scores_df), rel=1e-12
    )


@pytest.mark.parametrize("points", [500, 20])
def test_approx_auc_is_within_error_bound_across_score_distributions(spark, points):
    estimates = sorted_rows(
        metrics.approx_roc_auc(scored(spark, GROUPS), ["group"], points)
    )
    assert len(estimates) == len(GROUPS)
    for group, count, churners, estimate in estimates:
        pairs = GROUPS[group]
        assert (count, churners) == (len(pairs), sum(label for label, _ in pairs))
        assert estimate == pytest.approx(brute_force.auc(pairs), abs=1.2 / points)


def test_threshold_sweep_is_exact_at_boundary_values(spark):
    probabilities = [
        math.nextafter(pct / 100, toward)
        for pct in range(101)
        for toward in (0, pct / 100, 1)
    ]
    pairs = [(n % 2, probability) for n, probability in enumerate(probabilities)]
    expected = []
    for pct in range(1, 100):
        counts = Counter(
            (probability >= pct / 100, label) for label, probability in pairs
        )
        expected.append(
            (pct, counts[True, 1], counts[True, 0], counts[False, 1], counts[False, 0])
        )
    assert (
        sorted_rows(
            metrics.threshold_sweep(scored(spark, {"g": pairs})).drop(
                "precision", "recall"
            )
        )
        == expected
    )


def test_precision_and_recall_are_null_when_denominator_is_zero(spark):
    sweep_df = metrics.threshold_sweep(scored(spark, {"g": [(0, 0.5)]})).filter(
        "threshold_pct IN (50, 51)"
    )
    assert sorted_rows(sweep_df) == [
        (50, 0, 1, 0, 0, 0.0, None),
        (51, 0, 0, 0, 1, None, None),
    ]


def test_lift_deciles_break_ties_by_key(spark):
    deciles_df = metrics.lift_deciles(
        scored(spark, {"g": [(1, 0.5)] * 3 + [(0, 0.5)] * 17})
    )
    assert sorted_rows(deciles_df.filter("decile <= 3")) == [
        (1, 2, 2, 0.5, pytest.approx(20 / 3), pytest.approx(2 / 3)),
        (2, 2, 1, 0.5, pytest.approx(10 / 3), 1.0),
        (3, 2, 0, 0.5, 0.0, 1.0),
    ]


def test_empty_deciles_are_omitted(spark):
    deciles_df = metrics.lift_deciles(
        scored(spark, {"g": [(0, 0.1), (0, 0.3), (0, 0.2)]})
    )
    assert sorted_rows(deciles_df) == [
        (1, 1, 0, 0.3, None, None),
        (4, 1, 0, 0.2, None, None),
        (7, 1, 0, 0.1, None, None),
    ]


def test_early_stopping_patience_counts_from_first_best_round(spark):
    loss_curves = {"stops": [0.5, 0.4, 0.4, 0.6, 0.1], "runs out": [0.5, 0.6, 0.4, 0.5]}
    rows = [
        (name, n, loss)
        for name, losses in loss_curves.items()
        for n, loss in enumerate(losses, start=1)
    ]
    truncated_df = apply_early_stopping(
        make_df(spark, "name string, round_no int, log_loss double", rows),
        ["name"],
        patience=2,
    )
    assert sorted_rows(truncated_df.filter("round_no >= 4")) == [
        ("runs out", 4, 0.5, 3, False),
        ("stops", 4, 0.6, 2, True),
    ]


def test_cv_summary_skips_incomplete_runs_and_superseded_folds(spark):
    def make_fold_rows(run_id, day, aucs):
        return [
            (run_id, "cv", metric, fold, value, april_timestamp(day))
            for fold, auc in enumerate(aucs, start=1)
            for metric, value in (("fold_auc", auc), ("fold_logloss", 0.03125))
        ]

    rows = [
        *make_fold_rows("a", 1, [0.5, 0.7]),
        *make_fold_rows("b", 2, [0.1]),
        *make_fold_rows("c", 3, [0.2, 0.9]),
    ]
    rows += [
        ("c", "cv", "fold_auc", 1, 0.7, april_timestamp(4)),
        ("c", "cv", "fold_auc", 2, math.nan, april_timestamp(5)),
    ]
    assert sorted_rows(cv_summary(make_df(spark, RUN_METRICS, rows), folds=2)) == [
        ("a", april_timestamp(1), True, 0.0312, 0.0, 0.6, 0.1, None),
        ("b", april_timestamp(2), False, 0.0312, 0.0, 0.1, 0.0, None),
        ("c", april_timestamp(4), True, 0.0312, 0.0, 0.8, 0.1, 0.2),
    ]
