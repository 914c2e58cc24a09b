"""Compare queries that have no SQL equivalent against brute-force results on the edge-case tables."""

import json
from collections import Counter

import pytest

from keepwell.models.trees import Ensemble
from keepwell.queries import (
    evaluation,
    features,
    features_sql,
    preparation,
    requests,
    scoring,
)
from keepwell.schemas import USAGE_FEATURES
from tests import brute_force
from tests.builders import leaf, sorted_rows, split
from tests.compare import run_sql

# The model stored in the edge-case dataset's node table.
MODEL = Ensemble(
    ("total_paid", "age_group", "city"),
    (
        split(
            "age_group",
            (3, 4),
            split("total_paid", 149, leaf(-30, 5), leaf(30, 1)),
            leaf(-0.5, 4),
        ),
        leaf(0.5, 10),
    ),
)


@pytest.fixture(scope="module")
def subscribers(odd_dir):
    return {
        row["msno"]: row
        for row in run_sql(features_sql.FEATURE_TABLE, odd_dir).to_pylist()
    }


@pytest.fixture(scope="module")
def impacts(subscribers):
    return {
        key: brute_force.shapley_values(MODEL, row) for key, row in subscribers.items()
    }


@pytest.fixture(scope="module")
def risks(subscribers):
    return {
        key: brute_force.probability(MODEL, row) for key, row in subscribers.items()
    }


def rank_impacts(shap_values):
    ranked_features = sorted(shap_values, key=lambda name: -abs(shap_values[name]))
    return [
        (rank, name, round(shap_values[name], 4))
        for rank, name in enumerate(ranked_features, start=1)
    ]


def read_accepted_requests(data_dir, endpoint):
    rows = run_sql(
        f"FROM api_requests WHERE endpoint = '{endpoint}'", data_dir
    ).to_pylist()
    validations = {
        row["request_id"]: brute_force.validate_request(endpoint, row["body"])
        for row in rows
    }
    return [
        (request_id, request_features, top_n)
        for request_id, (error, request_features, top_n) in sorted(validations.items())
        if not error
    ]


def test_feature_impacts(spark, odd_dir, impacts):
    actual = {
        (key, name): impact
        for key, name, impact, _ in sorted_rows(scoring.feature_impacts(spark, odd_dir))
    }
    assert actual == pytest.approx(
        {
            (key, name): impacts[key][name]
            for key in impacts
            for name in MODEL.feature_names
        }
    )


def test_top_impacts(spark, odd_dir, impacts):
    actual = sorted_rows(scoring.top_impacts(spark, odd_dir).drop("churn_probability"))
    assert actual == [
        (key, *entry) for key in sorted(impacts) for entry in rank_impacts(impacts[key])
    ]


def test_global_impact_ranking(spark, odd_dir, impacts):
    actual = sorted_rows(
        scoring.global_impact_ranking(spark, odd_dir), "feature", "times_first"
    )
    assert Counter(dict(actual)) == Counter(
        rank_impacts(shap_values)[0][1] for shap_values in impacts.values()
    )


def test_top_risk_subscribers_break_ties_by_key_byte_order(spark, odd_dir, risks):
    ranked_keys = sorted(risks, key=lambda key: (-risks[key], key.encode()))
    assert sorted_rows(
        scoring.top_risk_subscribers(spark, odd_dir), "risk_rank", "msno"
    ) == list(enumerate(ranked_keys, 1))


def test_log_batch_predictions(spark, odd_dir, risks):
    assert dict(
        sorted_rows(
            scoring.log_batch_predictions(spark, odd_dir), "msno", "probability"
        )
    ) == pytest.approx(risks)


def test_mean_calibrated_score_matches_mean_smoothed_target(
    spark, odd_dir, subscribers
):
    churners = sum(row["is_churn"] for row in subscribers.values())
    non_churners = len(subscribers) - churners
    total = sum(
        probability
        for (probability,) in sorted_rows(
            scoring.calibrate_scores(spark, odd_dir), "calibrated_probability"
        )
    )
    assert total == pytest.approx(
        churners * (churners + 1) / (churners + 2) + non_churners / (non_churners + 2),
        rel=1e-9,
    )


def test_permutation_importance(spark, odd_dir, subscribers):
    rows = list(subscribers.values())
    for name, loss in sorted_rows(
        evaluation.permutation_importance(spark, odd_dir), "feature", "shuffled_loss"
    ):
        permuted_rows = (
            {**row, name: source_row[name]} for row in rows for source_row in rows
        )
        expected = brute_force.log_loss(
            (row["is_churn"], brute_force.probability(MODEL, row))
            for row in permuted_rows
        )
        assert loss == pytest.approx(expected, rel=1e-9)


def test_score_requests(spark, odd_dir):
    responses = sorted_rows(
        requests.score_requests(spark, odd_dir),
        "request_id",
        "features",
        "churn_probability",
    )
    assert [
        (request_id, json.loads(features_json or "{}"), probability)
        for request_id, features_json, probability in responses
    ] == [
        (
            request_id,
            request_features,
            pytest.approx(
                brute_force.probability(
                    MODEL, brute_force.request_row(request_features)
                )
            ),
        )
        for request_id, request_features, _ in read_accepted_requests(odd_dir, "single")
    ]


def test_explain_requests(spark, odd_dir):
    expected = [
        (request_id, *entry)
        for request_id, request_features, top_n in read_accepted_requests(
            odd_dir, "explain"
        )
        for entry in rank_impacts(
            brute_force.shapley_values(MODEL, brute_force.request_row(request_features))
        )[:top_n]
        or [(0, None, None)]
    ]
    explanations_df = requests.explain_requests(spark, odd_dir)
    assert (
        sorted_rows(explanations_df, "request_id", "impact_rank", "feature", "impact")
        == expected
    )


def test_usage_features_are_populated_only_for_sampled_subscribers(
    spark, odd_dir, subscribers
):
    sample_flags = dict(sorted_rows(preparation.sample_users(spark, odd_dir)))
    assert Counter(sample_flags.values()) == {True: 2, False: 15}
    zero_usage = dict.fromkeys(USAGE_FEATURES.names[1:], 0)
    assert {
        row.msno: row.asDict()
        for row in features.build_features_sampled_usage(spark, odd_dir).collect()
    } == {
        key: row
        | {"in_sample": sample_flags[key]}
        | ({} if sample_flags[key] else zero_usage)
        for key, row in subscribers.items()
    }


def test_splits_and_folds_have_exact_sizes(spark, odd_dir):
    holdout_labels = sorted_rows(
        preparation.stratified_split(spark, odd_dir).filter("is_valid"), "is_churn"
    )
    assert holdout_labels == [(0,), (0,), (1,), (1,)]
    assert sorted(
        Counter(
            sorted_rows(preparation.stratified_folds(spark, odd_dir), "fold")
        ).values()
    ) == [3, 3, 3, 4, 4]


def test_drop_constant_columns(spark, odd_dir, subscribers):
    input_columns = preparation.model_inputs(spark, odd_dir).columns
    non_constant_columns = [
        name
        for name in input_columns
        if len({row[name] for row in subscribers.values()}) > 1
    ]
    assert (
        preparation.drop_constant_columns(spark, odd_dir).columns
        == non_constant_columns
    )
