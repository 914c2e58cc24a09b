import json
import logging
from datetime import date

import pytest
from pyspark.sql import functions as F
from keepwell.models.scoring import replay_logged_requests
from keepwell.queries import requests, scoring, scoring_sql, streams, streams_sql
from keepwell.schemas import PREDICTION_LOG
from keepwell.sources.raw import RawTables
from tests import brute_force
from tests.builders import (
    TWO_TREE_MODEL,
    add_file,
    april_timestamp,
    make_df,
    sorted_rows,
)
from tests.compare import assert_tables_equal, run_sql


@pytest.fixture
def raw(spark, tmp_path):
    add_file(tmp_path, "train_labels", [("a", 0), ("b", 1)])
    add_file(tmp_path, "members", [("a", 1, 20, "male", 7, 20170101)])
    add_file(tmp_path, "payments", [])
    add_file(
        tmp_path, "user_logs", [{"msno": "a", "log_date": 20170105, "total_secs": 30.0}]
    )
    return RawTables(spark, tmp_path)


@pytest.fixture
def saved(workspace):
    workspace.models.publish(TWO_TREE_MODEL, {})
    return workspace.models.saved()


def test_batch_and_streaming_jobs_share_prediction_log(spark, small, small_dir):
    log_df = streams.log_batch_while_serving(spark, small_dir)
    existing_df, batch_df, requests_df = (
        log_df.filter(F.col("origin") == origin)
        for origin in ("earlier", "batch", "request")
    )
    score_exprs = ("probability AS churn_probability", "prediction AS churn_prediction")
    assert_tables_equal(
        existing_df.drop("origin", "source_key"), small.read("prediction_log")
    )
    assert_tables_equal(
        batch_df.selectExpr("source_key AS msno", *score_exprs),
        run_sql(scoring_sql.BATCH_SCORES, small_dir),
    )
    scored_sql = f"SELECT * EXCLUDE (status, model_id) FROM ({streams_sql.REQUEST_OUTCOMES}) WHERE status = 'scored'"
    assert_tables_equal(
        requests_df.selectExpr("bigint(source_key) AS request_id", *score_exprs),
        run_sql(scored_sql, small_dir),
    )
    ids = sorted_rows(log_df, "log_id")
    assert len(set(ids)) == len(ids) and ids[: existing_df.count()] == sorted_rows(
        existing_df, "log_id"
    )


def test_log_ids_are_unique_across_partitions(spark, workspace):
    workspace.predictions.start_from(
        make_df(
            spark, PREDICTION_LOG, [(2**50, april_timestamp(1), "old", None, 0.5, 1)]
        )
    )
    subscribers_df = spark.range(0, 1000, 1, 23).select(
        F.col("id").cast("string").alias("msno")
    )
    workspace.predictions.log_batch_predictions(
        subscribers_df.withColumns(
            {"churn_probability": F.lit(0.1), "churn_prediction": F.lit(0)}
        ),
        1,
        april_timestamp(1),
    )
    ids = [log_id for (log_id,) in sorted_rows(workspace.predictions.read(), "log_id")]
    assert (ids[0], len(set(ids))) == (2**50, 1001)


def test_logged_batch_predictions_match_batch_scores(spark, small, small_dir):
    logged_df = scoring.log_batch_predictions(spark, small_dir)
    scores_df = logged_df.selectExpr(
        "msno", "probability AS churn_probability", "prediction AS churn_prediction"
    )
    assert_tables_equal(scores_df, run_sql(scoring_sql.BATCH_SCORES, small_dir))
    assert set(sorted_rows(logged_df, "logged_at", "features")) == {
        (scoring.RUN_TIME, None)
    }
    assert (
        sorted_rows(logged_df, "log_id")[0]
        > sorted_rows(small.read("prediction_log"), "log_id")[-1]
    )


def valid_requests(raw_tables, endpoint):
    rows = (
        raw_tables.read("api_requests").filter(F.col("endpoint") == endpoint).collect()
    )
    validations = {
        row.request_id: brute_force.validate_request(endpoint, row.body) for row in rows
    }
    return {
        request_id: (request_features, top_n)
        for request_id, (error, request_features, top_n) in validations.items()
        if error is None
    }


def test_request_scores_match_brute_force(spark, small, small_dir):
    model = small.models().current()
    requests_by_id = valid_requests(small, "single")
    responses = requests.score_requests(spark, small_dir).collect()
    assert sorted(row.request_id for row in responses) == sorted(requests_by_id)
    for row in responses:
        request_features, _ = requests_by_id[row.request_id]
        assert (row.features and json.loads(row.features), row.feature_count) == (
            request_features or None,
            len(request_features),
        )
        assert row.churn_probability == pytest.approx(
            brute_force.probability(model, brute_force.request_row(request_features))
        )
