"""Queries that validate, process and audit requests to the scoring service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.models import scoring
from keepwell.models.node_table import get_latest_model_entries
from keepwell.operators import requests
from keepwell.plans.scoring import answer_explain_requests, answer_score_requests
from keepwell.queries.features import feature_rows
from keepwell.schemas import PREDICTION, PROBABILITY
from keepwell.sources.raw import RawTables
from keepwell.sources.workspace import Workspace


def _read_accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.accepted_requests(RawTables(spark, data_dir).read("api_requests"))


def _current_feature_names(spark: SparkSession, data_dir: str) -> list[str]:
    (latest_entry,) = get_latest_model_entries(
        RawTables(spark, data_dir).read("model_meta"), 1
    )
    return latest_entry.feature_names


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and validate requests, returning each with its rejection reason, if any."""
    validated_df = requests.validate_requests(
        requests.deduplicate_requests(RawTables(spark, data_dir).read("api_requests"))
    )
    return validated_df.select(
        "request_id", "endpoint", "reject_reason", requests.feature_count(), "top_n"
    )


def align_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each accepted request to the current model's full, ordered feature list."""
    return requests.request_inputs(
        _read_accepted_requests(spark, data_dir),
        _current_feature_names(spark, data_dir),
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid scoring requests, append them to a copy of the prediction log and return the logged rows."""
    raw = RawTables(spark, data_dir)
    workspace = Workspace.scratch(spark)
    if raw.exists("prediction_log"):
        workspace.predictions.start_from(raw.read("prediction_log"))
    answer_score_requests(raw.read("api_requests"), workspace, raw.models())
    return workspace.predictions.requests().select(
        "request_id",
        "logged_at",
        "features",
        F.coalesce(F.array_size(F.json_object_keys("features")), F.lit(0)).alias(
            "feature_count"
        ),
        F.col("probability").alias(PROBABILITY),
        F.col("prediction").alias(PREDICTION),
    )


def explain_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability, predicted class and top contributing features for each valid explanation request."""
    raw = RawTables(spark, data_dir)
    workspace = Workspace.scratch(spark)
    answer_explain_requests(raw.read("api_requests"), workspace, raw.models())
    return workspace.explanations.read()


def replay_logged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the logged single-prediction requests with the current model."""
    raw = RawTables(spark, data_dir)
    return scoring.replay_logged_requests(
        raw.read("prediction_log"), raw.models().current()
    )


def request_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew between the feature table and requests, and count omitted features."""
    return requests.request_feature_skew(
        _read_accepted_requests(spark, data_dir), feature_rows(spark, data_dir)
    )


def unknown_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature names that appear in requests but are not used by the current model."""
    return requests.unknown_request_keys(
        _read_accepted_requests(spark, data_dir),
        _current_feature_names(spark, data_dir),
    )
