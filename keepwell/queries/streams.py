"""Queries that run each streaming job over the currently available data and then stop."""

from pyspark.sql import DataFrame, SparkSession

from keepwell.operators.deliveries import summarize_daily_deliveries
from keepwell.plans.scoring import log_batch_run
from keepwell.queries.scoring import RUN_TIME, workspace_with_features
from keepwell.sources.raw import RawTables
from keepwell.sources.workspace import Workspace
from keepwell.streaming import features, monitoring, serving


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and log each streamed request using the model that was active when it was received."""
    raw = RawTables(spark, data_dir)
    workspace = Workspace.scratch(spark)
    workspace.models.start_from(raw.models())
    serving.score_stream(raw.stream("api_requests"), workspace).awaitTermination()
    return serving.request_outcomes(workspace)


def log_batch_while_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a batch run and streamed requests to a copy of the prediction log concurrently, and return the log."""
    raw = RawTables(spark, data_dir)
    workspace = workspace_with_features(spark, data_dir)
    workspace.models.start_from(raw.models())
    workspace.predictions.start_from(raw.read("prediction_log"))
    streaming_query = serving.score_stream(raw.stream("api_requests"), workspace)
    try:
        log_batch_run(workspace, workspace.models.saved(), RUN_TIME)
    finally:
        streaming_query.awaitTermination()
    return workspace.predictions.with_origins()


def explain_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each streamed explanation request exactly once using the current model."""
    raw = RawTables(spark, data_dir)
    workspace = Workspace.scratch(spark)
    workspace.models.start_from(raw.models())
    serving.explain_stream(raw.stream("api_requests"), workspace).awaitTermination()
    return workspace.explanations.read()


def stream_usage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update per-subscriber usage totals from streamed usage rows."""
    raw = RawTables(spark, data_dir)
    workspace = Workspace.scratch(spark)
    features.stream_usage_features(
        raw.stream("user_logs"), workspace
    ).awaitTermination()
    return workspace.streamed.usage_features.read()


def stream_transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update per-subscriber payment features from streamed payments and corrections."""
    raw = RawTables(spark, data_dir)
    workspace = Workspace.scratch(spark)
    features.stream_transaction_features(
        raw.stream("payments"), workspace
    ).awaitTermination()
    return workspace.streamed.payment_features.read()


def stream_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load streamed CSV files into their typed tables and report row counts per dataset and day."""
    raw = RawTables(spark, data_dir)
    workspace = Workspace.scratch(spark)
    serving.stream_deliveries(raw.stream("raw_files"), workspace).awaitTermination()
    return summarize_daily_deliveries(workspace.delivered.audit.read())


def stream_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update hourly volume, redelivery, rejection and empty-request counts from streamed requests."""
    raw = RawTables(spark, data_dir)
    workspace = Workspace.scratch(spark)
    monitoring.stream_request_health(
        raw.stream("api_requests"), workspace
    ).awaitTermination()
    return workspace.streamed.request_health.read()


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each subscriber's latest score from the streamed prediction log."""
    raw = RawTables(spark, data_dir)
    workspace = Workspace.scratch(spark)
    monitoring.stream_latest_scores(
        raw.stream("prediction_log"), workspace
    ).awaitTermination()
    return workspace.streamed.latest_scores.read()
