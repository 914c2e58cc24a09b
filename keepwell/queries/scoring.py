"""Queries that score subscribers and explain predictions using the saved models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from keepwell.models import calibration, evaluation, explain
from keepwell.models.scoring import score
from keepwell.models.trees import Ensemble
from keepwell.plans.scoring import export_scores, export_submission, log_batch_run
from keepwell.queries.features import feature_rows
from keepwell.schemas import KEY, LABEL, PREDICTION, PREDICTION_LOG, PROBABILITY
from keepwell.sources.raw import RawTables
from keepwell.sources.workspace import Workspace

RUN_TIME = datetime(2017, 5, 1, tzinfo=UTC)


def workspace_with_features(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a scratch workspace and write the feature table to it."""
    workspace = Workspace.scratch(spark)
    workspace.write_features(feature_rows(spark, data_dir))
    return workspace


def features_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Ensemble]:
    """Return the labelled subscribers' feature rows and the current model."""
    return feature_rows(spark, data_dir), RawTables(spark, data_dir).models().current()


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored feature table with the current model and export the scores as CSV."""
    return export_scores(
        workspace_with_features(spark, data_dir), RawTables(spark, data_dir).models()
    ).drop("model_id")


def score_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the subscribers in the submission list, labelled or not, and export the scores as CSV."""
    raw = RawTables(spark, data_dir)
    return export_submission(raw, Workspace.scratch(spark), raw.models()).drop(
        "model_id"
    )


def log_batch_predictions(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Append all subscribers' scores to a copy of the prediction log as one batch run, and return its rows."""
    raw = RawTables(spark, data_dir)
    workspace = workspace_with_features(spark, data_dir)
    if raw.exists("prediction_log"):
        workspace.predictions.start_from(raw.read("prediction_log"))
    return log_batch_run(workspace, raw.models(), run_time).select(
        *PREDICTION_LOG.names
    )


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled subscriber's label, churn probability and predicted class."""
    return score(*features_and_model(spark, data_dir)).select(
        KEY, LABEL, PROBABILITY, PREDICTION
    )


def persist_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the current model to a scratch model store and score labelled subscribers with the reloaded copy."""
    (features_df, model), model_store = (
        features_and_model(spark, data_dir),
        Workspace.scratch(spark).models,
    )
    model_store.publish(model, metrics={})
    return score(features_df, model_store.saved().current()).select(
        KEY, PROBABILITY, PREDICTION
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each subscriber's score under the current and previous models, flagging predicted class changes."""
    return evaluation.compare_models(
        feature_rows(spark, data_dir), *RawTables(spark, data_dir).models().newest(2)
    )


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the current model's probabilities against the observed churn rates."""
    return calibration.calibrate_scores(*features_and_model(spark, data_dir))


def cutoff_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribers whose features leak post-cutoff activity and measure the effect on their scores."""
    raw = RawTables(spark, data_dir)
    return evaluation.cutoff_leakage(
        raw.read("train_labels"), raw.activity(), raw.models().current()
    )


def feature_impacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Shapley value of each feature for each subscriber's score."""
    return explain.feature_impacts(*features_and_model(spark, data_dir))


def top_impacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's score with its top ten contributing features."""
    return explain.explain_subscribers(*features_and_model(spark, data_dir))


def global_impact_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the current model's features by their average impact on the score."""
    return explain.global_impact_ranking(*features_and_model(spark, data_dir))


def top_risk_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 subscribers most likely to churn, each with the top contributing feature."""
    return explain.top_risk_subscribers(*features_and_model(spark, data_dir))
