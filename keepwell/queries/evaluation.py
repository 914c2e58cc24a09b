"""Queries that evaluate saved models on the current labels and summarize their training runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.models import evaluation
from keepwell.models.scoring import score
from keepwell.operators import metrics, model_records
from keepwell.queries.features import feature_rows
from keepwell.queries.scoring import RUN_TIME, features_and_model
from keepwell.sources.raw import RawTables
from keepwell.sources.workspace import Workspace


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return score(*features_and_model(spark, data_dir))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's log loss over all labelled subscribers."""
    return metrics.log_loss(_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's exact ROC AUC over all labelled subscribers."""
    return metrics.roc_auc(_scored(spark, data_dir))


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate, predicted risk and evaluation metrics by age, gender, city, channel and auto-renewal."""
    return metrics.segment_metrics(_scored(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's confusion matrix counts, precision and recall at thresholds in steps of 0.01."""
    return metrics.threshold_sweep(_scored(spark, data_dir))


def lift_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and the cumulative share of churners captured by risk decile."""
    return metrics.lift_deciles(_scored(spark, data_dir))


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the current model's loss when each feature is permuted across subscribers."""
    return evaluation.permutation_importance(*features_and_model(spark, data_dir))


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's log loss and AUC on the current labels and rank the models by log loss."""
    return evaluation.evaluate_models(
        feature_rows(spark, data_dir), RawTables(spark, data_dir).models()
    )


def replay_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's log loss per boosting round, up to the round where early stopping would trigger."""
    return evaluation.replay_early_stopping(
        feature_rows(spark, data_dir), RawTables(spark, data_dir).models()
    )


def model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest saved model's metadata for each model name. Raise an error if no model exists."""
    return model_records.model_info(RawTables(spark, data_dir).read("model_meta"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's top 20 features by split count."""
    saved_models = RawTables(spark, data_dir).models()
    return model_records.feature_importance(saved_models.meta, saved_models.nodes)


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logged cross-validation run, with the change in mean AUC since the previous complete run."""
    return model_records.cv_summary(RawTables(spark, data_dir).read("run_metrics"))


def compare_run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hyperparameter sets of the logged training and cross-validation runs by mean log loss."""
    return model_records.compare_run_settings(
        *RawTables(spark, data_dir).read_all("run_metrics", "run_params")
    )


def log_run_metrics(
    spark: SparkSession,
    data_dir: str,
    run_id: str = "run-20170501",
    logged_at: datetime = RUN_TIME,
) -> DataFrame:
    """Evaluate the current model on the current labels; log its metrics and parameters to copies of the run tables."""
    raw = RawTables(spark, data_dir)
    runs = Workspace.scratch(spark).runs
    runs.start_from(*raw.read_all("run_metrics", "run_params"))
    features_df, model = features_and_model(spark, data_dir)
    metric_values = (
        metrics.score_metrics(score(features_df, model))
        .select("log_loss", "auc")
        .first()
        .asDict()
    )
    model_meta_df = raw.read("model_meta").filter(F.col("model_id") == model.model_id)
    params_df = (
        runs.params.read()
        .join(model_meta_df, "run_id", "left_semi")
        .select("param", "param_value")
        .distinct()
    )
    steps = [(0, {**metric_values, "num_trees": len(model.trees)})]
    runs.log_run_metrics(
        run_id, "evaluate", dict(params_df.collect()), steps, logged_at
    )
    return runs.read()
