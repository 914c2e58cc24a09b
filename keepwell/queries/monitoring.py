"""Queries that monitor prediction volume, model performance and score drift using the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from keepwell.operators import metrics, monitoring
from keepwell.operators.monitoring import RUN
from keepwell.sources.raw import RawTables


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).read("prediction_log")


def _labelled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.labelled_runs(
        _log(spark, data_dir), RawTables(spark, data_dir).read("train_labels")
    )


def prediction_log_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume and score statistics for single and batch predictions."""
    return monitoring.daily_volume(_log(spark, data_dir))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure score distribution drift between consecutive batch runs."""
    return monitoring.score_drift(_log(spark, data_dir))


def risk_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes in each subscriber's predicted class between batch runs."""
    return monitoring.risk_transitions(_log(spark, data_dir))


def evaluate_batch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact log loss and AUC of each batch run against the labels."""
    metrics_df = metrics.score_metrics(_labelled_runs(spark, data_dir), [RUN])
    return metrics_df.select(RUN, "scored", "churners", "log_loss", "auc")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each batch run's ROC AUC to within 0.0024, without sorting its scores."""
    return metrics.approx_roc_auc(_labelled_runs(spark, data_dir), [RUN])


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probability with observed churn rate by score bin for each batch run."""
    return metrics.calibration_table(_labelled_runs(spark, data_dir), [RUN])
