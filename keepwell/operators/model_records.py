"""Reports on training records: model metadata, node tables, run metrics and loss curves.

These tables grow with the number of models and runs, not with the number of subscribers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepwell.errors import NoModelError
from keepwell.operators.frames import get_latest_per_key

# Sort key for model recency (greater is newer). IDs and versions are not necessarily chronological.
MODEL_RECENCY_ORDER = ("trained_at", "model_id")
REPORT_DECIMALS = 4
FOLD_STATISTICS = ("mean_logloss", "std_logloss", "mean_auc", "std_auc")


def as_reported(frame: DataFrame, *names: str) -> DataFrame:
    """Round the given columns to four decimal places, half to even. Apply this as the final step."""
    return frame.withColumns({name: F.bround(name, REPORT_DECIMALS) for name in names})


def round_for_comparison(loss_col: str) -> Column:
    """Round a mean loss to remove floating-point noise from summation order, so equal losses compare equal."""
    return F.round(loss_col, 12)


def model_info(metadata: DataFrame) -> DataFrame:
    """Return the latest model per name, flagging the latest overall as ``is_current``. Raise if none exist."""
    if metadata.isEmpty():
        raise NoModelError("No model metadata is stored; train a model first")
    recency_window = Window.orderBy(*map(F.desc, MODEL_RECENCY_ORDER))
    detail_cols = [
        name for name in metadata.columns if name not in ("model_name", "feature_names")
    ]
    return get_latest_per_key(
        metadata.select("model_name", *detail_cols), ["model_name"], MODEL_RECENCY_ORDER
    ).withColumn("is_current", F.row_number().over(recency_window) == 1)


def feature_importance(
    metadata: DataFrame, nodes: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each model's ``top_n`` features by split count. Ties go to the higher feature index."""
    model_features = metadata.select(
        "model_id", F.posexplode("feature_names").alias("input_no", "feature")
    )
    importance_window = Window.partitionBy("model_id").orderBy(
        F.desc("split_count"), F.desc("input_no")
    )
    return (
        nodes.filter(F.col("left_no") >= 0)
        .groupBy("model_id", "feature")
        .agg(F.count("*").alias("split_count"))
        .join(model_features, ["model_id", "feature"])
        .select(
            "model_id",
            F.row_number().over(importance_window).alias("importance_rank"),
            "feature",
            "split_count",
        )
        .filter(F.col("importance_rank") <= top_n)
    )


def fold_statistics() -> list[Column]:
    """Return aggregates for the mean and population standard deviation of ``fold_logloss`` and ``fold_auc``."""
    return [
        agg_func(f"fold_{metric}").alias(f"{prefix}_{metric}")
        for metric in ("logloss", "auc")
        for prefix, agg_func in (("mean", F.avg), ("std", F.stddev_pop))
    ]


def _get_latest_finite_metrics(
    run_metrics: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Return the latest finite value of each of ``metrics`` per run and step. Ties go to the largest value."""
    finite_metrics = run_metrics.filter(
        F.col("metric").isin(*metrics) & (F.abs("metric_value") < float("inf"))
    )
    return get_latest_per_key(
        finite_metrics,
        ["run_id", "run_name", "metric", "step"],
        ["logged_at", "metric_value"],
    )


def compare_run_settings(run_metrics: DataFrame, run_params: DataFrame) -> DataFrame:
    """Return the run count, mean loss, mean AUC and loss rank per run name and ``settings`` string.

    Each run's metric is the mean of its holdout or fold values. Runs without a loss are excluded.
    """
    metric_sources = {
        name: (f"val_{name}", f"fold_{name}") for name in ("logloss", "auc")
    }
    param_pairs = F.sort_array(F.collect_set(F.struct("param", "param_value")))
    settings = F.array_join(
        F.transform(
            param_pairs,
            lambda pair: F.concat_ws("=", pair["param"], pair["param_value"]),
        ),
        ";",
    )
    means = (
        F.avg(F.when(F.col("metric").isin(*sources), F.col("metric_value"))).alias(name)
        for name, sources in metric_sources.items()
    )
    loss_window = Window.partitionBy("run_name").orderBy(
        round_for_comparison("mean_logloss"), "settings"
    )
    return (
        _get_latest_finite_metrics(
            run_metrics,
            [metric for sources in metric_sources.values() for metric in sources],
        )
        .groupBy("run_id", "run_name")
        .agg(*means)
        .filter(F.isnotnull("logloss"))
        .join(
            run_params.groupBy("run_id").agg(settings.alias("settings")),
            "run_id",
            "left",
        )
        .fillna("", "settings")
        .groupBy("run_name", "settings")
        .agg(
            F.count("*").alias("runs"),
            *(F.avg(name).alias(f"mean_{name}") for name in metric_sources),
        )
        .withColumn("loss_rank", F.row_number().over(loss_window))
    )


def cv_summary(run_metrics: DataFrame, folds: int = 5) -> DataFrame:
    """Summarize each cross-validation run, including the change in mean AUC since the previous complete run.

    If a fold was logged more than once, its latest finite value is used.
    """
    value = F.col("metric_value")
    metrics = ("fold_logloss", "fold_auc")
    runs = (
        _get_latest_finite_metrics(
            run_metrics.filter(F.col("run_name") == "cv"), metrics
        )
        .withColumns(
            {metric: F.when(F.col("metric") == metric, value) for metric in metrics}
        )
        .groupBy("run_id")
        .agg(
            F.max("logged_at").alias("finished_at"),
            ((F.count("fold_logloss") == folds) & (F.count("fold_auc") == folds)).alias(
                "complete"
            ),
            *fold_statistics(),
        )
    )
    history_window = Window.partitionBy("complete").orderBy("finished_at", "run_id")
    auc_change = F.when(
        F.col("complete"), F.col("mean_auc") - F.lag("mean_auc").over(history_window)
    )
    return as_reported(
        runs.withColumn("auc_change", auc_change), *FOLD_STATISTICS, "auc_change"
    )


def apply_early_stopping(
    curves: DataFrame, keys: Sequence[str], patience: int
) -> DataFrame:
    """Truncate each loss curve (``round_no``, ``log_loss``) at the round where early stopping would trigger.

    Adds ``best_round``, the earliest round with the lowest loss so far, and ``stopped``, which is true after
    ``patience`` rounds without improvement.
    """
    curve_window = Window.partitionBy(*keys)
    running_best = F.min(F.struct(round_for_comparison("log_loss"), "round_no")).over(
        curve_window.orderBy("round_no")
    )
    first_stop = F.min(F.when(F.col("stopped"), F.col("round_no"))).over(curve_window)
    return (
        curves.withColumn("best_round", running_best["round_no"])
        .withColumn("stopped", F.col("round_no") - F.col("best_round") == patience)
        .withColumn("first_stop", first_stop)
        .filter(
            F.col("first_stop").isNull() | (F.col("round_no") <= F.col("first_stop"))
        )
        .drop("first_stop")
    )
