"""Model evaluation metrics. Every operator takes rows with a ``churn_probability`` and an ``is_churn`` label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepwell.functions.probability import (
    is_predicted_churn,
    row_log_loss,
    score_bin,
    negative_log_likelihood,
)
from keepwell.operators.ranking import (
    RANGE_PARTITION_ID,
    with_range_partition_id,
    exclusive_running_sum,
    with_row_number,
)
from keepwell.runtime import materialize
from keepwell.schemas import AGE_GROUP, KEY, LABEL, PROBABILITY, UNKNOWN

SEGMENTS = (AGE_GROUP, "gender", "city", "registered_via", "last_is_auto_renew")


def _is_churned() -> Column:
    return F.col(LABEL) == 1


def count_labels_by_score(
    scored: DataFrame, by: Sequence[str] = (), score: str = PROBABILITY
) -> DataFrame:
    """Count ``churners`` (positives) and ``stayers`` (negatives) at each distinct score."""
    return scored.groupBy(*by, score).agg(
        F.count_if(_is_churned()).alias("churners"),
        F.count_if(~_is_churned()).alias("stayers"),
    )


def _concordant_pairs(keys: Sequence[str]) -> Column:
    """Count a group's concordant (positive, negative) pairs for the positives at each score; ties count as half."""
    return F.col("churners") * (
        exclusive_running_sum("stayers", keys, [PROBABILITY]) + F.col("stayers") / 2
    )


def _auc() -> Column:
    return F.try_divide(
        F.sum("wins"), F.sum("churners").cast("double") * F.sum("stayers")
    )


def score_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``scored``, ``churners``, ``flagged``, ``mean_probability``, ``log_loss`` and exact ``auc`` per group.

    The AUC is the fraction of (positive, negative) pairs ranked correctly, or null if either class is missing.
    Pairs are counted without being materialized: first within range partitions of the distinct scores, then
    across partitions. No task processes more than one range partition, however large a group is.
    """
    probability = F.col(PROBABILITY)
    positives = F.col("churners")
    negatives = F.col("stayers")
    partition_stats = (
        with_range_partition_id(count_labels_by_score(scored, by), [*by, PROBABILITY])
        .withColumn("wins", _concordant_pairs([RANGE_PARTITION_ID, *by]))
        .groupBy(RANGE_PARTITION_ID, *by)
        .agg(
            F.sum(positives).alias("churners"),
            F.sum(negatives).alias("stayers"),
            F.sum("wins").alias("wins"),
            F.sum(
                F.when(
                    is_predicted_churn(probability), positives + negatives
                ).otherwise(0)
            ).alias("flagged"),
            F.sum(probability * (positives + negatives)).alias("probabilities"),
            F.sum(
                positives * negative_log_likelihood(probability)
                + negatives * negative_log_likelihood(1.0 - probability)
            ).alias("loss"),
        )
    )
    cross_partition_pairs = positives.cast("double") * exclusive_running_sum(
        "stayers", by, [RANGE_PARTITION_ID]
    )
    row_count = F.sum(positives + negatives)
    return (
        partition_stats.withColumn("wins", F.col("wins") + cross_partition_pairs)
        .groupBy(*by)
        .agg(
            row_count.alias("scored"),
            F.sum(positives).alias("churners"),
            F.sum("flagged").alias("flagged"),
            (F.sum("probabilities") / row_count).alias("mean_probability"),
            (F.sum("loss") / row_count).alias("log_loss"),
            _auc().alias("auc"),
        )
    )


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact, unweighted ``auc`` per group."""
    return score_metrics(scored, by).select(*by, "auc")


def log_loss(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the unweighted mean ``log_loss`` per group, avoiding the sort that the AUC requires."""
    return scored.groupBy(*by).agg(
        F.avg(row_log_loss(F.col(PROBABILITY), F.col(LABEL))).alias("log_loss")
    )


def approx_roc_auc(
    scored: DataFrame, by: Sequence[str], num_quantiles: int = 500
) -> DataFrame:
    """Compute ``approx_auc`` to within ``1.2 / num_quantiles`` of the exact AUC, in one pass and without sorting.

    Each class is summarized by ``num_quantiles`` evenly spaced quantiles of its scores. This shifts its CDF by at
    most ``0.6 / num_quantiles`` for any score distribution, and the AUC by at most the sum of both errors.
    """
    quantile_levels = F.expr(
        f"array({', '.join(f'{(i + 0.5) / num_quantiles!r}D' for i in range(num_quantiles))})"
    )
    class_quantiles = scored.groupBy(*by, LABEL).agg(
        F.count("*").alias("rows"),
        F.percentile_approx(PROBABILITY, quantile_levels, 10 * num_quantiles).alias(
            "quantiles"
        ),
    )
    # Each quantile represents rows / num_quantiles subscribers; defer the division to keep the counts exact.
    counts = (
        class_quantiles.withColumn(PROBABILITY, F.explode("quantiles"))
        .groupBy(*by, PROBABILITY)
        .agg(
            F.sum(F.when(_is_churned(), F.col("rows")).otherwise(0)).alias("churners"),
            F.sum(F.when(_is_churned(), 0).otherwise(F.col("rows"))).alias("stayers"),
        )
    )
    return (
        counts.withColumn("wins", _concordant_pairs(by))
        .groupBy(*by)
        .agg(
            F.expr(f"sum(churners + stayers) div {num_quantiles}").alias("scored"),
            F.expr(f"sum(churners) div {num_quantiles}").alias("churners"),
            _auc().alias("approx_auc"),
        )
    )


def calibration_table(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean predicted probability and observed churn rate in each of ten equal-width score bins."""
    return scored.groupBy(*by, score_bin(F.col(PROBABILITY)).alias("band")).agg(
        F.count("*").alias("subscribers"),
        F.count_if(_is_churned()).alias("churners"),
        F.avg(PROBABILITY).alias("mean_probability"),
        F.avg(_is_churned().cast("int")).alias("churn_rate"),
    )


def segment_metrics(
    scored: DataFrame, dimensions: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Compute churn rate, predicted risk and evaluation metrics for every value of each of the ``dimensions``."""
    string_cols = {
        name: F.coalesce(F.col(name).cast("string"), F.lit(UNKNOWN))
        for name in dimensions
    }
    segments = scored.withColumns(string_cols).unpivot(
        [LABEL, PROBABILITY], list(dimensions), "dimension", "segment"
    )
    return score_metrics(segments, ["dimension", "segment"]).select(
        "dimension",
        "segment",
        F.col("scored").alias("subscribers"),
        (F.col("churners") / F.col("scored")).alias("churn_rate"),
        "mean_probability",
        "flagged",
        "log_loss",
        "auc",
    )


def threshold_sweep(scored: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall at every whole-percent threshold from 1 to 99.

    Each row is counted once, at the highest threshold it meets, so the windows process at most 101 rows.
    """
    probability = F.col(PROBABILITY)
    # Floating-point error can push probability * 100 across an integer, so verify the nearest percent by division.
    nearest_pct = F.rint(probability * 100).cast("int")
    max_threshold_pct = F.when(probability >= nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    thresholds = scored.sparkSession.range(1, 100, numPartitions=1).select(
        F.col("id").cast("int").alias("threshold_pct"), F.lit(None).alias(LABEL)
    )
    binned_df = scored.select(
        max_threshold_pct.alias("threshold_pct"), LABEL
    ).unionByName(thresholds)

    at_or_above = Window.orderBy("threshold_pct").rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    tp = F.col("true_positives")
    fp = F.col("false_positives")
    fn = F.col("false_negatives")
    return (
        count_labels_by_score(binned_df, score="threshold_pct")
        .select(
            "threshold_pct",
            F.sum("churners").over(at_or_above).alias("true_positives"),
            F.sum("stayers").over(at_or_above).alias("false_positives"),
            exclusive_running_sum("churners", [], ["threshold_pct"]).alias(
                "false_negatives"
            ),
            exclusive_running_sum("stayers", [], ["threshold_pct"]).alias(
                "true_negatives"
            ),
        )
        .filter(F.col("threshold_pct").between(1, 99))
        .withColumns(
            {
                "precision": F.try_divide(tp, tp + fp),
                "recall": F.try_divide(tp, tp + fn),
            }
        )
    )


def lift_deciles(scored: DataFrame) -> DataFrame:
    """Compute lift and cumulative gain per decile, ranking subscribers by descending risk and then by key."""
    scores = materialize(scored.select(KEY, LABEL, PROBABILITY))
    deciles = (
        with_row_number(scores, "place", [F.desc(PROBABILITY), KEY])
        .groupBy(
            F.expr(f"int(10 * (place - 1) div {max(scores.count(), 1)}) + 1").alias(
                "decile"
            )
        )
        .agg(
            F.count("*").alias("subscribers"),
            F.count_if(_is_churned()).alias("churners"),
            F.min(PROBABILITY).alias("min_probability"),
        )
    )
    # These unpartitioned windows cover only the ten decile rows.
    running_window = Window.orderBy("decile")
    global_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_churners = F.sum("churners").over(global_window)
    overall_rate = total_churners / F.sum("subscribers").over(global_window)
    return deciles.withColumns(
        {
            "lift": F.try_divide(
                F.col("churners") / F.col("subscribers"), overall_rate
            ),
            "captured": F.try_divide(
                F.sum("churners").over(running_window), total_churners
            ),
        }
    )
