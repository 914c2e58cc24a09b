"""Build the feature table: one row per subscriber, combining member, payment and usage features."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwell.errors import RowCountError
from keepwell.operators.frames import fill_numeric, masked_column_reader
from keepwell.operators.members import build_member_features, member_tenure
from keepwell.operators.payments import (
    TRANSACTION_DATE_COLUMN,
    clean_transactions,
    payment_aggregates,
    transaction_features,
    transaction_tenure,
)
from keepwell.operators.sampling import IN_SAMPLE, sample_predicate
from keepwell.operators.usage import (
    cap_usage_seconds,
    recent_usage_ratio,
    usage_aggregates,
    usage_features,
    usage_since,
)
from keepwell.schemas import KEY
from keepwell.settings import FeatureDates, UsageSample

AS_OF = "as_of"


class ActivityTables(NamedTuple):
    """The raw source tables for subscriber profiles and activity."""

    members: DataFrame
    payments: DataFrame
    user_logs: DataFrame


def build_feature_groups(
    activity: ActivityTables, dates: FeatureDates
) -> dict[str, DataFrame]:
    """Build the three feature groups, keyed by name, each with one row per subscriber in its source data."""
    return {
        "member": build_member_features(activity.members, dates.cutoff),
        "payment": transaction_features(activity.payments, dates.cutoff),
        "usage": usage_features(activity.user_logs, dates),
    }


def join_feature_groups(
    subscribers: DataFrame, *feature_groups: DataFrame, on: Sequence[str] = (KEY,)
) -> DataFrame:
    """Left join each feature group to ``subscribers``, leaving nulls for unmatched subscribers.

    Feature groups are pre-aggregated by the join key, so the joins are free of skew and reuse that shuffle.
    """
    for feature_group in feature_groups:
        subscribers = subscribers.join(feature_group, list(on), "left")
    return subscribers


def build_features(
    subscribers: DataFrame,
    activity: ActivityTables,
    dates: FeatureDates = FeatureDates(),
    usage_sample: UsageSample | None = None,
) -> DataFrame:
    """Build one feature row per row of ``subscribers``, keeping its columns. Missing numeric values become 0.

    With a ``usage_sample``, the usage log is filtered to the sampled subscribers at scan time, all other
    subscribers get zero usage, and a final ``in_sample`` column flags the sampled ones.
    """
    if usage_sample is None:
        return fill_numeric(
            join_feature_groups(
                subscribers, *build_feature_groups(activity, dates).values()
            )
        )
    is_sampled = sample_predicate(subscribers, usage_sample.fraction, usage_sample.seed)
    sampled_activity = activity._replace(
        user_logs=activity.user_logs.filter(is_sampled)
    )
    return build_features(subscribers, sampled_activity, dates).withColumn(
        IN_SAMPLE, is_sampled
    )


def build_features_as_of(
    subscribers: DataFrame,
    activity: ActivityTables,
    snapshots: Mapping[date, FeatureDates],
    count_usage: bool = False,
) -> DataFrame:
    """Build point-in-time features: one row per ``as_of`` date and subscriber, ignoring later activity.

    ``snapshots`` maps each ``as_of`` date to its feature dates. Each input is scanned once, and a subscriber's
    snapshots stay in one row, as arrays, through the shuffles and joins; they are exploded only at the end.
    ``count_usage`` adds ``usage_rows``, the number of log rows aggregated into each snapshot.
    """
    payment_structs = []
    usage_structs = []
    date_structs = []
    for as_of, dates in snapshots.items():
        payment_structs.append(
            F.struct(
                *payment_aggregates(
                    masked_column_reader(F.col(TRANSACTION_DATE_COLUMN) <= as_of)
                )
            )
        )
        masked_col = masked_column_reader(
            F.col("log_date").between(dates.usage_start, as_of)
        )
        counts = [F.count(masked_col(KEY)).alias("usage_rows")] if count_usage else []
        usage_structs.append(
            F.struct(*usage_aggregates(dates.recent_start, masked_col), *counts)
        )
        date_structs.append(
            F.struct(F.lit(as_of).alias(AS_OF), F.lit(dates.cutoff).alias("cutoff"))
        )

    logs = cap_usage_seconds(
        usage_since(
            activity.user_logs, min(dates.usage_start for dates in snapshots.values())
        )
    )
    cutoff = F.col("_view.cutoff")
    snapshot_index = F.col("_place")
    return (
        join_feature_groups(
            subscribers,
            build_member_features(activity.members, min(snapshots)),
            clean_transactions(activity.payments)
            .groupBy(KEY)
            .agg(F.array(*payment_structs).alias("_paid")),
            logs.groupBy(KEY).agg(F.array(*usage_structs).alias("_heard")),
        )
        .select("*", F.posexplode(F.array(*date_structs)).alias("_place", "_view"))
        .withColumns(
            {
                "_paid": F.get("_paid", snapshot_index),
                "_heard": F.get("_heard", snapshot_index),
            }
        )
        .transform(member_tenure, cutoff)
        .select(f"_view.{AS_OF}", "*", "_paid.*")
        .transform(transaction_tenure, cutoff)
        .select("*", "_heard.*")
        .transform(recent_usage_ratio)
        .drop("_place", "_view", "_paid", "_heard")
        .transform(fill_numeric)
    )


def check_row_count(labels: DataFrame, features: DataFrame) -> int:
    """Return the feature row count, raising ``RowCountError`` if it differs from the label count.

    Counting does not compute the features: Spark prunes the joins to aggregates, which cannot add rows.
    """
    label_rows = labels.count()
    feature_rows = features.count()
    if label_rows != feature_rows:
        raise RowCountError(
            f"{label_rows} labels gave {feature_rows} feature rows; is a member key repeated?"
        )
    return feature_rows
