"""Individual feature engineering steps, each run over its full table, for tracing how a value is derived."""

from pyspark.sql import DataFrame, SparkSession

from keepwell.operators import features, frames, members, payments, usage
from keepwell.queries.features import DATES, feature_rows
from keepwell.runtime import create_local_df
from keepwell.schemas import AGE_GROUP, KEY, LONG, schema
from keepwell.sources.raw import RawTables


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return RawTables(spark, data_dir).read(table_name)


def _build_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.clean_transactions(_read_table(spark, data_dir, "payments"))


def clean_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's age capped at 100, or null if none was provided."""
    return members.clean_age(_read_table(spark, data_dir, "members")).select(KEY, "bd")


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's gender, filling nulls with ``unknown``."""
    return frames.fill_unknown(
        _read_table(spark, data_dir, "members"), "gender"
    ).select(KEY, "gender")


def member_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's registration date and tenure in days as of the cutoff."""
    tenure_df = members.member_tenure(
        _read_table(spark, data_dir, "members"), DATES.cutoff
    )
    return tenure_df.select(KEY, "registration_init_time", "tenure_days")


def age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's raw age and age group."""
    return members.age_group(_read_table(spark, data_dir, "members")).select(
        KEY, "bd", AGE_GROUP
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each payment's transaction and expiry dates. Invalid dates become null."""
    date_columns = (payments.TRANSACTION_DATE_COLUMN, payments.EXPIRE_DATE)
    return frames.parse_dates(
        _read_table(spark, data_dir, "payments"), *date_columns
    ).select("src_seq", *date_columns)


def valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to payments with a non-null key, valid dates and a transaction date on or before expiry."""
    return payments.valid_transactions(_read_table(spark, data_dir, "payments"))


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid payments by subscriber and date, keeping the last record in source order."""
    return payments.dedup_transactions(valid_transactions(spark, data_dir))


def discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discount on each raw payment."""
    return payments.discounts(_read_table(spark, data_dir, "payments")).select(
        "src_seq", "discount_amount", "has_discount"
    )


def last_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's latest payment in the ledger."""
    return payments.last_transaction(_build_ledger(spark, data_dir))


def transaction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments per subscriber into counts, sums, averages and the first payment date."""
    return payments.transaction_totals(_build_ledger(spark, data_dir))


def transaction_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of days from each subscriber's first payment to the cutoff."""
    tenure_df = payments.transaction_tenure(
        transaction_totals(spark, data_dir), DATES.cutoff
    )
    return tenure_df.select(KEY, "trans_tenure_days")


def join_last_and_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's latest payment together with their payment aggregates."""
    return payments.transaction_summary(_build_ledger(spark, data_dir))


def usage_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the usage log to the rows used for features, from the usage start date onwards."""
    return usage.usage_since(
        _read_table(spark, data_dir, "user_logs"), DATES.usage_start
    )


def cap_usage_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filtered usage rows with listening seconds clipped to one day."""
    return usage.cap_usage_seconds(usage_since(spark, data_dir))


def usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum play counts and clipped listening seconds per subscriber."""
    return usage.usage_totals(cap_usage_seconds(spark, data_dir))


def recent_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum recent listening seconds for each subscriber with recent activity."""
    return usage.recent_usage(
        usage.cap_usage_seconds(_read_table(spark, data_dir, "user_logs")),
        DATES.recent_start,
    )


def join_recent_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's usage totals and recent listening seconds (0 if there is no recent activity)."""
    return usage.usage_summary(cap_usage_seconds(spark, data_dir), DATES.recent_start)


def recent_usage_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subscriber's ratio of recent to total listening seconds."""
    return usage.recent_usage_ratio(join_recent_usage(spark, data_dir)).select(
        KEY, "recent_secs_ratio"
    )


def restrict_to_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the usage totals to labelled subscribers."""
    return frames.filter_to_users(
        usage_totals(spark, data_dir), _read_table(spark, data_dir, "train_labels")
    )


def join_feature_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the feature groups to the labels without filling nulls, so missing values stay distinct from zeros."""
    raw = RawTables(spark, data_dir)
    feature_groups = features.build_feature_groups(raw.activity(), DATES)
    return features.join_feature_groups(
        raw.read("train_labels"), *feature_groups.values()
    )


def fill_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing numeric values in the joined feature rows with 0."""
    return frames.fill_numeric(join_feature_blocks(spark, data_dir))


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature row count, raising an error if it differs from the label count."""
    row_count = features.check_row_count(
        _read_table(spark, data_dir, "train_labels"), feature_rows(spark, data_dir)
    )
    return create_local_df(
        spark, [{"feature_rows": row_count}], schema(feature_rows=LONG)
    )
