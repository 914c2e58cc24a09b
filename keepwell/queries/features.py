"""Queries that build the feature table and its three feature groups and run data quality checks on the inputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keepwell.operators import features, members, payments, profiles, quality, usage
from keepwell.plans import features as jobs
from keepwell.settings import FeatureDates, UsageSample
from keepwell.sources.raw import RawTables
from keepwell.sources.workspace import Workspace

DATES = FeatureDates()
MONTH_ENDS = (date(2017, 1, 31), date(2017, 2, 28), date(2017, 3, 31))


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lazy DataFrame with one feature row per labelled subscriber, without writing any data."""
    raw = RawTables(spark, data_dir)
    return features.build_features(raw.read("train_labels"), raw.activity())


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table, one row per labelled subscriber, and read it back."""
    return jobs.build_feature_table(
        RawTables(spark, data_dir), Workspace.scratch(spark)
    )


def build_features_sampled_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table, aggregating usage for only a 10% random sample of subscribers to reduce cost."""
    return jobs.build_feature_table(
        RawTables(spark, data_dir), Workspace.scratch(spark), usage_sample=UsageSample()
    )


def feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write point-in-time feature snapshots for three month ends."""
    return jobs.store_snapshots(
        RawTables(spark, data_dir), Workspace.scratch(spark), MONTH_ENDS
    )


def member_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned member records with tenure and age group."""
    return members.build_member_features(
        RawTables(spark, data_dir).read("members"), DATES.cutoff
    )


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's latest payment, payment totals and averages, and payment tenure."""
    return payments.transaction_features(
        RawTables(spark, data_dir).read("payments"), DATES.cutoff
    )


def usage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's usage totals and ratio of recent to total listening time."""
    return usage.usage_features(RawTables(spark, data_dir).read("user_logs"), DATES)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger of valid payments, deduplicated by subscriber and day, with parsed dates and discounts."""
    return jobs.store_ledger(
        RawTables(spark, data_dir).read("payments"), Workspace.scratch(spark)
    )


def order_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw payments, numbered chronologically per subscriber, with their cleaning status."""
    return payments.order_transactions(RawTables(spark, data_dir).read("payments"))


def store_usage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the usage log with parsed dates, partitioned by month, and return a summary of each partition."""
    return jobs.store_usage_by_month(
        RawTables(spark, data_dir).read("user_logs"), Workspace.scratch(spark)
    )


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the five raw input tables."""
    return jobs.input_shapes(RawTables(spark, data_dir))


def raw_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows modified or dropped by each cleaning rule."""
    return quality.raw_data_quality(RawTables(spark, data_dir).activity())


def check_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled subscribers matched by each feature group. Raise an error if a join would fan out."""
    raw = RawTables(spark, data_dir)
    return quality.join_coverage(
        raw.read("train_labels"), features.build_feature_groups(raw.activity(), DATES)
    )


def approx_active_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day active subscriber counts."""
    return profiles.approx_active_subscribers(
        RawTables(spark, data_dir).read("user_logs")
    )


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of raw listening seconds."""
    return profiles.approx_usage_quantiles(RawTables(spark, data_dir).read("user_logs"))
