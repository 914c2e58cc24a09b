"""Queries that audit and ingest delivered CSV files and merge them into stored tables, features and scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.functions.probability import is_predicted_churn
from keepwell.operators.deliveries import (
    audit_lines,
    add_arrival_number,
    split_deliveries,
)
from keepwell.plans import refresh
from keepwell.plans.features import build_feature_table
from keepwell.plans.ingest import load_deliveries
from keepwell.plans.refresh import Refresher
from keepwell.plans.scoring import export_scores
from keepwell.schemas import (
    FEATURE_SOURCES,
    KEY,
    LABEL,
    MEMBERS,
    PREDICTION,
    PROBABILITY,
    file_schema,
)
from keepwell.sources.raw import RawTables
from keepwell.sources.tables import INITIAL, VERSION
from keepwell.sources.workspace import Workspace


def _load_deliveries(spark: SparkSession, data_dir: str, *datasets: str) -> Refresher:
    raw = RawTables(spark, data_dir)
    workspace = Workspace.scratch(spark)
    load_deliveries(raw.read("raw_files"), workspace, datasets)
    return Refresher(raw, workspace)


def _load_delivered_rows(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return _load_deliveries(spark, data_dir, dataset).delivered.rows[dataset].read()


def audit_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected lines, and missing and extra header columns, for each delivered file."""
    return audit_lines(
        split_deliveries(RawTables(spark, data_dir).read("raw_files"))
    ).drop("arrived_at")


def ingest_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered member files into a typed table."""
    return _load_delivered_rows(spark, data_dir, "members").drop("arrived_at")


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered payment files and add the arrival sequence number used to resolve same-day corrections."""
    payments_df = add_arrival_number(_load_delivered_rows(spark, data_dir, "payments"))
    return payments_df.select(
        "file_id", "row_no", "arrival_no", *file_schema("payments").names
    )


def ingest_usage_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered usage files into a typed table with parsed dates."""
    return _load_delivered_rows(spark, data_dir, "user_logs").drop("arrived_at")


def upsert_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered members and mark each row as inserted, updated or unchanged relative to the raw table."""
    refresher = _load_deliveries(spark, data_dir, "members")
    refresher.merge_members()
    record = F.struct(*MEMBERS.names)
    baseline_df = refresher.raw.read("members").select(KEY, record.alias("exported"))
    is_unchanged = record == F.col("exported")
    outcome = (
        F.when(F.isnull("exported"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return (
        refresher.current.members.read()
        .join(baseline_df, KEY, "left")
        .select(*MEMBERS.names, outcome.alias("outcome"))
    )


def upsert_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected labels and return each label with its previous value from the raw table."""
    refresher = _load_deliveries(spark, data_dir, "train_labels")
    refresher.merge_labels()
    baseline_df = refresher.raw.read("train_labels").withColumnRenamed(
        LABEL, "previous_is_churn"
    )
    return (
        refresher.current.labels.read()
        .select(KEY, LABEL)
        .join(baseline_df, KEY, "left")
    )


def merge_usage_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge delivered usage into the stored per-subscriber aggregates."""
    refresher = _load_deliveries(spark, data_dir, "user_logs")
    refresher.merge_usage()
    return refresher.current.usage_features.read()


def merge_transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge delivered payments and corrections into the stored ledger and payment features."""
    refresher = _load_deliveries(spark, data_dir, "payments")
    refresher.merge_payments()
    return refresher.current.payment_features.read()


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the stored feature table from all deliveries; ``touched`` flags the recomputed rows."""
    refresher = _load_deliveries(spark, data_dir, *FEATURE_SOURCES)
    refresher.refresh_features()
    return (
        refresher.current.features.read_versioned()
        .withColumn("touched", F.col(VERSION) > INITIAL)
        .drop(VERSION)
    )


def rescore_touched_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the subscribers affected by deliveries and flag those newly predicted to churn."""
    refresher = _load_deliveries(spark, data_dir, *FEATURE_SOURCES)
    refresher.refresh_scores(refresher.raw.models().current())
    was_flagged = F.coalesce(is_predicted_churn(F.col("old_probability")), F.lit(False))
    return refresher.current.scores.read(after=INITIAL).select(
        KEY,
        "old_probability",
        F.col(PROBABILITY).alias("new_probability"),
        F.col(PREDICTION).alias("new_prediction"),
        ((F.col(PREDICTION) == 1) & ~was_flagged).alias("newly_flagged"),
    )


def refresh_score_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish features and scores, apply all deliveries, republish, and join the two published outputs."""
    raw = RawTables(spark, data_dir)
    workspace = Workspace.scratch(spark)
    saved_models = raw.models()
    build_feature_table(raw, workspace)
    export_scores(workspace, saved_models)
    refresh.refresh_score_publish(raw, workspace, saved_models)
    joined_df = spark.read.parquet(workspace.table("features").location()).join(
        workspace.read_scores_csv(), KEY, "full"
    )
    return joined_df.select(
        KEY,
        LABEL,
        "bd",
        "trans_count",
        "total_secs_sum",
        "model_id",
        PROBABILITY,
        PREDICTION,
    )
