"""Append-only log of all served predictions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.functions.json_text import numeric_map_to_json
from keepwell.operators.ranking import row_index_in_partition
from keepwell.runtime import materialize
from keepwell.schemas import KEY, LONG, PREDICTION, PREDICTION_LOG, PROBABILITY, schema
from keepwell.sources.tables import ABSENT, AppendTable, partition_by_day

# Each version reserves its own ID range, so writers need no coordination. This size allows eight million versions.
IDS_PER_VERSION = 1 << 40


class PredictionLog(AppendTable):
    """Prediction log partitioned by day, with IDs that increase across versions. Created on the first append.

    New rows include the model ID and, for individual requests, the request ID, which makes appends safe to retry.
    Any number of batch runs may be logged concurrently with a single job logging requests.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            schema(PREDICTION_LOG, model_id=LONG, request_id=LONG),
            partition_by_day("logged_at"),
        )

    def start_from(self, history_df: DataFrame) -> None:
        """Bootstrap a missing log, committing the history as the version whose ID range contains its highest ID."""
        if self.version == ABSENT:
            (max_log_id,) = history_df.agg(
                F.greatest(F.max("log_id"), F.lit(0))
            ).first()
            self.commit(history_df, max_log_id // IDS_PER_VERSION)

    def batch_run(self, logged_at: datetime) -> DataFrame:
        """Return the rows appended by ``log_batch_predictions`` for the run at ``logged_at``."""
        is_batch = F.col(KEY).isNotNull() & F.col("model_id").isNotNull()
        partition_df = self.read(periods=[logged_at.astimezone(UTC).date().isoformat()])
        return partition_df.filter(is_batch & (F.col("logged_at") == F.lit(logged_at)))

    def requests(self) -> DataFrame:
        """Return the rows appended by ``log_request_predictions``."""
        return self.read().filter(F.col("request_id").isNotNull())

    def with_origins(self) -> DataFrame:
        """Return all rows with their ``origin`` (earlier, batch or request) and ``source_key`` within that origin."""
        is_legacy = F.col("model_id").isNull()
        is_request = F.col("request_id").isNotNull()
        origin = (
            F.when(is_legacy, "earlier").when(is_request, "request").otherwise("batch")
        )
        key = F.coalesce(
            F.when(is_legacy, F.col("log_id"))
            .otherwise(F.col("request_id"))
            .cast("string"),
            F.col(KEY),
        )
        return self.read().select(
            origin.alias("origin"), key.alias("source_key"), *PREDICTION_LOG.names
        )

    def log_batch_predictions(
        self, scored_df: DataFrame, model_id: int, logged_at: datetime
    ) -> None:
        """Append subscriber scores under one run timestamp, unless that run is already logged or being logged."""
        if self.batch_run(logged_at).isEmpty():
            run_columns = {"logged_at": F.lit(logged_at), "model_id": F.lit(model_id)}
            idempotency_token = f"run{logged_at.astimezone(UTC):%Y%m%dT%H%M%S%f}"
            self._append(
                scored_df.select(KEY, PROBABILITY, PREDICTION).withColumns(run_columns),
                idempotency_token,
            )

    def log_request_predictions(self, scored_df: DataFrame) -> None:
        """Append scored requests, using ``received_at`` as the log timestamp and serializing features to JSON."""
        features_json = F.when(
            F.size("features") > 0, numeric_map_to_json(F.col("features"))
        )
        self._append(
            scored_df.withColumns(
                {"logged_at": F.col("received_at"), "features": features_json}
            )
        )

    def _append(self, scored_df: DataFrame, idempotency_token: str = "") -> None:
        renamed_df = scored_df.withColumnsRenamed(
            {PROBABILITY: "probability", PREDICTION: "prediction"}
        )
        df = materialize(self._conform(renamed_df))
        if df.isEmpty():
            return
        # Interleave IDs across partitions to avoid a count or a sort.
        offset = (
            row_index_in_partition() * df.rdd.getNumPartitions()
            + F.spark_partition_id()
        )
        checked_offset = F.when(
            F.col("log_id") < IDS_PER_VERSION, F.col("log_id")
        ).otherwise(F.raise_error("Too many log rows"))
        version = self._claim()
        log_df = df.withColumn("log_id", offset).withColumn(
            "log_id", checked_offset + version * IDS_PER_VERSION
        )
        self._store(log_df, version, idempotency_token)
