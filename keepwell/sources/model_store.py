"""Model persistence and run tracking."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.errors import ModelTooLargeError
from keepwell.models.node_table import ModelRegistry, to_node_table
from keepwell.models.trees import Ensemble
from keepwell.operators.model_records import as_reported, feature_importance
from keepwell.runtime import create_local_df, materialize
from keepwell.schemas import (
    INT,
    LONG,
    MODEL_META,
    MODEL_NODES,
    RUN_METRICS,
    RUN_PARAMS,
    STRING,
    schema,
)
from keepwell.settings import MAX_MODEL_NODES
from keepwell.sources.tables import AppendTable

IMPORTANCE_SCHEMA = schema(
    model_id=LONG, importance_rank=INT, feature=STRING, split_count=LONG
)


class ModelStore:
    """Stores the ``nodes``, feature ``importance`` and ``meta`` row of every published model.

    Models exceeding ``max_nodes`` cannot be loaded for scoring, so they are rejected before anything is written.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_nodes: int = MAX_MODEL_NODES
    ):
        self.spark = spark
        self.max_nodes = max_nodes
        self.meta = AppendTable(spark, f"{path}/meta", MODEL_META)
        self.nodes = AppendTable(spark, f"{path}/nodes", MODEL_NODES)
        self.importance = AppendTable(spark, f"{path}/importance", IMPORTANCE_SCHEMA)

    def saved(self) -> ModelRegistry:
        """Return a snapshot of the published models. Call again to pick up newer ones."""
        return ModelRegistry(self.meta.read(), self.nodes.read(), self.max_nodes)

    def start_from(self, registry: ModelRegistry) -> None:
        """Bootstrap an empty store from an existing model registry."""
        (max_node_count,) = (
            registry.nodes.groupBy("model_id").count().agg(F.max("count")).first()
        )
        self._check_size(max_node_count or 0)
        self.nodes.start_from(registry.nodes)
        self.meta.start_from(registry.meta)

    def publish(
        self,
        model: Ensemble,
        metrics: Mapping[str, float | None],
        run_id: str | None = None,
        name: str = "retention-main",
        version: str = "1.0.0",
        trained_at: datetime | None = None,
    ) -> int:
        """Save ``model`` as the current model, with its holdout ``metrics``, and return its new ID.

        Metadata is committed last, so a partial failure leaves the previous model current. ``trained_at`` is
        clamped to be no earlier than the previous model's, so publishing always takes effect.
        """
        self._check_size(sum(1 for tree in model.trees for _ in tree.walk()))
        (last_id,) = self.nodes.read().agg(F.max("model_id")).first()
        (last_trained_micros,) = (
            self.meta.read().agg(F.max(F.unix_micros("trained_at"))).first()
        )
        model_id = (last_id or 0) + 1
        meta_row = {
            **metrics,
            "model_id": model_id,
            "model_name": name,
            "model_version": version,
            "trained_at": trained_at or datetime.now(UTC),
            "num_features": len(model.feature_names),
            "num_trees": len(model.trees),
            "run_id": run_id,
            "feature_names": model.feature_names,
        }
        min_trained_at = F.timestamp_micros(F.lit(last_trained_micros).cast("bigint"))
        meta_df = (
            create_local_df(self.spark, [meta_row], MODEL_META)
            .withColumn("trained_at", F.greatest("trained_at", min_trained_at))
            .transform(as_reported, "val_logloss", "val_auc")
        )
        self.nodes.commit(
            to_node_table(self.spark, model)
            .withColumn("model_id", F.lit(model_id))
            .coalesce(1)
        )
        self.importance.commit(
            feature_importance(
                meta_df, self.nodes.read().filter(F.col("model_id") == model_id)
            )
        )
        self.meta.commit(meta_df)
        return model_id

    def _check_size(self, n_nodes: int) -> None:
        if n_nodes > self.max_nodes:
            raise ModelTooLargeError(
                f"A model of {n_nodes} nodes is more than max_model_nodes, {self.max_nodes}, allows"
            )


class RunLog:
    """Tracks ``metrics`` and ``params`` of training, validation and evaluation runs. Creates tables on first write."""

    def __init__(self, spark: SparkSession, path: str):
        self.metrics = AppendTable(spark, f"{path}/metrics", RUN_METRICS)
        self.params = AppendTable(spark, f"{path}/params", RUN_PARAMS)

    def start_from(self, metrics: DataFrame, params: DataFrame) -> None:
        """Bootstrap an empty log from existing run history."""
        self.params.start_from(params)
        self.metrics.start_from(metrics)

    def log_run_metrics(
        self,
        run_id: str,
        run_name: str,
        params: Mapping[str, object],
        step_metrics: Iterable[tuple[int, Mapping[str, float | None]]],
        logged_at: datetime | None = None,
    ) -> None:
        """Log a run's parameters as strings and its metrics by step (the 1-based fold, or 0 for the whole run).

        Null values and rows already logged are skipped, so retrying an interrupted run creates no duplicates.
        """
        run = {
            "run_id": run_id,
            "run_name": run_name,
            "logged_at": logged_at or datetime.now(UTC),
        }
        param_rows = [
            {**run, "param": k, "param_value": str(v)}
            for k, v in params.items()
            if v is not None
        ]
        metric_rows = [
            {**run, "metric": metric, "step": step, "metric_value": float(value)}
            for step, metrics in step_metrics
            for metric, value in metrics.items()
            if value is not None
        ]
        _insert_if_absent(self.params, param_rows, ["run_id", "param"])
        _insert_if_absent(self.metrics, metric_rows, [*run, "metric", "step"])

    def read(self) -> DataFrame:
        """Return the union of both tables, with ``kind`` marking each row's ``name`` as a metric or a param."""
        metrics_df, params_df = (
            table.read().withColumnRenamed(kind, "name").withColumn("kind", F.lit(kind))
            for kind, table in (("metric", self.metrics), ("param", self.params))
        )
        return metrics_df.unionByName(params_df, allowMissingColumns=True).select(
            "kind",
            "run_id",
            "run_name",
            "name",
            "step",
            "metric_value",
            "param_value",
            "logged_at",
        )


def _insert_if_absent(
    table: AppendTable, rows: Sequence[Mapping], join_keys: list[str]
) -> None:
    incoming_df = create_local_df(table.spark, rows, table.schema)
    table.commit_unless_empty(
        materialize(incoming_df.join(table.read(), join_keys, "left_anti").coalesce(1))
    )
