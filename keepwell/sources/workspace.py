"""The workspace directory where jobs store their tables and artifacts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from keepwell.errors import MissingInputError
from keepwell.operators import deliveries
from keepwell.operators.payments import (
    INCREMENTAL_STATE_SCHEMA,
    LEDGER_KEY,
    TRANSACTION_DATE_COLUMN,
    SUMMED_COLUMNS,
)
from keepwell.runtime import new_scratch_dir
from keepwell.schemas import (
    DATE,
    DOUBLE,
    FEATURE_SOURCES,
    INT,
    KEY,
    LABELS,
    LEDGER,
    LONG,
    MEMBERS,
    PAYMENT_FEATURES,
    SCORES,
    STORED_SCORES,
    STRING,
    TIMESTAMP,
    USAGE_FEATURES,
    USER_LOGS,
    schema,
)
from keepwell.settings import MAX_MODEL_NODES, Settings
from keepwell.sources import files
from keepwell.sources.csv_files import CSV_OPTIONS, csv_writer
from keepwell.sources.model_store import ModelStore, RunLog
from keepwell.sources.prediction_log import PredictionLog
from keepwell.sources.publishing import PublishedTable
from keepwell.sources.tables import (
    ABSENT,
    REPLACED,
    AppendTable,
    KeyedTable,
    PartitionedTable,
    partition_by_day,
    partition_by_month,
)

REJECTED_REQUESTS = schema(
    request_id=LONG, received_at=TIMESTAMP, endpoint=STRING, reject_reason=STRING
)
EXPLANATIONS = schema(
    request_id=LONG,
    probability=DOUBLE,
    churn_prediction=INT,
    impact_rank=INT,
    feature=STRING,
    impact=DOUBLE,
    _received_at=TIMESTAMP,
)
MONTHLY_USAGE = schema(
    USER_LOGS,
    log_date=DATE,
    unreadable_day=INT,
    log_month=STRING,
    rejected=BooleanType(),
)
LATEST_SCORES = schema(
    msno=STRING,
    logged_at=TIMESTAMP,
    probability=DOUBLE,
    prediction=INT,
    times_scored=LONG,
    first_flagged_at=TIMESTAMP,
)
REQUEST_COUNTS = schema(
    request_id=LONG,
    hour_start=TIMESTAMP,
    endpoint=STRING,
    deliveries=LONG,
    outcome=STRING,
)
REQUEST_HEALTH = schema(
    hour_start=TIMESTAMP,
    endpoint=STRING,
    deliveries=LONG,
    requests=LONG,
    rejected=LONG,
    empty_requests=LONG,
)


def _ledger_table(
    spark: SparkSession, path: str, base_schema: StructType
) -> KeyedTable:
    replaced_schema = schema(**dict.fromkeys(SUMMED_COLUMNS, INT))
    return KeyedTable(
        spark,
        path,
        schema(base_schema, **{REPLACED: replaced_schema}),
        LEDGER_KEY,
        periods=partition_by_month(TRANSACTION_DATE_COLUMN),
    )


class DeliveryTables:
    """Ingestion tables: the raw delivered ``lines``, and the derived typed ``rows``, rejected records and ``audit``."""

    def __init__(self, spark: SparkSession, path: str):
        self.lines = AppendTable(spark, f"{path}/lines", deliveries.LINES_SCHEMA)
        self.audit = AppendTable(
            spark,
            f"{path}/audit",
            deliveries.AUDIT_SCHEMA,
            partition_by_day("arrived_at"),
        )
        self.refused_lines = AppendTable(
            spark, f"{path}/refused_lines", deliveries.REJECTED_LINES_SCHEMA
        )
        self.refused_labels = AppendTable(
            spark,
            f"{path}/refused_labels",
            schema(deliveries.delivered_schema("train_labels"), reason=STRING),
        )
        self.rows = {
            dataset: AppendTable(
                spark, f"{path}/{dataset}", deliveries.delivered_schema(dataset)
            )
            for dataset in FEATURE_SOURCES
        }


class CurrentTables:
    """The tables of one build: ``features``, ``scores``, and the source exports with all deliveries merged in."""

    def __init__(self, spark: SparkSession, path: str):
        self.labels = KeyedTable(
            spark,
            f"{path}/labels",
            schema(LABELS, deliveries.ARRIVAL_SCHEMA),
            [KEY],
            open_ended=True,
        )
        self.members = KeyedTable(
            spark,
            f"{path}/members",
            schema(MEMBERS, deliveries.ARRIVAL_SCHEMA),
            [KEY],
            open_ended=True,
        )
        self.ledger = _ledger_table(
            spark, f"{path}/ledger", schema(LEDGER, deliveries.ARRIVAL_SCHEMA)
        )
        self.payment_features = KeyedTable(
            spark,
            f"{path}/payment_features",
            schema(PAYMENT_FEATURES, INCREMENTAL_STATE_SCHEMA),
            [KEY],
        )
        self.usage_features = KeyedTable(
            spark, f"{path}/usage_features", USAGE_FEATURES, [KEY]
        )
        self.features = KeyedTable(
            spark, f"{path}/features", schema(msno=STRING), [KEY], open_ended=True
        )
        self.scores = KeyedTable(
            spark,
            f"{path}/scores",
            schema(STORED_SCORES, old_probability=DOUBLE),
            [KEY],
        )
        # This table's version tracks the feature table version last used for training.
        self.retrainings = AppendTable(
            spark, f"{path}/retrainings", schema(run_id=STRING)
        )


class StreamTables:
    """The tables maintained by streaming jobs."""

    def __init__(self, spark: SparkSession, path: str):
        self.ledger = _ledger_table(spark, f"{path}/ledger", LEDGER)
        self.payment_features = KeyedTable(
            spark,
            f"{path}/payment_features",
            schema(PAYMENT_FEATURES, INCREMENTAL_STATE_SCHEMA),
            [KEY],
        )
        self.usage_features = KeyedTable(
            spark, f"{path}/usage_features", USAGE_FEATURES, [KEY]
        )
        self.latest_scores = KeyedTable(
            spark, f"{path}/latest_scores", LATEST_SCORES, [KEY]
        )
        self.request_tallies = AppendTable(
            spark,
            f"{path}/request_tallies",
            REQUEST_COUNTS,
            partition_by_day("hour_start"),
        )
        self.request_health = KeyedTable(
            spark, f"{path}/request_health", REQUEST_HEALTH, ["hour_start", "endpoint"]
        )


class Workspace:
    """A catalog of all tables stored under ``root``. Tables are created on first write.

    Outputs for external tools are written to ``<root>/<name>``, unless ``published`` overrides the path for that name.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        published: Mapping[str, str] | None = None,
        max_model_nodes: int = MAX_MODEL_NODES,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.published = published or {}
        self.models = ModelStore(spark, self.path("models"), max_model_nodes)
        self.runs = RunLog(spark, self.path("runs"))
        self.predictions = PredictionLog(spark, self.path("prediction_log"))
        self.explanations = AppendTable(
            spark,
            self.path("explanations"),
            EXPLANATIONS,
            partition_by_day("_received_at"),
        )
        self.monthly_usage = PartitionedTable(
            spark, self.path("monthly_usage"), MONTHLY_USAGE, "log_month", "rejected"
        )
        self.delivered = DeliveryTables(spark, self.path("delivered"))
        self.streamed = StreamTables(spark, self.path("streamed"))
        self._builds: dict[int, CurrentTables] = {}
        self._refusals: dict[str, AppendTable] = {}

    @classmethod
    def from_settings(cls, spark: SparkSession, settings: Settings) -> "Workspace":
        """Create a workspace from ``settings``."""
        return cls(
            spark, settings.workspace, settings.published, settings.max_model_nodes
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the session's shared directory, for a one-off run."""
        return cls(spark, new_scratch_dir(spark))

    def path(self, name: str) -> str:
        """Return the path of ``name`` in the workspace."""
        return f"{self.root}/{name}"

    @property
    def current(self) -> CurrentTables:
        """The tables of the latest completed build, which all jobs read and refreshes update."""
        return self._build(self._last_build())

    def refused_requests(self, endpoint: str) -> AppendTable:
        """Return the table of rejected requests for ``endpoint``, with their rejection reasons."""
        path = self.path(f"refused_requests/{endpoint}")
        table = AppendTable(
            self.spark, path, REJECTED_REQUESTS, partition_by_day("received_at")
        )
        return self._refusals.setdefault(endpoint, table)

    def table(self, name: str) -> PublishedTable:
        """Return the published table ``name``. Each write fully overwrites it at the same path."""
        return PublishedTable(self.spark, self.published.get(name, self.path(name)))

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table and read it back."""
        return self.spark.read.schema(df.schema).parquet(
            self.table(name).replace(df.write.format("parquet"))
        )

    def write_partitions(
        self, name: str, df: DataFrame, partition_col: str
    ) -> DataFrame:
        """Overwrite the Parquet partitions present in ``df`` and return the full table."""
        table = PartitionedTable(self.spark, self.path(name), df.schema, partition_col)
        table.replace_partitions(df)
        return table.read()

    def write_features(self, features_df: DataFrame) -> DataFrame:
        """Replace the feature table by starting a new build from ``features_df``, and read it back."""
        table = self._build(self._last_build() + 1).features
        table.start_from(features_df)
        return table.read()

    def read_features(self) -> DataFrame:
        """Read the feature table with all refreshes applied. Raise ``MissingInputError`` if no build has completed."""
        table = self.current.features
        if table.version == ABSENT:
            raise MissingInputError(
                f"There is no feature table in {self.root}; build the features first"
            )
        return table.read()

    def publish_features(self) -> DataFrame:
        """Overwrite the ``features`` output with a plain Parquet snapshot of the feature table, and return it."""
        return self.write_table("features", self.read_features())

    def write_scores_csv(
        self, scored_df: DataFrame, model_id: int, name: str = "scores"
    ) -> str:
        """Overwrite the CSV export (with header) of subscriber key, probability, class and model; return its path."""
        export_df = scored_df.select(
            *SCORES.names, F.lit(model_id).cast("bigint").alias("model_id")
        )
        return self.table(name).replace(csv_writer(export_df))

    def read_scores_csv(self, name: str = "scores") -> DataFrame:
        """Read the exported scores. Keys are never null, so an empty key field is read as an empty string.

        Keys may contain line breaks, so files are not splittable. Each file is at most one task's output.
        """
        reader = self.spark.read.options(**CSV_OPTIONS, multiLine=True, lineSep="\n")
        return reader.csv(self.table(name).location(), STORED_SCORES).fillna("", KEY)

    def _last_build(self) -> int:
        build_dirs = files.glob(self.spark, f"{files.literal_path(self.root)}/builds/*")
        build_ids = sorted(
            (int(build_dir.rpartition("/")[2]) for build_dir in build_dirs),
            reverse=True,
        )
        return next(
            (
                build_id
                for build_id in build_ids
                if self._build(build_id).features.version != ABSENT
            ),
            0,
        )

    def _build(self, build_id: int) -> CurrentTables:
        return self._builds.setdefault(
            build_id, CurrentTables(self.spark, self.path(f"builds/{build_id:06d}"))
        )
