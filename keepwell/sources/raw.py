"""Read raw input tables from Parquet or CSV exports."""

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keepwell.errors import MissingInputError, NoModelError
from keepwell.models.node_table import ModelRegistry
from keepwell.operators.exports import FILLED
from keepwell.operators.features import ActivityTables
from keepwell.runtime import run_concurrently
from keepwell.schemas import DATE, DATE_COLUMNS, TABLE_SCHEMAS, file_schema, schema
from keepwell.settings import RawLayout
from keepwell.sources import files
from keepwell.sources.csv_files import csv_columns, read_csv


class RawTables:
    """Reads input tables by name using their declared schemas. A plain path is treated as a Parquet directory."""

    def __init__(self, spark: SparkSession, layout: RawLayout | str):
        self.spark = spark
        self.layout = (
            layout if isinstance(layout, RawLayout) else RawLayout(str(layout))
        )

    def exists(self, table: str) -> bool:
        """Return whether the table's path exists."""
        return files.exists(self.spark, self.layout.path(table))

    def _path(self, table: str) -> str:
        if not self.exists(table):
            raise MissingInputError(
                f"The input table {table} is missing: nothing at {self.layout.path(table)}"
            )
        return self.layout.path(table)

    def _as_stored(self, table: str, declared_schema: StructType) -> StructType:
        """Return ``declared_schema`` plus the table's extra columns, using the source column names."""
        if extra_ddl := self.layout.extra_columns.get(table):
            declared_schema = schema(declared_schema, StructType.fromDDL(extra_ddl))
        return schema(
            **{
                self.layout.stored_names.get(f.name, f.name): f.dataType
                for f in declared_schema
            }
        )

    def _declared_name(self, stored_name: str) -> str:
        return {stored: name for name, stored in self.layout.stored_names.items()}.get(
            stored_name, stored_name
        )

    def _as_declared(self, df: DataFrame) -> DataFrame:
        return df.toDF(*map(self._declared_name, df.columns))

    def _parquet_columns(self, table: str) -> StructType:
        """Return the Parquet read schema. Fails on missing columns, which Spark would silently fill with nulls."""
        expected_schema = self._as_stored(table, TABLE_SCHEMAS[table])
        try:
            stored_schema = self.spark.read.parquet(self._path(table)).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return expected_schema
        if missing_columns := sorted(
            set(expected_schema.names) - set(stored_schema.names)
        ):
            raise MissingInputError(
                f"{self.layout.path(table)} lacks the columns {missing_columns}"
            )
        date_columns = (
            name
            for name in expected_schema.names
            if self._declared_name(name) in DATE_COLUMNS
        )
        return schema(
            expected_schema,
            **{
                name: DATE
                for name in date_columns
                if stored_schema[name].dataType == DATE
            },
        )

    def read(self, table: str) -> DataFrame:
        """Read a table, failing if it or any of its columns is missing. Parquet date columns may use ``DateType``."""
        if self.layout.format == "csv":
            return self.read_csv(table).drop(FILLED)
        return self._as_declared(
            self.spark.read.schema(self._parquet_columns(table)).parquet(
                self._path(table)
            )
        )

    def read_csv(self, table: str) -> DataFrame:
        """Read a CSV table with the ``FILLED`` column. For payments, ``src_seq`` is derived from line order."""
        read_schema = self._as_stored(table, file_schema(table))
        df = read_csv(
            self.spark,
            self._path(table),
            read_schema,
            order_column="src_seq" if "src_seq" in TABLE_SCHEMAS[table].names else None,
            multiline=table in self.layout.multiline,
            iso_days=[self.layout.stored_names.get("log_date", "log_date")],
            with_filled=True,
        )
        filled_flags = F.struct(
            *(
                F.col(FILLED)[name].alias(self._declared_name(name))
                for name in read_schema.names
            )
        )
        return self._as_declared(df).withColumn(FILLED, filled_flags)

    def stream(self, table: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream a Parquet table's existing files, then new ones. Existing files must have the declared columns."""
        if self.layout.format != "parquet":
            raise ValueError("Only Parquet tables can be read as streams")
        reader = self.spark.readStream.schema(self._parquet_columns(table))
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # The streaming file source rejects a single-file path, but accepts a glob that matches only that path.
        parent_dir, _, name = self._path(table).rstrip("/").rpartition("/")
        return self._as_declared(reader.parquet(f"{parent_dir}/{{{name}}}"))

    def stored_columns(self, table: str) -> list[str]:
        """Return the column names in the table's files, which may differ from the declared schema."""
        if self.layout.format == "parquet":
            return self.spark.read.parquet(self._path(table)).columns
        return csv_columns(self.spark, self._path(table))

    def read_all(self, *tables: str) -> list[DataFrame]:
        """Read multiple tables, validating their columns concurrently."""
        return run_concurrently(
            self.spark, (partial(self.read, table) for table in tables)
        )

    def activity(self) -> ActivityTables:
        """Read the members, payments and usage tables."""
        return ActivityTables(*self.read_all(*ActivityTables._fields))

    def models(self) -> ModelRegistry:
        """Load a model registry from ``model_meta`` and ``model_nodes``."""
        try:
            return ModelRegistry(*self.read_all("model_meta", "model_nodes"))
        except MissingInputError as error:
            raise NoModelError(f"No model is saved. {error}") from error
