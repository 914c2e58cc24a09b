"""Read CSV files with headers by column name, and write them with whitespace preserved."""

import csv
from collections import defaultdict
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructField, StructType

from keepwell.errors import KeepwellError, MissingInputError
from keepwell.functions.csv_text import BYTE_ORDER_MARK
from keepwell.operators.exports import FILLED
from keepwell.operators.frames import union_all
from keepwell.operators.ranking import row_index_in_partition
from keepwell.runtime import create_local_df
from keepwell.schemas import LONG, STRING, schema
from keepwell.sources import files

# RFC 4180: a quote inside a field is doubled, and surrounding whitespace is part of the field.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Bit widths for packing a row's position into one integer: file index, split index and row index in the partition.
FILE_BITS, SPLIT_BITS, ROW_BITS = 19, 16, 28


def _group_files_by_header(
    spark: SparkSession, path: str
) -> dict[tuple[str, ...], list[str]]:
    """Group the URIs of the non-empty files under ``path`` by header, reading only the first line of each."""
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .where("length > 0")
        .select("_metadata.file_path")
    )
    uris = sorted(uri for (uri,) in files_df.collect())
    lines = files.read_first_lines(spark, list(map(unquote, uris))) if uris else []
    uris_by_header = defaultdict(list)
    for file_uri, line in zip(uris, lines, strict=True):
        if line:
            header = next(csv.reader([line.removeprefix(BYTE_ORDER_MARK)]))
            uris_by_header[tuple(header)].append(file_uri)
    if not uris_by_header:
        raise MissingInputError(f"There is no CSV file with a header at {path}")
    return uris_by_header


def csv_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the distinct column names in the files under ``path``."""
    return list(
        dict.fromkeys(
            name for header in _group_files_by_header(spark, path) for name in header
        )
    )


def _cast_field(text: Column, data_type: DataType, allow_iso_date: bool) -> Column:
    """Cast a field to ``data_type``. Integers may end in ``.0``, as pandas writes them in columns with nulls."""
    if not isinstance(data_type, IntegralType):
        return text.try_cast(data_type)
    digits = F.when(text.endswith(".0"), F.left(text, F.length(text) - 2))
    if allow_iso_date:
        digits = digits.when(
            text.contains("-") & text.rlike(ISO_DATE_PATTERN),
            F.replace(text, F.lit("-")),
        )
    return digits.otherwise(text).try_cast(data_type)


def _with_source_position(
    lines: DataFrame, name: str, all_uris: Sequence[str]
) -> DataFrame:
    """Add a sort key that orders rows by file name and line, regardless of how the files are partitioned."""
    if len(all_uris) > 1 << FILE_BITS:
        raise KeepwellError(
            f"The order of more than {1 << FILE_BITS} CSV files cannot be kept"
        )
    start = F.col("_metadata.file_block_start")
    length = F.col("_metadata.file_block_length")
    last_split = (1 << SPLIT_BITS) - 1
    # All splits of a file except the last have the same length.
    split = F.when(start + length == F.col("_metadata.file_size"), last_split).when(
        start / length < last_split, F.floor(start / length)
    )
    indexed_df = lines.withColumns(
        {
            "_file": F.col("_metadata.file_path"),
            "_split": split,
            "_row": row_index_in_partition(),
        }
    )
    ranks = ({"_file": uri, "_rank": rank} for rank, uri in enumerate(sorted(all_uris)))
    file_ranks_df = F.broadcast(
        create_local_df(lines.sparkSession, ranks, schema(_file=STRING, _rank=LONG))
    )
    position = F.expr(
        f"if(_row < {1 << ROW_BITS}, ((_rank << {SPLIT_BITS}) + _split << {ROW_BITS}) + _row, NULL)"
    )
    position_error = F.raise_error(
        "A CSV row cannot be placed; keep spark.sql.files.maxPartitionBytes between 16m and 1g"
    )
    return indexed_df.join(file_ranks_df, "_file", "left").withColumn(
        name, F.coalesce(position, position_error)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    columns: StructType,
    order_column: str | None = None,
    multiline: bool = False,
    iso_days: Collection[str] = (),
    with_filled: bool = False,
) -> DataFrame:
    """Read ``columns`` from the CSV files under ``path``; empty and malformed fields become null.

    Spark applies a CSV schema by position, so files are grouped by header and each group is resolved by name.
    ``order_column`` adds a sort key that orders rows by file name and line. Columns in ``iso_days`` parse
    ``yyyy-MM-dd`` as ``yyyyMMdd``. ``with_filled`` adds ``FILLED`` to distinguish empty fields from malformed ones.
    """
    uris_by_header = _group_files_by_header(spark, path)

    def read_group(header: Sequence[str], uris: list[str]) -> DataFrame:
        paths = list(map(unquote, uris))
        if missing_columns := [name for name in columns.names if name not in header]:
            raise MissingInputError(f"{paths[0]} lacks the columns {missing_columns}")
        names = (
            name if name in columns.names else f"_unused_{index}"
            for index, name in enumerate(header)
        )
        string_schema = StructType([StructField(name, STRING) for name in names])
        raw_df = spark.read.options(**CSV_OPTIONS, multiLine=multiline).csv(
            list(map(files.literal_path, paths)), string_schema
        )
        fields = {name: F.col(f"`{name}`") for name in columns.names}
        projection = [
            _cast_field(fields[f.name], f.dataType, f.name in iso_days).alias(f.name)
            for f in columns
        ]
        if with_filled:
            projection.append(
                F.struct(
                    *(field.isNotNull().alias(name) for name, field in fields.items())
                ).alias(FILLED)
            )
        if order_column is None:
            return raw_df.select(*projection)
        all_uris = [file_uri for group in uris_by_header.values() for file_uri in group]
        return _with_source_position(raw_df, order_column, all_uris).select(
            order_column, *projection
        )

    return union_all(
        read_group(header, uris) for header, uris in uris_by_header.items()
    )


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for CSV files with headers, one file per task; nulls become empty fields."""
    return df.write.format("csv").options(**CSV_OPTIONS)
