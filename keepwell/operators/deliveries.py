"""Parse delivered CSV files, one per input row, into lines and typed rows.

Each file has its own header, and its columns may be reordered, missing or extra. Deduplicating resent
files is the only shuffle; later steps reuse its partitioning by ``file_id``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keepwell.functions.csv_text import split_fields, split_lines, cast_field
from keepwell.functions.dates import utc_day
from keepwell.operators.frames import evaluate_once, parse_dates
from keepwell.operators.ranking import with_row_number
from keepwell.schemas import (
    DATE,
    FEATURE_SOURCES,
    INT,
    KEY,
    LONG,
    STRING,
    STRING_ARRAY,
    TIMESTAMP,
    file_schema,
    schema,
)

HEADER = "header"
ACCEPTED = "accepted"
MALFORMED = "malformed"
KEYLESS = "keyless"

# Sort key for arrival order: rows with greater values arrived later.
ARRIVAL_SCHEMA = schema(arrived_at=TIMESTAMP, file_id=LONG, row_no=LONG)
ARRIVAL_ORDER = tuple(ARRIVAL_SCHEMA.names)

FILE_METADATA_SCHEMA = schema(file_id=LONG, dataset=STRING, arrived_at=TIMESTAMP)
LINES_SCHEMA = schema(
    FILE_METADATA_SCHEMA,
    missing_columns=INT,
    extra_columns=INT,
    line_no=INT,
    verdict=STRING,
    row_no=LONG,
    values=STRING_ARRAY,
    line=STRING,
)
REJECTED_LINES_SCHEMA = schema(
    FILE_METADATA_SCHEMA, line_no=INT, reason=STRING, line=STRING
)
AUDIT_SCHEMA = schema(
    FILE_METADATA_SCHEMA,
    data_lines=LONG,
    malformed_lines=LONG,
    keyless_lines=LONG,
    accepted_lines=LONG,
    missing_columns=INT,
    extra_columns=INT,
)

# Date columns parsed at ingestion. The others keep their raw format until features are built.
PARSED_DATE_COLUMNS = ("log_date",)


def delivered_schema(dataset: str) -> StructType:
    """Return the output schema of ``parse_accepted_lines`` for a dataset."""
    source_schema = file_schema(dataset)
    return schema(
        ARRIVAL_SCHEMA,
        source_schema,
        **{name: DATE for name in PARSED_DATE_COLUMNS if name in source_schema.names},
    )


def _expected_columns() -> Column:
    return F.coalesce(
        *(
            F.when(F.col("dataset") == dataset, F.lit(file_schema(dataset).names))
            for dataset in FEATURE_SOURCES
        )
    )


def split_deliveries(files: DataFrame) -> DataFrame:
    """Deduplicate files and explode them into one row per header or non-empty line, each with a ``verdict``.

    A line is malformed if its field count differs from the header's, keyless if it has no ``msno``, and
    otherwise accepted. Accepted lines get a per-file ``row_no``, and their fields as ``values`` in the
    dataset's column order. Other lines keep their raw text.
    """
    header = F.col("header")
    fields = F.col("fields")
    line = F.col("line")
    header_names = F.when(F.col("lines") == F.lit([""]), F.array()).otherwise(
        split_fields(F.col("lines")[0])
    )
    parsed_files = (
        files.dropDuplicates(["file_id"])
        .transform(
            evaluate_once,
            lines=split_lines(F.col("content")),
            expected=_expected_columns(),
        )
        .transform(evaluate_once, header=header_names)
        .transform(
            evaluate_once,
            width=F.size(header),
            key_place=F.array_position(header, KEY).cast("int") - 1,
            places=F.transform(
                "expected", lambda name: F.array_position(header, name).cast("int") - 1
            ),
            missing_columns=F.size(F.array_except("expected", header)),
            extra_columns=F.size(F.array_except(header, "expected")),
        )
    )
    verdict = (
        F.when(F.col("place") == 0, HEADER)
        .when(F.size(fields) != F.col("width"), MALFORMED)
        .when(F.get(fields, F.col("key_place")) != "", ACCEPTED)
        .otherwise(KEYLESS)
    )
    is_accepted = F.col("verdict") == ACCEPTED
    # Each file was a single input row, so no window partition holds more data than that row did.
    running_window = (
        Window.partitionBy("file_id")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        parsed_files.select("*", F.posexplode("lines").alias("place", "line"))
        .filter((F.col("place") == 0) | (line != ""))
        .transform(evaluate_once, fields=split_fields(line))
        .withColumns({"verdict": verdict, "line_no": F.col("place") + 1})
        .withColumns(
            {
                "values": F.when(
                    is_accepted,
                    F.transform("places", lambda index: F.get(fields, index)),
                ),
                "line": F.when(~is_accepted, line),
            }
        )
        .withColumn(
            "row_no", F.when(is_accepted, F.count_if(is_accepted).over(running_window))
        )
        .select(*LINES_SCHEMA.names)
    )


def audit_lines(lines: DataFrame) -> DataFrame:
    """Summarize each file with its line counts by verdict and its missing and extra column counts."""
    verdict = F.col("verdict")
    return (
        lines.groupBy(*FILE_METADATA_SCHEMA.names, "missing_columns", "extra_columns")
        .agg(
            F.count_if(verdict != HEADER).alias("data_lines"),
            *(
                F.count_if(verdict == name).alias(f"{name}_lines")
                for name in (MALFORMED, KEYLESS, ACCEPTED)
            ),
        )
        .select(*AUDIT_SCHEMA.names)
    )


def refused_lines(lines: DataFrame) -> DataFrame:
    """Return malformed and keyless lines with their file metadata, line number and rejection ``reason``."""
    rejected_df = lines.filter(F.col("verdict").isin(MALFORMED, KEYLESS))
    return rejected_df.withColumnRenamed("verdict", "reason").select(
        *REJECTED_LINES_SCHEMA.names
    )


def parse_accepted_lines(lines: DataFrame, dataset: str) -> DataFrame:
    """Parse a dataset's accepted lines into typed columns. Missing, empty and unparseable fields become null."""
    source_schema = file_schema(dataset)
    typed_df = lines.filter(
        (F.col("dataset") == dataset) & (F.col("verdict") == ACCEPTED)
    ).select(
        *ARRIVAL_ORDER,
        *(
            cast_field(F.get("values", index), field.dataType).alias(field.name)
            for index, field in enumerate(source_schema)
        ),
    )
    return parse_dates(
        typed_df, *(name for name in PARSED_DATE_COLUMNS if name in source_schema.names)
    )


def add_arrival_number(df: DataFrame) -> DataFrame:
    """Add a consecutive, 1-based ``arrival_no``. It is not stored, as a late-arriving file renumbers later rows."""
    return with_row_number(df, "arrival_no", ARRIVAL_ORDER)


def summarize_daily_deliveries(audit: DataFrame) -> DataFrame:
    """Count files, loaded rows and rejected rows per dataset and UTC arrival date."""
    return audit.groupBy("dataset", utc_day("arrived_at").alias("arrival_day")).agg(
        F.count("*").alias("files"),
        F.sum("accepted_lines").alias("loaded_rows"),
        F.sum(F.col("malformed_lines") + F.col("keyless_lines")).alias("refused_rows"),
    )
