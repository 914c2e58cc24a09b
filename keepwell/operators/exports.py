"""Convert exported tables to their final types and count unparseable fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwell.functions.dates import as_date
from keepwell.schemas import DATE_COLUMNS, DOUBLE

# Struct of per-column flags on rows parsed from text: true where the raw field was non-empty.
FILLED = "_filled"


def to_typed_column(df: DataFrame, name: str) -> Column:
    """Return a column in its final type, parsing dates and replacing invalid dates and NaN with null."""
    if name in DATE_COLUMNS:
        return as_date(df, name)
    return (
        F.nanvl(f"`{name}`", F.lit(None))
        if df.schema[name].dataType == DOUBLE
        else F.col(f"`{name}`")
    )


def to_typed_table(df: DataFrame) -> DataFrame:
    """Apply ``to_typed_column`` to every column."""
    return df.select(*(to_typed_column(df, name).alias(name) for name in df.columns))


def field_statistics(df: DataFrame) -> list[Column]:
    """Build aggregates for each column in ``FILLED``: row count, empty and unparseable counts, and date range."""

    def build_column_stats(name: str) -> Column:
        is_populated = F.col(FILLED)[name]
        value = to_typed_column(df, name)
        date_value = value if name in DATE_COLUMNS else F.lit(None).cast("date")
        return F.struct(
            F.count("*").alias("row_count"),
            F.count_if(~is_populated).alias("empty_fields"),
            F.count_if(is_populated & value.isNull()).alias("unreadable_fields"),
            F.min(date_value).alias("first_day"),
            F.max(date_value).alias("last_day"),
        ).alias(name)

    return [build_column_stats(name) for name in df.schema[FILLED].dataType.names]
