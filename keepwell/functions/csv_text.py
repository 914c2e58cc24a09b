"""CSV parsing for string columns, with strict numeric casting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from keepwell.schemas import DOUBLE, INT

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Matches a quoted or unquoted field and its trailing comma.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
# Valid numeric formats. A plain cast would also accept surrounding whitespace, NaN and "1d".
NUMBER_PATTERNS = {
    INT: r"\A[+-]?[0-9]++\z",
    DOUBLE: r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z",
}


def split_lines(content: Column) -> Column:
    """Strip any leading byte order mark and split file content on LF or CRLF."""
    text = F.when(
        content.startswith(BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)
    return F.split(text, "\r?\n")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Unlike ``from_csv``, this preserves the field count."""
    parsed_fields = F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN), 1),
        _unquote,
    )
    return F.when(line.contains('"'), parsed_fields).otherwise(F.split(line, ","))


def cast_field(field: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``. Empty fields and malformed or out-of-range numbers become null."""
    if data_type in NUMBER_PATTERNS:
        return F.when(
            field.rlike(NUMBER_PATTERNS[data_type]), field.try_cast(data_type)
        )
    return F.when(field != "", field)
