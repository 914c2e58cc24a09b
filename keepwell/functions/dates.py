"""Date and timestamp helpers.

Raw tables represent dates as ``yyyyMMdd`` integers, while stored tables use the date type. Functions that take a
DataFrame and a column name accept either.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwell.schemas import DATE

# Date range of a nanosecond timestamp. Values outside it, such as the sentinel 99991231, are treated as missing.
MIN_DATE = date(1677, 9, 22)
MAX_DATE = date(2262, 4, 11)

MONTH_LENGTHS = (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def date_to_int(day: date) -> int:
    """Convert ``day`` to a ``yyyyMMdd`` integer."""
    return day.year * 10000 + day.month * 100 + day.day


def _is_date_type(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType == DATE


def is_valid_date(df: DataFrame, name: str) -> Column:
    """Check whether the value is a valid date in the supported range. Never returns null.

    Integer arithmetic is far cheaper than formatting and parsing every value, and cannot raise in ANSI mode.
    """
    if _is_date_type(df, name):
        return F.col(name).isNotNull()
    date_int = f"`{name}`"
    month_length = (
        f"coalesce(get(array{MONTH_LENGTHS}, int({date_int} % 10000 div 100) - 1), 0)"
    )

    def is_feb_29(year_divisor: int) -> str:
        return f"{date_int} % {year_divisor * 10000} = 229"

    return F.expr(f"""
        {date_int} IS NOT NULL AND {date_int} >= {date_to_int(MIN_DATE)} AND {date_int} <= {date_to_int(MAX_DATE)}
        AND ({date_int} % 100 >= 1 AND {date_int} % 100 <= {month_length}
             OR {is_feb_29(4)} AND NOT {is_feb_29(100)} OR {is_feb_29(400)})""")


def as_date(df: DataFrame, name: str) -> Column:
    """Convert the column to a date. Invalid or out-of-range values become null."""
    if _is_date_type(df, name):
        return F.col(name)
    parsed_date = F.expr(
        f"make_date(`{name}` div 10000, `{name}` div 100 % 100, `{name}` % 100)"
    )
    return F.when(is_valid_date(df, name), parsed_date)


def as_date_int(df: DataFrame, name: str) -> Column:
    """Convert the column to a ``yyyyMMdd`` integer."""
    return (
        F.year(name) * 10000 + F.month(name) * 100 + F.day(name)
        if _is_date_type(df, name)
        else F.col(name)
    )


def is_on_or_after(df: DataFrame, name: str, day: date) -> Column:
    """Check whether the value is a valid date on or after ``day``. The lower bound is pushed down to the scan."""
    lower_bound = day if _is_date_type(df, name) else date_to_int(day)
    return (F.col(name) >= F.lit(lower_bound)) & is_valid_date(df, name)


def utc_day(instant: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def truncate_to_utc_hour(instant: str) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def month_name(day: str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(F.col(day).cast("string"), 1, 7)
