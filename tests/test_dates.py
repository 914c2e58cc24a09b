from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from keepwell.functions.dates import is_on_or_after, utc_day, truncate_to_utc_hour
from keepwell.operators.frames import parse_dates
from keepwell.settings import FeatureDates
from tests.builders import make_df, sorted_rows


def reference_parse_date(yyyymmdd: int | None) -> date | None:
    try:
        parsed = date(yyyymmdd // 10000, yyyymmdd // 100 % 100, yyyymmdd % 100)
    except (TypeError, ValueError):
        return None
    return parsed if date(1677, 9, 22) <= parsed <= date(2262, 4, 11) else None


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_dates_matches_reference(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    raw_dates = [
        year * 10000 + month_day
        for year in (1677, 1900, 2000, 2016, 2017, 2262)
        for month_day in range(1400)
    ]
    raw_dates += [None, 0, -20170301, 2017031, 99991231, 20179999, 2**31 - 1, -(2**31)]
    parsed_df = parse_dates(
        make_df(spark, "number int, day int", [(n, n) for n in raw_dates]), "day"
    )
    assert dict(sorted_rows(parsed_df)) == {
        raw_date: reference_parse_date(raw_date) for raw_date in raw_dates
    }


def test_lower_bound_is_inclusive_for_raw_and_parsed_dates(spark):
    raw_df = make_df(
        spark,
        "n int, day int",
        enumerate([20161130, 20161201, 20161232, 20170405, None]),
    )
    for df in (
        raw_df,
        parse_dates(raw_df, "day"),
        parse_dates(parse_dates(raw_df, "day"), "day"),
    ):
        assert sorted_rows(
            df.filter(is_on_or_after(df, "day", date(2016, 12, 1))), "n"
        ) == [(1,), (3,)]


def test_utc_day_and_hour_ignore_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500000, UTC),
        datetime(2017, 3, 1, 23, 30, tzinfo=UTC),
    ]
    df = make_df(spark, "at timestamp", zip(timestamps)).select(
        utc_day("at").alias("day"), truncate_to_utc_hour("at").alias("hour")
    )
    assert sorted_rows(df.withColumn("hour", F.unix_seconds("hour"))) == [
        (ts.date(), ts.replace(minute=0, second=0, microsecond=0).timestamp())
        for ts in timestamps
    ]


def test_feature_dates_are_derived_from_cutoff():
    assert FeatureDates.ending_on(date(2017, 3, 31)) == FeatureDates()
    cutoff = date(2017, 4, 15)
    assert FeatureDates.ending_on(cutoff) == FeatureDates(
        cutoff, date(2017, 1, 1), date(2017, 4, 1)
    )
