"""Cleaning rules for implausible ages and listening times."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from keepwell.functions.dates import SECONDS_PER_DAY
from keepwell.schemas import AGE_LEVELS, UNKNOWN

MAX_AGE = 100
# Exclusive lower bound of each age group.
AGE_BOUNDS = (0, 18, 35, 50)


def plausible_age(age: Column) -> Column:
    """Cap the age at 100. Non-positive values indicate a missing age and become null."""
    return F.when(age > 0, F.least(age, F.lit(MAX_AGE)))


def to_age_group(age: Column) -> Column:
    """Return the age group label, or null if the age is null or non-positive."""
    age_group = F.lit(None)
    for lower_bound, name in zip(AGE_BOUNDS, AGE_LEVELS):
        age_group = F.when(age > lower_bound, name).otherwise(age_group)
    return age_group


def encode_age_group(age_group: Column) -> Column:
    """Return the category code for an age group. Null and unrecognized groups are encoded as unknown."""
    code = F.lit(AGE_LEVELS.index(UNKNOWN))
    for index, name in enumerate(AGE_LEVELS[:-1]):
        code = F.when(age_group == name, index).otherwise(code)
    return code


def is_missing(value: Column) -> Column:
    """Check whether a floating-point value is null or NaN."""
    return value.isNull() | F.isnan(value)


def clip_seconds(seconds: Column) -> Column:
    """Clip seconds to ``[0, SECONDS_PER_DAY]``. Null and NaN become null instead of being clipped."""
    clipped = F.least(F.greatest(seconds, F.lit(0.0)), F.lit(float(SECONDS_PER_DAY)))
    return F.when(~is_missing(seconds), clipped)
