"""Member features. All steps compile to a single projection."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwell.functions.cleaning import to_age_group, plausible_age
from keepwell.operators.frames import fill_unknown, parse_dates
from keepwell.schemas import AGE_GROUP


def clean_age(members: DataFrame) -> DataFrame:
    """Cap the age column ``bd`` at 100 and replace non-positive values with null."""
    return members.withColumn("bd", plausible_age(F.col("bd")))


def member_tenure(members: DataFrame, cutoff: date | Column) -> DataFrame:
    """Parse the registration date and add ``tenure_days``, negative for members who registered after the cutoff."""
    return parse_dates(members, "registration_init_time").withColumn(
        "tenure_days", F.datediff(F.lit(cutoff), "registration_init_time")
    )


def age_group(members: DataFrame) -> DataFrame:
    """Add ``age_group`` by bucketing ``bd``; null where the age is unknown."""
    return members.withColumn(AGE_GROUP, to_age_group(F.col("bd")))


def build_member_features(members: DataFrame, cutoff: date | Column) -> DataFrame:
    """Clean member records and add tenure and age group. Other columns pass through."""
    return (
        members.transform(clean_age)
        .transform(fill_unknown, "gender")
        .transform(member_tenure, cutoff)
        .transform(age_group)
    )
