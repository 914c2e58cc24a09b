"""Select model inputs from a feature table and encode them as numbers.

Training, scoring and explanation all encode their inputs here, which keeps the three consistent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from keepwell.functions.cleaning import encode_age_group
from keepwell.schemas import AGE_GROUP, KEY, LABEL, STRING


def input_names(features: DataFrame) -> list[str]:
    """List the numeric columns and the age group in schema order, excluding the key, label, free text and dates."""
    return [
        field.name
        for field in features.schema
        if field.name not in (KEY, LABEL)
        and (field.name == AGE_GROUP or isinstance(field.dataType, NumericType))
    ]


def numeric_input_names(features: DataFrame) -> list[str]:
    """List the non-categorical input columns."""
    return [name for name in input_names(features) if name != AGE_GROUP]


def encode_input(features: DataFrame, name: str) -> Column:
    """Encode one input: the age group as its category code, any other column as a double (0 if missing)."""
    if name != AGE_GROUP:
        return F.expr(f"nanvl(coalesce(double(`{name}`), 0D), 0D)")
    return (
        encode_age_group(F.col(name))
        if features.schema[name].dataType == STRING
        else F.col(name)
    )


def input_array(features: DataFrame, names: Sequence[str]) -> Column:
    """Encode the named inputs and assemble them into an array of doubles."""
    return F.array(*(encode_input(features, name) for name in names)).cast(
        "array<double>"
    )


def select_model_inputs(features: DataFrame) -> DataFrame:
    """Select the key, label and input columns without changing their values."""
    passthrough_cols = [name for name in (KEY, LABEL) if name in features.columns]
    return features.select(*passthrough_cols, *input_names(features))


def encode_categories(features: DataFrame) -> DataFrame:
    """Replace the age group with its fixed code; missing values map to an extra final level."""
    return features.withColumn(AGE_GROUP, encode_input(features, AGE_GROUP))


def build_model_inputs(features: DataFrame) -> DataFrame:
    """Return the key and label followed by all encoded inputs."""
    encoded_cols = {
        name: encode_input(features, name) for name in input_names(features)
    }
    return select_model_inputs(features).withColumns(encoded_cols)


def _input_ranges(features: DataFrame) -> DataFrame:
    """Return one row with a struct per input, holding its minimum (``low``) and maximum (``high``)."""
    return build_model_inputs(features).agg(
        *(
            F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
            for name in input_names(features)
        )
    )


def drop_constant_columns(features: DataFrame) -> DataFrame:
    """Drop the inputs that have at most one distinct value after filling missing values."""
    ranges = _input_ranges(features).first().asDict()
    return features.drop(*(name for name, (low, high) in ranges.items() if low == high))


def screen_feature_columns(features: DataFrame) -> DataFrame:
    """Classify each column with a ``verdict``: key, label, dropped, constant, or input (with its ``input_no``)."""
    candidates = input_names(features)

    def profile_column(name: str) -> Column:
        low = high = F.lit(None).cast("double")
        verdict = F.lit({KEY: "key", LABEL: "label"}.get(name, "dropped"))
        if name in candidates:
            verdict = F.expr(f"if(`{name}`.low < `{name}`.high, 'input', 'constant')")
            if name != AGE_GROUP:
                low = F.col(name)["low"]
                high = F.col(name)["high"]
        return F.struct(
            F.lit(name).alias("column_name"),
            verdict.alias("verdict"),
            low.alias("min_value"),
            high.alias("max_value"),
        )

    profiles = _input_ranges(features).select(
        F.array(*map(profile_column, features.columns)).alias("findings")
    )
    usable_names = F.filter("findings", lambda profile: profile["verdict"] == "input")[
        "column_name"
    ]
    input_no = F.nullif(
        F.array_position("usable", F.col("column_name")), F.lit(0)
    ).cast("int")
    return profiles.select(usable_names.alias("usable"), F.inline("findings")).select(
        "column_name", "verdict", input_no.alias("input_no"), "min_value", "max_value"
    )
