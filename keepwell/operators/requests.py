"""Scoring requests: JSON bodies like ``{"features": {name: number, ...}, "top_n": 5}``.

Validation and alignment are projections, so they work on both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwell.functions import json_text
from keepwell.functions.cleaning import to_age_group
from keepwell.functions.dates import truncate_to_utc_hour
from keepwell.functions.json_text import (
    NUMBER_PATTERN,
    NUMERIC_OBJECT_PATTERN,
    WHITESPACE_PATTERN,
    UNLIMITED_LENGTH_OPTIONS,
)
from keepwell.operators.frames import evaluate_once
from keepwell.operators.inputs import input_array, numeric_input_names
from keepwell.operators.profiles import feature_profile
from keepwell.schemas import AGE_GROUP, KEY

SCORE_ENDPOINT = "single"
EXPLAIN_ENDPOINT = "explain"
DEFAULT_TOP_N = 10

# Fast-path patterns for the typical body: simple feature names with numeric values and an optional numeric top_n.
TOP_N_FIELD_PATTERN = rf'{WHITESPACE_PATTERN}"top_n"{WHITESPACE_PATTERN}:{WHITESPACE_PATTERN}{NUMBER_PATTERN}{WHITESPACE_PATTERN}'
FEATURES_FIELD_PATTERN = (
    rf'{WHITESPACE_PATTERN}"features"{WHITESPACE_PATTERN}:{NUMERIC_OBJECT_PATTERN}'
)
SIMPLE_BODY_PATTERN = rf"\A{WHITESPACE_PATTERN}\{{(?:{TOP_N_FIELD_PATTERN},)?+{FEATURES_FIELD_PATTERN}(?:,{TOP_N_FIELD_PATTERN})?+\}}{WHITESPACE_PATTERN}\z"
SIMPLE_BODY_SCHEMA = "features map<string, double>, top_n double"


def deduplicate_requests(requests: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Deduplicate requests by ``request_id``, optionally filtering to one ``endpoint`` first."""
    if endpoint is not None:
        requests = requests.filter(F.col("endpoint") == endpoint)
    return requests.dropDuplicates(["request_id"])


def _parse_bodies(requests: DataFrame) -> DataFrame:
    """Parse ``body`` into ``_is_object``, ``_features`` (non-numeric values become null) and a double ``_top_n``.

    Simple bodies use a ``from_json`` fast path. The rest fall back to ``json_text``, which is several times slower.
    """
    body, simple_body, is_simple, members = map(
        F.col, ("body", "_plain", "_is_plain", "_members")
    )
    fast_path = F.when(
        body.rlike(SIMPLE_BODY_PATTERN),
        F.from_json(body, SIMPLE_BODY_SCHEMA, UNLIMITED_LENGTH_OPTIONS),
    )
    raw_features = json_text.parse_nested_object(
        json_text.get_member(members, "features")
    )
    top_n = json_text.coerce_number(json_text.get_member(members, "top_n"))
    return (
        requests.transform(evaluate_once, _plain=fast_path)
        .transform(
            evaluate_once, _is_plain=json_text.has_unique_keys(simple_body["features"])
        )
        .transform(
            evaluate_once, _members=F.when(~is_simple, json_text.parse_object(body))
        )
        .transform(
            evaluate_once,
            _is_object=is_simple | members.isNotNull(),
            _features=F.when(is_simple, simple_body["features"]).otherwise(
                json_text.to_numeric_map(raw_features, json_text.coerce_number)
            ),
            _top_n=F.when(json_text.has_member(members, "top_n"), top_n).otherwise(
                F.coalesce(simple_body["top_n"], F.lit(DEFAULT_TOP_N))
            ),
        )
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Replace ``body`` with ``reject_reason`` and, for accepted requests, the ``features`` map and ``top_n``.

    The reason is the first that applies: ``bad_json`` (not exactly one JSON object), ``no_features`` (no
    ``features`` object), ``bad_value`` (a feature is not numeric) or ``bad_top_n`` (not a 32-bit integer).
    Only explanation requests have a ``top_n``.
    """
    features = F.col("_features")
    requested_top_n = F.col("_top_n")
    is_explain_request = F.col("endpoint") == EXPLAIN_ENDPOINT
    top_n = F.when(
        requested_top_n == F.rint(requested_top_n), requested_top_n.try_cast("int")
    )
    reason = (
        F.when(~F.col("_is_object"), "bad_json")
        .when(features.isNull(), "no_features")
        .when(~json_text.all_values_non_null(features), "bad_value")
        .when(is_explain_request & top_n.isNull(), "bad_top_n")
    )
    return evaluate_once(_parse_bodies(requests), reject_reason=reason).select(
        *(name for name in requests.columns if name != "body"),
        "reject_reason",
        F.when(is_accepted(), features).alias("features"),
        F.when(is_accepted() & is_explain_request, top_n).alias("top_n"),
    )


def is_accepted() -> Column:
    """Return whether a request passed validation."""
    return F.col("reject_reason").isNull()


def feature_count() -> Column:
    """Return the number of distinct feature names in a validated request, or null if it was rejected."""
    return F.array_size(F.map_keys("features")).alias("feature_count")


def accepted_requests(requests: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Return the deduplicated requests that pass validation."""
    return validate_requests(deduplicate_requests(requests, endpoint)).filter(
        is_accepted()
    )


def parse_logged_requests(prediction_log: DataFrame) -> DataFrame:
    """Return the logged single-prediction requests with ``features`` parsed as a map, dropping malformed rows."""
    features_json = F.coalesce("features", F.lit("{}"))
    simple_features = F.col("_plain")
    fast_path = F.when(
        features_json.rlike(rf"\A{NUMERIC_OBJECT_PATTERN}\z"),
        F.from_json(features_json, "map<string, double>", UNLIMITED_LENGTH_OPTIONS),
    )
    fallback = json_text.to_numeric_map(
        json_text.parse_object(features_json), json_text.as_number
    )
    single_requests = (
        prediction_log.filter(F.col(KEY).isNull())
        .transform(evaluate_once, _plain=fast_path)
        .transform(
            evaluate_once,
            _sent=F.when(
                json_text.has_unique_keys(simple_features), simple_features
            ).otherwise(fallback),
        )
    )
    valid_requests = single_requests.filter(
        json_text.all_values_non_null(F.col("_sent"))
    )
    return valid_requests.withColumn("features", F.col("_sent")).drop("_sent")


def align_features(requests: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Expand the sparse ``features`` map into one column per model input, matching the feature table.

    Missing features default to 0 and unknown names are ignored. Requests contain only numeric values, so the
    age group is always derived from ``bd``.
    """

    def get_feature(name: str) -> Column:
        return F.coalesce(F.try_element_at("features", F.lit(name)), F.lit(0.0))

    return requests.withColumns(
        {
            name: (
                to_age_group(get_feature("bd"))
                if name == AGE_GROUP
                else get_feature(name)
            )
            for name in feature_names
        }
    )


def request_inputs(requests: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Return one row per accepted request and feature, with the model input value and whether it was sent."""
    aligned = align_features(requests, feature_names)
    feature = F.lit(list(feature_names))[F.col("place")]
    return aligned.select(
        "request_id",
        "features",
        F.posexplode(input_array(aligned, feature_names)).alias(
            "place", "feature_value"
        ),
    ).select(
        "request_id",
        (F.col("place") + 1).alias("input_no"),
        feature.alias("feature"),
        "feature_value",
        F.try_element_at("features", feature).isNotNull().alias("was_sent"),
    )


def unknown_request_keys(
    requests: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Report keys in accepted requests that are not in ``feature_names``, with counts and first/last seen times."""
    return (
        requests.select(
            "received_at", F.explode(F.map_keys("features")).alias("sent_name")
        )
        .filter(~F.col("sent_name").isin(list(feature_names)))
        .groupBy("sent_name")
        .agg(
            F.count("*").alias("requests"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def request_feature_skew(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Report how often requests omit each numeric feature and how far its values deviate from the feature table.

    ``shift`` is the request mean minus the table mean, divided by the table's standard deviation.
    """
    value = F.try_element_at("features", F.col("feature"))
    request_stats = (
        requests.select(
            "features", F.explode(F.lit(numeric_input_names(features))).alias("feature")
        )
        .select("feature", value.alias("value"))
        .groupBy("feature")
        .agg(
            F.count("value").alias("sent"),
            F.count_if(F.col("value").isNull()).alias("defaulted"),
            F.avg("value").alias("request_mean"),
        )
    )
    shift = F.try_divide(F.col("request_mean") - F.col("mean_value"), "std_value")
    return (
        request_stats.join(feature_profile(features), "feature", "full")
        .fillna(0, ["sent", "defaulted"])
        .select(
            *request_stats.columns,
            F.col("mean_value").alias("table_mean"),
            F.col("std_value").alias("table_std"),
            shift.alias("shift"),
        )
    )


def request_tallies(requests: DataFrame) -> DataFrame:
    """Return each distinct request's UTC hour, ``deliveries`` count and ``outcome`` (rejected, empty or filled).

    Duplicates are aggregated map-side before the shuffle, so a retry storm cannot overload a single task.
    """
    delivery_counts = requests.groupBy(*requests.columns).agg(
        F.count("*").alias("deliveries")
    )
    outcome = (
        F.when(~is_accepted(), "rejected")
        .when(F.size("features") == 0, "empty")
        .otherwise("filled")
    )
    return validate_requests(delivery_counts).select(
        "request_id",
        truncate_to_utc_hour("received_at").alias("hour_start"),
        "endpoint",
        "deliveries",
        outcome.alias("outcome"),
    )


def aggregate_hourly_health(request_counts: DataFrame) -> DataFrame:
    """Count deliveries and distinct requests (total, rejected and empty) per UTC hour and endpoint.

    ``request_counts`` may combine ``request_tallies`` from multiple batches, so a request can appear more than once.
    """
    return (
        request_counts.groupBy("request_id", "hour_start", "endpoint", "outcome")
        .agg(F.sum("deliveries").alias("deliveries"))
        .groupBy("hour_start", "endpoint")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("requests"),
            F.count_if(F.col("outcome") == "rejected").alias("rejected"),
            F.count_if(F.col("outcome") == "empty").alias("empty_requests"),
        )
    )
