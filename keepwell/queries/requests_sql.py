"""DuckDB SQL equivalents of the ``requests`` queries.

DuckDB's JSON parser accepts NaN and trailing commas, so these queries assume request bodies contain neither.
"""

from keepwell.queries.features_sql import age_group_sql
from keepwell.queries.preparation_sql import AGE_LEVELS, FEATURE_PROFILE, NUMERIC_INPUTS
from keepwell.queries.scoring_sql import latest_model, score_with_latest_model

IS_JSON_NUMBER = "type IN ('BIGINT', 'UBIGINT', 'DOUBLE')"


def json_object(text: str) -> str:
    """Return a SQL expression that parses ``text`` as JSON, yielding null unless it is a single valid object."""
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN CAST({text} AS JSON) END END"


def members(objects_sql: str, key: str) -> str:
    """Return SQL that explodes the JSON column ``object`` into one row per field.

    Duplicate field names keep their last occurrence. Values are cast to numbers where possible.
    """
    return rf"""
    SELECT o.{key}, m.key AS name, m.value, m.type,
           CASE WHEN m.{IS_JSON_NUMBER} OR m.type = 'BOOLEAN' THEN CAST(m.value AS DOUBLE)
                WHEN m.type = 'VARCHAR'
                     AND regexp_full_match(m.value ->> '$', '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN CAST(m.value ->> '$' AS DOUBLE) END AS number
    FROM ({objects_sql}) o, json_each(o.object) m
    QUALIFY row_number() OVER (PARTITION BY o.{key}, m.key ORDER BY m.id DESC) = 1"""


def align_features(requests_sql: str, fields_sql: str, key: str) -> str:
    """Return SQL that pivots each request's fields from ``fields_sql`` into one column per model input."""
    feature_exprs = (
        f"coalesce(max(number) FILTER (name = '{name}'), 0) AS {name}"
        for name in NUMERIC_INPUTS
    )
    return f"""
    SELECT *, {age_group_sql("bd")} AS age_group
    FROM (SELECT r.*, {", ".join(feature_exprs)} FROM ({requests_sql}) r LEFT JOIN ({fields_sql}) USING ({key}) GROUP BY ALL)"""


BODIES = f"SELECT DISTINCT request_id, received_at, endpoint, {json_object('body')} AS object FROM api_requests"
BODY_FIELDS = members(BODIES, "request_id")
FEATURE_OBJECTS = f"SELECT request_id, value AS object FROM ({BODY_FIELDS}) WHERE name = 'features' AND type = 'OBJECT'"
FEATURE_FIELDS = members(FEATURE_OBJECTS, "request_id")

VALIDATED_REQUESTS = f"""
SELECT request_id, received_at, endpoint,
       CASE WHEN b.object IS NULL THEN 'bad_json' WHEN f.object IS NULL THEN 'no_features'
            WHEN names > numbers THEN 'bad_value'
            WHEN endpoint = 'explain' AND t.name IS NOT NULL AND (TRY_CAST(t.number AS INT) = t.number) IS NOT TRUE
            THEN 'bad_top_n' END AS reject_reason,
       CASE WHEN reject_reason IS NULL THEN CAST(coalesce(names, 0) AS INT) END AS feature_count,
       CASE WHEN reject_reason IS NULL AND endpoint = 'explain'
            THEN coalesce(TRY_CAST(t.number AS INT), 10) END AS top_n
FROM ({BODIES}) b LEFT JOIN ({FEATURE_OBJECTS}) f USING (request_id)
     LEFT JOIN (FROM ({BODY_FIELDS}) WHERE name = 'top_n') t USING (request_id)
     LEFT JOIN (SELECT request_id, count(*) AS names, count(number) AS numbers FROM ({FEATURE_FIELDS}) GROUP BY request_id)
          USING (request_id)"""

REQUEST_VALIDATION_RESULTS = (
    f"SELECT * EXCLUDE (received_at) FROM ({VALIDATED_REQUESTS})"
)

ACCEPTED_REQUESTS = f"FROM ({VALIDATED_REQUESTS}) WHERE reject_reason IS NULL"
CURRENT_FEATURE_NAMES = f"(SELECT feature_names FROM {latest_model()})"

REQUEST_INPUTS = f"""
WITH sent AS ({FEATURE_FIELDS})
SELECT r.request_id, list_position({CURRENT_FEATURE_NAMES}, feature) AS input_no, feature,
       CASE WHEN feature = 'age_group'
            THEN list_position({AGE_LEVELS}, coalesce({age_group_sql("age.number")}, 'unknown')) - 1
            ELSE coalesce(own.number, 0) END AS feature_value,
       own.name IS NOT NULL AS was_sent
FROM (SELECT request_id, unnest({CURRENT_FEATURE_NAMES}) AS feature FROM ({ACCEPTED_REQUESTS})) r
     LEFT JOIN sent own ON own.request_id = r.request_id AND own.name = feature
     LEFT JOIN sent age ON age.request_id = r.request_id AND age.name = 'bd'"""

UNKNOWN_REQUEST_KEYS = f"""
SELECT name AS sent_name, count(*) AS requests, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM ({ACCEPTED_REQUESTS}) JOIN ({FEATURE_FIELDS}) USING (request_id)
WHERE NOT list_contains({CURRENT_FEATURE_NAMES}, name) GROUP BY name"""

REQUEST_FEATURE_SKEW = f"""
WITH accepted AS ({ACCEPTED_REQUESTS})
SELECT feature, count(number) AS sent, (SELECT count(*) FROM accepted) - count(number) AS defaulted,
       avg(number) AS request_mean, mean_value AS table_mean, std_value AS table_std,
       (avg(number) - mean_value) / nullif(std_value, 0) AS shift
FROM ({FEATURE_PROFILE}) LEFT JOIN (FROM ({FEATURE_FIELDS}) SEMI JOIN accepted USING (request_id)) ON name = feature
GROUP BY feature, mean_value, std_value"""

LOGGED_OBJECTS = f"""
SELECT log_id, {json_object("coalesce(features, '{}')")} AS object FROM prediction_log WHERE msno IS NULL"""
LOGGED_FIELDS = members(LOGGED_OBJECTS, "log_id")
PARSEABLE_LOG_ROWS = f"""
SELECT log_id FROM ({LOGGED_OBJECTS})
WHERE object IS NOT NULL AND log_id NOT IN (SELECT log_id FROM ({LOGGED_FIELDS}) WHERE NOT {IS_JSON_NUMBER})"""

REPLAYED_REQUESTS = f"""
SELECT log_id, probability AS logged_probability, churn_probability AS new_probability,
       churn_prediction AS new_prediction, churn_prediction <> prediction AS class_changed
FROM prediction_log
     JOIN ({score_with_latest_model(align_features(PARSEABLE_LOG_ROWS, LOGGED_FIELDS, "log_id"), "log_id")}) USING (log_id)"""
