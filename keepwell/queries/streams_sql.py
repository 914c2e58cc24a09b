"""DuckDB SQL for the final results of the ``streams`` queries."""

from keepwell.queries.deliveries_sql import DELIVERY_AUDIT
from keepwell.queries.monitoring_sql import utc_date
from keepwell.queries.requests_sql import (
    VALIDATED_REQUESTS,
    FEATURE_FIELDS,
    align_features,
)
from keepwell.queries.scoring_sql import scores

ROUTED_REQUESTS = f"""
SELECT request_id, reject_reason, first(model_id ORDER BY trained_at DESC, model_id DESC) AS model_id
FROM ({VALIDATED_REQUESTS}) LEFT JOIN model_meta ON reject_reason IS NULL AND trained_at <= received_at
WHERE endpoint = 'single' GROUP BY ALL"""

REQUEST_OUTCOMES = f"""
SELECT request_id,
       CASE WHEN reject_reason IS NOT NULL THEN 'rejected' WHEN r.model_id IS NULL THEN 'no_model' ELSE 'scored'
       END AS status,
       r.model_id, churn_probability, churn_prediction
FROM ({ROUTED_REQUESTS}) r
     LEFT JOIN ({scores(align_features(ROUTED_REQUESTS, FEATURE_FIELDS, "request_id"), "request_id")}) USING (request_id)"""

DAILY_DELIVERIES = f"""
SELECT dataset, {utc_date("arrived_at")} AS arrival_day, count(*) AS files,
       CAST(sum(accepted_lines) AS BIGINT) AS loaded_rows,
       CAST(sum(malformed_lines + keyless_lines) AS BIGINT) AS refused_rows
FROM ({DELIVERY_AUDIT}) JOIN (SELECT DISTINCT file_id, arrived_at FROM raw_files) USING (file_id) GROUP BY ALL"""

HOURLY_REQUEST_HEALTH = f"""
SELECT to_timestamp(floor(epoch(c.received_at) / 3600) * 3600) AS hour_start, c.endpoint, count(*) AS deliveries,
       count(DISTINCT request_id) AS requests,
       count(DISTINCT request_id) FILTER (reject_reason IS NOT NULL) AS rejected,
       count(DISTINCT request_id) FILTER (feature_count = 0) AS empty_requests
FROM ({VALIDATED_REQUESTS}) c JOIN api_requests USING (request_id) GROUP BY ALL"""

LATEST_SCORES = """
SELECT msno, logged_at, probability, prediction, count(*) OVER subscriber AS times_scored,
       min(logged_at) FILTER (prediction = 1) OVER subscriber AS first_flagged_at
FROM prediction_log WHERE msno IS NOT NULL
WINDOW subscriber AS (PARTITION BY msno)
QUALIFY row_number() OVER (PARTITION BY msno ORDER BY logged_at DESC, log_id DESC) = 1"""
