"""DuckDB SQL equivalents of the ``monitoring`` queries."""

from keepwell.queries.evaluation_sql import classification_metrics


def utc_date(timestamp_expr: str) -> str:
    """Return a SQL expression that converts a timestamp to its UTC date."""
    return f"CAST(make_timestamp(epoch_us({timestamp_expr})) AS DATE)"


BATCH_RUNS = """
SELECT *, CAST(least(floor(10 * probability), 9) AS INT) AS band FROM prediction_log WHERE msno IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY logged_at, msno ORDER BY log_id DESC) = 1"""

LABELLED_RUNS = f"SELECT *, probability AS churn_probability FROM ({BATCH_RUNS}) JOIN train_labels USING (msno)"

DAILY_VOLUME = f"""
SELECT {utc_date("logged_at")} AS log_day, CASE WHEN msno IS NULL THEN 'single' ELSE 'batch' END AS kind,
       count(*) AS predictions, count(DISTINCT msno) AS subscribers, count(*) FILTER (prediction = 1) AS flagged,
       count(*) FILTER (features IS NULL) AS without_features, avg(probability) AS mean_probability
FROM prediction_log GROUP BY ALL"""

SCORE_DRIFT = f"""
WITH logged AS ({BATCH_RUNS}),
runs AS (SELECT logged_at, lag(logged_at) OVER (ORDER BY logged_at) AS previous_at, count(*) AS scored,
                avg(probability) AS mean_probability FROM logged GROUP BY logged_at),
shares AS (SELECT logged_at, band, (count(msno) + 0.5::DOUBLE) / (scored + 5) AS share
           FROM (SELECT *, unnest(range(10)) AS band FROM runs) LEFT JOIN logged USING (logged_at, band)
           GROUP BY logged_at, band, scored)
SELECT runs.*, sum((a.share - b.share) * ln(a.share / b.share)) AS stability_index
FROM runs JOIN shares a ON a.logged_at = runs.logged_at
     LEFT JOIN shares b ON b.logged_at = runs.previous_at AND b.band = a.band
GROUP BY ALL"""

RISK_TRANSITIONS = f"""
SELECT msno, logged_at, lag(logged_at) OVER history AS previous_at,
       lag(probability) OVER history AS previous_probability, probability,
       CASE WHEN prediction = 1 THEN 'flagged' ELSE 'cleared' END AS movement
FROM ({BATCH_RUNS})
WINDOW history AS (PARTITION BY msno ORDER BY logged_at)
QUALIFY prediction <> lag(prediction) OVER history"""

BATCH_RUN_QUALITY = f"SELECT logged_at, scored, churners, log_loss, auc FROM ({classification_metrics(LABELLED_RUNS, 'logged_at')})"

CALIBRATION_TABLE = f"""
SELECT logged_at, band, count(*) AS subscribers, count(*) FILTER (is_churn = 1) AS churners,
       avg(probability) AS mean_probability, churners / subscribers AS churn_rate
FROM ({LABELLED_RUNS}) GROUP BY logged_at, band"""
