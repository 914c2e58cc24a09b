"""DuckDB reference SQL for the queries in ``evaluation``."""

from keepwell.queries.features_sql import FEATURE_TABLE
from keepwell.queries.scoring_sql import (
    BATCH_SCORES,
    LABELLED_SCORES,
    traverse_trees,
    latest_model,
    scores,
)

MEAN_LOG_LOSS = "avg(-ln(greatest(CASE WHEN is_churn = 1 THEN churn_probability ELSE 1 - churn_probability END, 1e-15)))"


def classification_metrics(scores_sql: str, group_by: str) -> str:
    """Return SQL for counts, log loss and AUC per group. AUC uses Mann-Whitney U, with average ranks for ties."""
    return f"""
    SELECT {group_by}, count(*) AS scored, count(*) FILTER (is_churn = 1) AS churners,
           count(*) FILTER (churn_probability >= 0.5) AS flagged, avg(churn_probability) AS mean_probability,
           {MEAN_LOG_LOSS} AS log_loss,
           (sum(mean_rank) FILTER (is_churn = 1) - churners * (churners + 1) / 2)
               / nullif(churners * (scored - churners), 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY churn_probability)
                    + (count(*) OVER (PARTITION BY {group_by}, churn_probability) - 1) / 2 AS mean_rank
          FROM ({scores_sql}))
    GROUP BY {group_by}"""


LOG_LOSS = f"SELECT {MEAN_LOG_LOSS} AS log_loss FROM ({LABELLED_SCORES})"

ROC_AUC = f"SELECT auc FROM ({classification_metrics(f'SELECT *, 0 AS everybody FROM ({LABELLED_SCORES})', 'everybody')})"

SEGMENTED_SCORES = f"""
SELECT is_churn, churn_probability,
       unnest(['age_group', 'gender', 'city', 'registered_via', 'last_is_auto_renew']) AS dimension,
       coalesce(unnest([age_group, gender, city::VARCHAR, registered_via::VARCHAR, last_is_auto_renew::VARCHAR]),
                'unknown') AS segment
FROM ({FEATURE_TABLE}) JOIN ({BATCH_SCORES}) USING (msno)"""

SEGMENT_METRICS = f"""
SELECT dimension, segment, scored AS subscribers, churners / scored AS churn_rate, mean_probability, flagged,
       log_loss, auc
FROM ({classification_metrics(SEGMENTED_SCORES, "dimension, segment")})"""

THRESHOLD_SWEEP = f"""
SELECT CAST(pct AS INT) AS threshold_pct,
       count(*) FILTER (hit AND is_churn = 1) AS true_positives,
       count(*) FILTER (hit AND is_churn = 0) AS false_positives,
       count(*) FILTER (NOT hit AND is_churn = 1) AS false_negatives,
       count(*) FILTER (NOT hit AND is_churn = 0) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS "precision",
       true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM (SELECT *, churn_probability >= pct / 100 AS hit
      FROM (SELECT *, unnest(range(1, 100)) AS pct FROM ({LABELLED_SCORES})))
GROUP BY pct"""

LIFT_DECILES = f"""
WITH ranked AS (SELECT *, 10 * (row_number() OVER (ORDER BY churn_probability DESC, msno) - 1) // count(*) OVER ()
                          AS tenth FROM ({LABELLED_SCORES})),
     deciles AS (SELECT CAST(tenth + 1 AS INT) AS decile, count(*) AS subscribers,
                        count(*) FILTER (is_churn = 1) AS churners, min(churn_probability) AS min_probability
                 FROM ranked GROUP BY tenth)
SELECT *, churners / subscribers / nullif(sum(churners) OVER () / sum(subscribers) OVER (), 0) AS lift,
       sum(churners) OVER (ORDER BY decile) / nullif(sum(churners) OVER (), 0) AS captured
FROM deciles"""

FEATURES_PER_MODEL = f"SELECT *, unnest((SELECT list(model_id) FROM model_meta)) AS model_id FROM ({FEATURE_TABLE})"

SAVED_MODEL_QUALITY = f"""
SELECT model_id, scored, flagged, log_loss, auc,
       CAST(row_number() OVER (ORDER BY log_loss, model_id) AS INT) AS loss_rank
FROM ({classification_metrics(f"FROM train_labels JOIN ({scores(FEATURES_PER_MODEL)}) USING (msno)", "model_id")})"""

EARLY_STOPPING_LOSS_CURVES = f"""
WITH staged AS (
    SELECT model_id, tree_no + 1 AS round_no, is_churn,
           1 / (1 + exp(-sum(leaf_value) OVER (PARTITION BY model_id, msno ORDER BY tree_no))) AS churn_probability
    FROM ({traverse_trees(FEATURES_PER_MODEL, "msno")}) JOIN train_labels USING (msno)),
curves AS (SELECT model_id, round_no, {MEAN_LOG_LOSS} AS log_loss FROM staged GROUP BY ALL),
best AS (
    SELECT c.*, first(e.round_no ORDER BY round(e.log_loss, 14), e.round_no) AS best_round
    FROM curves c JOIN curves e ON e.model_id = c.model_id AND e.round_no <= c.round_no GROUP BY ALL)
SELECT *, round_no - best_round = 50 AS stopped FROM best
QUALIFY round_no <= coalesce(min(round_no) FILTER (stopped) OVER (PARTITION BY model_id), round_no)"""

MODEL_INFO = f"""
SELECT model_name, * EXCLUDE (model_name, feature_names),
       model_id = (SELECT model_id FROM {latest_model()}) AS is_current
FROM model_meta
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY trained_at DESC, model_id DESC) = 1"""

FEATURE_IMPORTANCE = """
SELECT model_id,
       CAST(row_number() OVER (PARTITION BY model_id
                               ORDER BY split_count DESC, list_position(feature_names, feature) DESC) AS INT)
           AS importance_rank,
       feature, split_count
FROM (SELECT model_id, feature, count(*) AS split_count FROM model_nodes WHERE left_no >= 0 GROUP BY ALL)
     JOIN model_meta USING (model_id)
QUALIFY importance_rank <= 20"""

CV_SUMMARY = """
WITH folds AS (
    FROM run_metrics WHERE run_name = 'cv' AND metric IN ('fold_logloss', 'fold_auc') AND isfinite(metric_value)
    QUALIFY row_number() OVER (PARTITION BY run_id, metric, step ORDER BY logged_at DESC, metric_value DESC) = 1),
runs AS (
    SELECT run_id, max(logged_at) AS finished_at, count(loss) = 5 AND count(auc) = 5 AS complete,
           avg(loss) AS mean_logloss, stddev_pop(loss) AS std_logloss, avg(auc) AS mean_auc, stddev_pop(auc) AS std_auc
    FROM (SELECT *, CASE WHEN metric = 'fold_logloss' THEN metric_value END AS loss,
                 CASE WHEN metric = 'fold_auc' THEN metric_value END AS auc FROM folds)
    GROUP BY run_id),
changes AS (
    SELECT *, CASE WHEN complete
                   THEN mean_auc - lag(mean_auc) OVER (PARTITION BY complete ORDER BY finished_at, run_id)
              END AS auc_change
    FROM runs)
SELECT run_id, finished_at, complete, round_even(COLUMNS(* EXCLUDE (run_id, finished_at, complete)), 4) FROM changes"""

RANKED_HYPERPARAMETERS = """
WITH latest AS (
    FROM run_metrics WHERE isfinite(metric_value)
    QUALIFY row_number() OVER (PARTITION BY run_id, run_name, metric, step
                               ORDER BY logged_at DESC, metric_value DESC) = 1),
runs AS (
    SELECT run_id, run_name, avg(metric_value) FILTER (metric IN ('val_logloss', 'fold_logloss')) AS loss,
           avg(metric_value) FILTER (metric IN ('val_auc', 'fold_auc')) AS auc
    FROM latest GROUP BY ALL),
texts AS (
    SELECT run_id, string_agg(param || '=' || param_value, ';' ORDER BY param) AS text
    FROM (SELECT DISTINCT * FROM run_params) GROUP BY run_id)
SELECT *, CAST(row_number() OVER (PARTITION BY run_name ORDER BY round(mean_logloss, 12), settings) AS INT) AS loss_rank
FROM (SELECT run_name, coalesce(text, '') AS settings, count(*) AS runs, avg(loss) AS mean_logloss, avg(auc) AS mean_auc
      FROM runs LEFT JOIN texts USING (run_id) WHERE loss IS NOT NULL GROUP BY ALL)"""

RECORDED_RUNS = f"""
WITH figures AS (
    SELECT unnest(['log_loss', 'auc', 'num_trees']) AS name, unnest([({LOG_LOSS}), ({ROC_AUC}), num_trees]) AS figure
    FROM {latest_model()})
SELECT 'metric' AS kind, run_id, run_name, metric AS name, step, metric_value, NULL::VARCHAR AS param_value, logged_at
FROM run_metrics
UNION ALL
SELECT 'metric', 'run-20170501', 'evaluate', name, 0, figure, NULL, TIMESTAMPTZ '2017-05-01 00:00:00+00'
FROM figures WHERE figure IS NOT NULL
UNION ALL
SELECT 'param', run_id, NULL, param, NULL, NULL, param_value, NULL FROM run_params
UNION ALL
SELECT DISTINCT 'param', 'run-20170501', NULL, param, NULL, NULL, param_value, NULL
FROM run_params SEMI JOIN {latest_model()} USING (run_id)"""
