"""DuckDB SQL equivalents of the ``scoring`` queries."""

from keepwell.queries.features_sql import (
    CLEAN_TRANSACTIONS,
    FEATURE_TABLE,
    day,
    feature_table,
    features_as_of,
)
from keepwell.queries.preparation_sql import NUMERIC_INPUTS


def latest_model(skip: int = 0) -> str:
    """Return a subquery for the latest model's metadata, ignoring the ``skip`` most recent models."""
    return f"(FROM model_meta ORDER BY trained_at DESC, model_id DESC LIMIT 1 OFFSET {skip})"


def traverse_trees(features_sql: str, key: str) -> str:
    """Return SQL that recursively traverses the node table to each row's leaf in every tree of its ``model_id``."""
    feature_cases = " ".join(
        f"WHEN '{name}' THEN CAST(r.{name} AS DOUBLE)" for name in NUMERIC_INPUTS
    )
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED ({features_sql}),
    walk AS (
        SELECT {key}, model_id, tree_no, node_no FROM inputs JOIN model_nodes USING (model_id) WHERE node_no = 0
        UNION ALL
        SELECT w.{key}, w.model_id, w.tree_no,
               CASE WHEN CASE WHEN n.feature = 'age_group'
                              THEN list_contains(n.left_levels, coalesce(r.age_group, 'unknown'))
                              ELSE CASE n.feature {feature_cases} END <= n.threshold END
                    THEN n.left_no ELSE n.right_no END
        FROM walk w JOIN model_nodes n USING (model_id, tree_no, node_no)
             JOIN inputs r ON r.{key} = w.{key} AND r.model_id = w.model_id
        WHERE n.left_no >= 0)
    SELECT {key}, model_id, tree_no, leaf_value
    FROM walk JOIN model_nodes USING (model_id, tree_no, node_no) WHERE left_no < 0"""


def scores(features_sql: str, key: str = "msno") -> str:
    """Return SQL for each row's churn probability and predicted class, using the model in its ``model_id``."""
    return f"""
    SELECT {key}, model_id, 1 / (1 + exp(-sum(leaf_value ORDER BY tree_no))) AS churn_probability,
           CAST(churn_probability >= 0.5 AS INT) AS churn_prediction
    FROM ({traverse_trees(features_sql, key)}) GROUP BY {key}, model_id"""


def score_with_latest_model(features_sql: str, key: str = "msno", skip: int = 0) -> str:
    """Return SQL that scores each row with the latest model, ignoring the ``skip`` most recent models."""
    with_model_id_sql = f"SELECT *, (SELECT model_id FROM {latest_model(skip)}) AS model_id FROM ({features_sql})"
    return f"SELECT * EXCLUDE (model_id) FROM ({scores(with_model_id_sql, key)})"


BATCH_SCORES = score_with_latest_model(FEATURE_TABLE)

LABELLED_SCORES = f"FROM train_labels JOIN ({BATCH_SCORES}) USING (msno)"

SUBMISSION_SCORES = score_with_latest_model(
    feature_table(
        "(SELECT DISTINCT msno FROM sample_submission WHERE msno IS NOT NULL)"
    )
)

MODEL_COMPARISON = f"""
SELECT msno, p.churn_probability AS previous_probability, c.churn_probability AS current_probability,
       CASE c.churn_prediction - p.churn_prediction WHEN 1 THEN 'flagged' WHEN -1 THEN 'cleared' WHEN 0 THEN 'same'
       END AS movement
FROM ({BATCH_SCORES}) c LEFT JOIN ({score_with_latest_model(FEATURE_TABLE, skip=1)}) p USING (msno)"""

CUTOFF_LEAKAGE = f"""
WITH paid AS (SELECT msno, count(*) AS n FROM ({CLEAN_TRANSACTIONS})
              WHERE transaction_date > DATE '2017-03-31' GROUP BY msno),
     heard AS (SELECT msno, count(*) AS n FROM user_logs WHERE {day("log_date")} > DATE '2017-03-31' GROUP BY msno)
SELECT msno, coalesce(paid.n, 0) AS late_payments, coalesce(heard.n, 0) AS late_usage_rows,
       a.churn_probability AS probability_all, c.churn_probability AS probability_at_cutoff,
       a.churn_prediction <> c.churn_prediction AS class_changed
FROM ({BATCH_SCORES}) a
     JOIN ({score_with_latest_model(features_as_of("2017-03-31", "2016-12-01", "2017-03-01"))}) c USING (msno)
     LEFT JOIN paid USING (msno) LEFT JOIN heard USING (msno)
WHERE paid.n > 0 OR heard.n > 0"""
