"""DuckDB SQL equivalents of the ``preparation`` queries."""

from keepwell.queries.features_sql import ACTIVITY_FEATURES, FEATURE_TABLE

INPUTS = (
    "city",
    "bd",
    "registered_via",
    "tenure_days",
    "age_group",
    *ACTIVITY_FEATURES,
)
NUMERIC_INPUTS = tuple(name for name in INPUTS if name != "age_group")
AGE_LEVELS = "['0-18', '19-35', '36-50', '51+', 'unknown']"

SELECTED_INPUTS = (
    f"SELECT * EXCLUDE (gender, registration_init_time) FROM ({FEATURE_TABLE})"
)

MODEL_INPUTS = f"""
SELECT * REPLACE ({", ".join(f"CAST({name} AS DOUBLE) AS {name}" for name in NUMERIC_INPUTS)},
                  list_position({AGE_LEVELS}, coalesce(age_group, 'unknown')) - 1 AS age_group)
FROM ({SELECTED_INPUTS})"""

AGE_CODES = f"SELECT msno, age_group FROM ({MODEL_INPUTS})"

INPUT_VALUES = f"FROM ({MODEL_INPUTS}) UNPIVOT (x FOR feature IN ({', '.join(INPUTS)}))"

CONSTANT_COLUMN_CHECKS = f"""
WITH ranges AS (SELECT feature, min(x) AS low, max(x) AS high FROM ({INPUT_VALUES}) GROUP BY feature)
SELECT feature AS column_name, CASE WHEN low < high THEN 'input' ELSE 'constant' END AS verdict,
       CASE WHEN low < high THEN CAST(row_number() OVER (
           PARTITION BY low < high ORDER BY list_position({list(INPUTS)}, feature)) AS INT) END AS input_no,
       CASE WHEN feature <> 'age_group' THEN low END AS min_value,
       CASE WHEN feature <> 'age_group' THEN high END AS max_value
FROM ranges
UNION ALL
SELECT *, NULL, NULL, NULL
FROM (VALUES ('msno', 'key'), ('is_churn', 'label'), ('gender', 'dropped'), ('registration_init_time', 'dropped'))"""

FEATURE_PROFILE = f"""
SELECT feature, count(*) FILTER (x = 0) AS zero_rows, avg(x) AS mean_value, stddev_pop(x) AS std_value,
       avg(x) FILTER (is_churn = 1) AS churner_mean, avg(x) FILTER (is_churn = 0) AS stayer_mean,
       CASE WHEN min(x) < max(x) AND min(is_churn) < max(is_churn) THEN corr(x, is_churn) END AS label_correlation
FROM ({INPUT_VALUES}) WHERE feature <> 'age_group' GROUP BY feature"""

CLASS_WEIGHTS = """
SELECT *, max(class_rows) OVER () / class_rows AS weight
FROM (SELECT *, count(*) OVER (PARTITION BY is_churn) AS class_rows FROM train_labels)"""
