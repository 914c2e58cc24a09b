"""DuckDB reference SQL for the queries in ``deliveries``."""

from keepwell.queries.features_sql import (
    day,
    feature_table,
    member_features_sql,
    payment_features_sql,
    usage_features_sql,
)
from keepwell.queries.scoring_sql import (
    BATCH_SCORES,
    latest_model,
    score_with_latest_model,
)
from keepwell.schemas import DOUBLE, FEATURE_SOURCES, INT, file_schema


def split_csv_fields(line: str) -> str:
    """Return a SQL expression that splits a CSV line into unquoted fields."""
    return f"""list_transform(regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END)"""


FILES = f"""
SELECT *, CASE WHEN lines = [''] THEN [] ELSE {split_csv_fields("lines[1]")} END AS header
FROM (SELECT DISTINCT file_id, dataset, arrived_at,
             regexp_split_to_array(regexp_replace(content, '^\\x{{FEFF}}', ''), '\\r?\\n') AS lines FROM raw_files)"""

DATA_LINES = f"""
SELECT *, CASE WHEN len(fields) <> len(header) THEN 'malformed'
               WHEN fields[list_position(header, 'msno')] <> '' THEN 'accepted' ELSE 'keyless' END AS verdict
FROM (SELECT *, {split_csv_fields("line")} AS fields
      FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM ({FILES}))
      WHERE line_no > 1 AND line <> '')"""

EXPECTED_COLUMNS = " ".join(
    f"WHEN '{dataset}' THEN {file_schema(dataset).names}" for dataset in FEATURE_SOURCES
)

DELIVERY_AUDIT = f"""
SELECT f.file_id, f.dataset, count(verdict) AS data_lines,
       count(*) FILTER (verdict = 'malformed') AS malformed_lines,
       count(*) FILTER (verdict = 'keyless') AS keyless_lines,
       count(*) FILTER (verdict = 'accepted') AS accepted_lines,
       CAST(len(expected) - len(list_intersect(expected, f.header)) AS INT) AS missing_columns,
       CAST(len(f.header) - len(list_intersect(expected, f.header)) AS INT) AS extra_columns
FROM (SELECT *, CASE dataset {EXPECTED_COLUMNS} END AS expected FROM ({FILES})) f
     LEFT JOIN ({DATA_LINES}) USING (file_id)
GROUP BY ALL"""


def delivered(dataset: str) -> str:
    """Return SQL for a dataset's accepted rows, cast to its schema, with per-file row and global arrival numbers."""
    numeric_patterns = {
        INT: "[+-]?[0-9]+",
        DOUBLE: r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
    }

    def cast_column(name: str, data_type) -> str:
        field_expr = f"fields[list_position(header, '{name}')]"
        if data_type not in numeric_patterns:
            return f"nullif({field_expr}, '') AS {name}"
        return f"""CASE WHEN regexp_full_match({field_expr}, '{numeric_patterns[data_type]}')
            THEN TRY_CAST({field_expr} AS {data_type.simpleString()}) END AS {name}"""

    return f"""
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS row_no,
           row_number() OVER (ORDER BY arrived_at, file_id, line_no) AS arrival_no,
           {", ".join(cast_column(field.name, field.dataType) for field in file_schema(dataset))}
    FROM ({DATA_LINES}) WHERE dataset = '{dataset}' AND verdict = 'accepted'"""


def upsert_sql(table: str, source_filter: str = "true") -> str:
    """Return SQL for a raw table upserted with each subscriber's latest delivered row matching ``source_filter``."""
    return f"""
    SELECT {", ".join(file_schema(table).names)}
    FROM (SELECT *, 0 AS arrival_no FROM {table} UNION ALL BY NAME FROM ({delivered(table)}) WHERE {source_filter})
    QUALIFY row_number() OVER (PARTITION BY msno ORDER BY arrival_no DESC) = 1"""


DELIVERED_MEMBERS = f"SELECT * EXCLUDE (arrival_no) FROM ({delivered('members')})"
DELIVERED_PAYMENTS = delivered("payments")
DELIVERED_USAGE = f"""
SELECT * EXCLUDE (arrival_no) REPLACE ({day("log_date")} AS log_date) FROM ({delivered("user_logs")})"""

MERGED_MEMBERS = f"""
SELECT merged.*, CASE WHEN members.msno IS NULL THEN 'inserted'
                      WHEN merged IS DISTINCT FROM members THEN 'updated' ELSE 'unchanged' END AS outcome
FROM ({upsert_sql("members")}) merged LEFT JOIN members ON members.msno = merged.msno"""

MERGED_LABELS = f"""
SELECT merged.*, train_labels.is_churn AS previous_is_churn
FROM ({upsert_sql("train_labels", "is_churn IN (0, 1)")}) merged LEFT JOIN train_labels USING (msno)"""

MERGED_USAGE_FEATURES = usage_features_sql(
    f"(FROM user_logs UNION ALL BY NAME FROM ({delivered('user_logs')}))"
)

MERGED_TRANSACTION_FEATURES = payment_features_sql(
    f"""(
    FROM payments UNION ALL BY NAME
    SELECT *, arrival_no + (SELECT coalesce(max(src_seq), 0) FROM payments) AS src_seq FROM ({DELIVERED_PAYMENTS}))"""
)

MERGED_FEATURE_TABLE = feature_table(
    f"(SELECT msno, is_churn FROM ({MERGED_LABELS}))",
    member_features_sql(f"({upsert_sql('members')})"),
    MERGED_TRANSACTION_FEATURES,
    MERGED_USAGE_FEATURES,
)

REFRESHED_FEATURES = f"""
SELECT *, msno IN (SELECT fields[list_position(header, 'msno')] FROM ({DATA_LINES}) WHERE verdict = 'accepted')
          AS touched
FROM ({MERGED_FEATURE_TABLE})"""

RESCORED_SUBSCRIBERS = f"""
SELECT msno, earlier.churn_probability AS old_probability, later.churn_probability AS new_probability,
       later.churn_prediction AS new_prediction,
       later.churn_prediction > coalesce(earlier.churn_prediction, 0) AS newly_flagged
FROM ({score_with_latest_model(f"FROM ({REFRESHED_FEATURES}) WHERE touched")}) later
     LEFT JOIN ({BATCH_SCORES}) earlier USING (msno)"""

PUBLISHED_SCORES = f"""
SELECT msno, is_churn, bd, trans_count, total_secs_sum, (SELECT model_id FROM {latest_model()}) AS model_id,
       churn_probability, churn_prediction
FROM ({MERGED_FEATURE_TABLE}) JOIN ({score_with_latest_model(MERGED_FEATURE_TABLE)}) USING (msno)"""
