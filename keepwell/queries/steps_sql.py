"""DuckDB SQL equivalents of the ``steps`` queries."""

from keepwell.queries.features_sql import (
    CLEAN_TRANSACTIONS,
    CLIPPED_SECONDS,
    FEATURE_TABLE,
    LAST_PAYMENT_COLUMNS,
    MEMBER_FEATURES,
    PAYMENT_TOTAL_COLUMNS,
    TRANSACTION_FEATURES,
    USAGE_FEATURES,
    age_group_sql,
    day,
    usage_features_sql,
    valid_payments,
)

CLEAN_AGES = f"SELECT msno, bd FROM ({MEMBER_FEATURES})"
FILLED_GENDERS = f"SELECT msno, gender FROM ({MEMBER_FEATURES})"
MEMBER_TENURES = (
    f"SELECT msno, registration_init_time, tenure_days FROM ({MEMBER_FEATURES})"
)
AGE_GROUPS = f"SELECT msno, bd, {age_group_sql('bd')} AS age_group FROM members"

PAYMENT_DATES = f"""
SELECT src_seq, {day("transaction_date")} AS transaction_date,
       {day("membership_expire_date")} AS membership_expire_date
FROM payments"""
VALID_TRANSACTIONS = valid_payments()
DAILY_TRANSACTIONS = (
    f"SELECT * EXCLUDE (discount_amount, has_discount) FROM ({CLEAN_TRANSACTIONS})"
)
DISCOUNTS = """
SELECT src_seq, CAST(plan_list_price AS BIGINT) - actual_amount_paid AS discount_amount,
       CASE WHEN plan_list_price > actual_amount_paid THEN 1 ELSE 0 END AS has_discount
FROM payments"""
TRANSACTION_SUMMARY = f"""
SELECT * EXCLUDE (trans_tenure_days), DATE '2017-03-31' - trans_tenure_days AS first_trans_date
FROM ({TRANSACTION_FEATURES})"""
LAST_TRANSACTIONS = (
    f"SELECT msno, {', '.join(LAST_PAYMENT_COLUMNS)} FROM ({TRANSACTION_FEATURES})"
)
TRANSACTION_TOTALS = f"SELECT msno, {', '.join(PAYMENT_TOTAL_COLUMNS)}, first_trans_date FROM ({TRANSACTION_SUMMARY})"
TRANSACTION_TENURES = f"SELECT msno, trans_tenure_days FROM ({TRANSACTION_FEATURES})"

FILTERED_USAGE = f"""
FROM (SELECT * REPLACE ({day("log_date")} AS log_date) FROM user_logs)
WHERE msno IS NOT NULL AND log_date >= DATE '2016-12-01'"""
CAPPED_USAGE = (
    f"SELECT * REPLACE ({CLIPPED_SECONDS} AS total_secs) FROM ({FILTERED_USAGE})"
)
USAGE_SUMMARY = f"SELECT * EXCLUDE (recent_secs_ratio) FROM ({USAGE_FEATURES})"
USAGE_TOTALS = f"SELECT * EXCLUDE (recent_total_secs) FROM ({USAGE_SUMMARY})"
RECENT_USAGE = (
    f"SELECT msno, recent_total_secs FROM ({usage_features_sql(start='2017-03-01')})"
)
RECENT_USAGE_RATIOS = f"SELECT msno, recent_secs_ratio FROM ({USAGE_FEATURES})"
LABELLED_USAGE_TOTALS = (
    f"FROM ({USAGE_TOTALS}) WHERE msno IN (SELECT msno FROM train_labels)"
)

JOINED_FEATURE_GROUPS = f"""
FROM train_labels LEFT JOIN ({MEMBER_FEATURES}) USING (msno) LEFT JOIN ({TRANSACTION_FEATURES}) USING (msno)
     LEFT JOIN ({USAGE_FEATURES}) USING (msno)"""
FEATURE_ROW_COUNT = f"SELECT count(*) AS feature_rows FROM ({FEATURE_TABLE})"
