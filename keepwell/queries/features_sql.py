"""DuckDB reference SQL for the queries in ``features``."""


def day(column: str) -> str:
    """Return a SQL expression that parses a ``yyyyMMdd`` integer as a date, or null if invalid or out of range."""
    return f"""CASE WHEN {column} BETWEEN 16770922 AND 22620411
        THEN CAST(try_strptime(CAST({column} AS VARCHAR), '%Y%m%d') AS DATE) END"""


def age_group_sql(age: str) -> str:
    """Return a SQL expression that buckets an age into its age group, or null if the age is not positive."""
    return f"""CASE WHEN {age} > 50 THEN '51+' WHEN {age} > 35 THEN '36-50'
        WHEN {age} > 18 THEN '19-35' WHEN {age} > 0 THEN '0-18' END"""


CLIPPED_SECONDS = (
    "CASE WHEN NOT isnan(total_secs) THEN least(greatest(total_secs, 0), 86400) END"
)
PLAY_SUM_COLUMNS = (
    "num_25_sum",
    "num_50_sum",
    "num_75_sum",
    "num_985_sum",
    "num_100_sum",
    "num_unq_sum",
)
LAST_PAYMENT_COLUMNS = (
    "last_is_auto_renew",
    "last_is_cancel",
    "last_payment_plan_days",
    "last_actual_amount_paid",
    "last_has_discount",
)
PAYMENT_TOTAL_COLUMNS = (
    "cancel_count",
    "avg_auto_renew_rate",
    "avg_paid",
    "total_paid",
    "trans_count",
)
ACTIVITY_FEATURES = (
    *LAST_PAYMENT_COLUMNS,
    *PAYMENT_TOTAL_COLUMNS,
    "trans_tenure_days",
    *PLAY_SUM_COLUMNS,
    "total_secs_sum",
    "recent_total_secs",
    "recent_secs_ratio",
)


def member_features_sql(members: str = "members", cutoff: str = "2017-03-31") -> str:
    """Return SQL that computes member features from a raw members relation."""
    return f"""
    SELECT msno, city, CASE WHEN m.bd > 100 THEN 100 WHEN m.bd > 0 THEN m.bd END AS bd,
           coalesce(gender, 'unknown') AS gender, registered_via, joined AS registration_init_time,
           CAST(DATE '{cutoff}' - joined AS INT) AS tenure_days, {age_group_sql("m.bd")} AS age_group
    FROM (SELECT *, {day("registration_init_time")} AS joined FROM {members}) m"""


def valid_payments(payments: str = "payments") -> str:
    """Return SQL that parses the dates in a raw payments relation and filters out invalid rows."""
    return f"""
    SELECT * FROM (SELECT * REPLACE ({day("transaction_date")} AS transaction_date,
                                     {day("membership_expire_date")} AS membership_expire_date)
                   FROM {payments})
    WHERE msno IS NOT NULL AND transaction_date <= membership_expire_date"""


def ledger(payments: str = "payments") -> str:
    """Return SQL that keeps the latest valid payment per subscriber and day and adds discount columns."""
    return f"""
    SELECT *, CAST(plan_list_price AS BIGINT) - actual_amount_paid AS discount_amount,
           CASE WHEN plan_list_price > actual_amount_paid THEN 1 ELSE 0 END AS has_discount
    FROM ({valid_payments(payments)})
    QUALIFY row_number() OVER (PARTITION BY msno, transaction_date ORDER BY src_seq DESC) = 1"""


def payment_features_sql(payments: str = "payments", cutoff: str = "2017-03-31") -> str:
    """Return SQL that computes payment features from a raw payments relation."""
    return f"""
    SELECT msno, {", ".join(f"{name.removeprefix('last_')} AS {name}" for name in LAST_PAYMENT_COLUMNS)},
           CAST(coalesce(sum(is_cancel) OVER history, 0) AS BIGINT) AS cancel_count,
           avg(is_auto_renew) OVER history AS avg_auto_renew_rate,
           avg(actual_amount_paid) OVER history AS avg_paid,
           CAST(coalesce(sum(actual_amount_paid) OVER history, 0) AS BIGINT) AS total_paid,
           count(*) OVER history AS trans_count,
           CAST(DATE '{cutoff}' - min(transaction_date) OVER history AS INT) AS trans_tenure_days
    FROM ({ledger(payments)})
    WINDOW history AS (PARTITION BY msno)
    QUALIFY transaction_date = max(transaction_date) OVER history"""


def usage_features_sql(
    logs: str = "user_logs", start: str = "2016-12-01", recent_start: str = "2017-03-01"
) -> str:
    """Return SQL that computes usage features from a raw usage log relation."""
    sum_exprs = (
        f"CAST(coalesce(sum({name.removesuffix('_sum')}), 0) AS BIGINT) AS {name}"
        for name in PLAY_SUM_COLUMNS
    )
    return f"""
    SELECT msno, {", ".join(sum_exprs)}, coalesce(sum(secs), 0) AS total_secs_sum,
           coalesce(sum(secs) FILTER (heard >= DATE '{recent_start}'), 0) AS recent_total_secs,
           coalesce(recent_total_secs / nullif(total_secs_sum, 0), 0) AS recent_secs_ratio
    FROM (SELECT *, {day("log_date")} AS heard, {CLIPPED_SECONDS} AS secs FROM {logs})
    WHERE msno IS NOT NULL AND heard >= DATE '{start}'
    GROUP BY msno"""


MEMBER_FEATURES = member_features_sql()
CLEAN_TRANSACTIONS = ledger()
TRANSACTION_FEATURES = payment_features_sql()
USAGE_FEATURES = usage_features_sql()


def feature_table(
    subscribers: str = "train_labels",
    members: str = MEMBER_FEATURES,
    payments: str = TRANSACTION_FEATURES,
    usage: str = USAGE_FEATURES,
) -> str:
    """Return SQL that left-joins subscribers to the three feature groups and fills numeric nulls with zero."""

    def fill_nulls(*columns: str) -> str:
        return ", ".join(f"coalesce({name}, 0) AS {name}" for name in columns)

    return f"""
    SELECT s.*, {fill_nulls("city", "bd")}, gender, {fill_nulls("registered_via")}, registration_init_time,
           {fill_nulls("tenure_days")}, age_group, {fill_nulls(*ACTIVITY_FEATURES)}
    FROM {subscribers} s LEFT JOIN ({members}) m ON m.msno = s.msno
         LEFT JOIN ({payments}) p ON p.msno = s.msno LEFT JOIN ({usage}) u ON u.msno = s.msno"""


def features_as_of(cutoff: str, start: str, recent_start: str) -> str:
    """Return SQL for the point-in-time feature table, excluding all activity after the cutoff."""
    cutoff_yyyymmdd = cutoff.replace("-", "")
    return feature_table(
        members=member_features_sql(cutoff=cutoff),
        payments=payment_features_sql(
            f"(FROM payments WHERE transaction_date <= {cutoff_yyyymmdd})", cutoff
        ),
        usage=usage_features_sql(
            f"(FROM user_logs WHERE log_date <= {cutoff_yyyymmdd})", start, recent_start
        ),
    )


FEATURE_TABLE = feature_table()

FEATURE_SNAPSHOTS = " UNION ALL ".join(
    f"SELECT DATE '{cutoff}' AS cutoff, * EXCLUDE (is_churn) FROM ({features_as_of(cutoff, start, recent_start)})"
    for cutoff, start, recent_start in [
        ("2017-01-31", "2016-10-01", "2017-01-01"),
        ("2017-02-28", "2016-11-01", "2017-02-01"),
        ("2017-03-31", "2016-12-01", "2017-03-01"),
    ]
)

ORDER_TRANSACTIONS = f"""
SELECT src_seq, msno, transaction_date,
       CASE WHEN msno IS NOT NULL
            THEN row_number() OVER (PARTITION BY msno ORDER BY transaction_date NULLS LAST, src_seq)
       END AS history_no,
       CASE WHEN msno IS NULL THEN 'no_key'
            WHEN {day("transaction_date")} IS NULL OR {day("membership_expire_date")} IS NULL THEN 'invalid_date'
            WHEN transaction_date > membership_expire_date THEN 'after_expiry'
            WHEN src_seq IN (SELECT src_seq FROM ({CLEAN_TRANSACTIONS})) THEN 'kept'
            ELSE 'superseded' END AS status
FROM payments"""

USAGE_BY_MONTH = f"""
SELECT coalesce(CASE WHEN msno IS NOT NULL THEN strftime({day("log_date")}, '%Y-%m') END, 'rejected') AS log_month,
       count(*) AS row_count, count(DISTINCT msno) AS subscribers,
       coalesce(sum({CLIPPED_SECONDS}), 0) AS clipped_secs
FROM user_logs GROUP BY 1"""

TABLE_SHAPES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
               (SELECT CAST(count(*) AS INT) FROM (DESCRIBE {table})) AS column_count FROM {table}"""
    for table in (
        "train_labels",
        "members",
        "payments",
        "user_logs",
        "sample_submission",
    )
)

RAW_DATA_QUALITY = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) FILTER ({condition}) AS hit_rows,
               count(*) AS total_rows FROM {table}"""
    for table, rule, condition in [
        ("members", "age_missing", "bd IS NULL OR bd <= 0"),
        ("members", "age_capped", "bd > 100"),
        ("members", "gender_missing", "gender IS NULL"),
        ("members", "invalid_date", f"{day('registration_init_time')} IS NULL"),
        ("payments", "no_key", "msno IS NULL"),
        (
            "payments",
            "invalid_date",
            f"{day('transaction_date')} - {day('membership_expire_date')} IS NULL",
        ),
        (
            "payments",
            "after_expiry",
            f"{day('transaction_date')} > {day('membership_expire_date')}",
        ),
        ("user_logs", "no_key", "msno IS NULL"),
        ("user_logs", "invalid_date", f"{day('log_date')} IS NULL"),
        ("user_logs", "before_start", f"{day('log_date')} < DATE '2016-12-01'"),
        ("user_logs", "secs_missing", "total_secs IS NULL OR isnan(total_secs)"),
        (
            "user_logs",
            "secs_clipped",
            "NOT isnan(total_secs) AND total_secs NOT BETWEEN 0 AND 86400",
        ),
    ]
)

JOIN_COVERAGE = " UNION ALL ".join(
    f"""(WITH held AS ({group_sql}), missed AS (FROM train_labels ANTI JOIN held USING (msno))
    SELECT '{group_name}' AS block, (SELECT count(*) FROM train_labels) AS label_rows,
           (SELECT count(*) FROM held) AS block_rows,
           (SELECT count(*) FROM train_labels SEMI JOIN held USING (msno)) AS matched,
           (SELECT count(*) FROM missed) AS missing,
           (SELECT count(*) FROM missed WHERE is_churn = 1) AS missing_churners,
           (SELECT count(*) FROM held ANTI JOIN train_labels USING (msno)) AS unlabelled,
           (SELECT count(*) FROM train_labels LEFT JOIN held USING (msno)) AS joined_rows)"""
    for group_name, group_sql in [
        ("member", MEMBER_FEATURES),
        ("payment", TRANSACTION_FEATURES),
        ("usage", USAGE_FEATURES),
    ]
)
