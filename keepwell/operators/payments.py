"""The payment ledger (one valid payment per subscriber and day) and the features derived from it.

Both steps use map-side partial aggregation, so a heavily skewed account is reduced to one row per day before
the first shuffle.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwell.functions.dates import is_valid_date
from keepwell.operators.frames import ColumnReader, parse_dates
from keepwell.operators.ranking import with_row_number
from keepwell.schemas import DATE, KEY, LONG, schema

TRANSACTION_DATE_COLUMN = "transaction_date"
EXPIRE_DATE = "membership_expire_date"
LEDGER_KEY = (KEY, TRANSACTION_DATE_COLUMN)
LAST_PAYMENT_COLUMNS = (
    "is_auto_renew",
    "is_cancel",
    "payment_plan_days",
    "actual_amount_paid",
    "has_discount",
)
SUMMED_COLUMNS = ("is_cancel", "is_auto_renew", "actual_amount_paid")
# State stored with the payment features so they can be updated incrementally without rereading the ledger.
INCREMENTAL_STATE_SCHEMA = schema(
    _renewals=LONG, _renewal_flags=LONG, _amounts=LONG, _first_day=DATE, _last_day=DATE
)


def payment_rejection_rules(payments: DataFrame) -> dict[str, Column]:
    """Return the conditions that exclude a payment from the ledger, keyed by reason, most severe first."""
    has_valid_dates = is_valid_date(payments, TRANSACTION_DATE_COLUMN) & is_valid_date(
        payments, EXPIRE_DATE
    )
    return {
        "no_key": F.col(KEY).isNull(),
        "invalid_date": ~has_valid_dates,
        "after_expiry": has_valid_dates
        & (F.col(TRANSACTION_DATE_COLUMN) > F.col(EXPIRE_DATE)),
    }


def valid_transactions(payments: DataFrame) -> DataFrame:
    """Keep payments with a key, valid dates and a transaction date on or before expiry, and parse the dates."""
    valid = payments.filter(
        F.col(KEY).isNotNull()
        & is_valid_date(payments, TRANSACTION_DATE_COLUMN)
        & is_valid_date(payments, EXPIRE_DATE)
        & (F.col(TRANSACTION_DATE_COLUMN) <= F.col(EXPIRE_DATE))
    )
    return parse_dates(valid, TRANSACTION_DATE_COLUMN, EXPIRE_DATE)


def dedup_transactions(payments: DataFrame) -> DataFrame:
    """Keep the latest payment per subscriber and day by its unique ``src_seq``, as later rows are corrections."""
    # Per-column max_by keeps the buffers fixed-width, so Spark uses hash aggregation instead of sort aggregation.
    latest_values = (
        F.max_by(name, "src_seq").alias(name)
        for name in payments.columns
        if name not in LEDGER_KEY
    )
    return payments.groupBy(*LEDGER_KEY).agg(*latest_values).select(*payments.columns)


def discounts(payments: DataFrame) -> DataFrame:
    """Add ``discount_amount`` (list price minus amount paid) and ``has_discount`` (1 if it is positive)."""
    discount = F.col("plan_list_price").cast("bigint") - F.col("actual_amount_paid")
    return payments.withColumns(
        {
            "discount_amount": discount,
            "has_discount": F.when(discount > 0, 1).otherwise(0),
        }
    )


def clean_transactions(payments: DataFrame) -> DataFrame:
    """Build the ledger. Validation runs first so that an invalid correction never replaces a valid payment."""
    return (
        payments.transform(valid_transactions)
        .transform(dedup_transactions)
        .transform(discounts)
    )


def _last_payment_aggregates(read_column: ColumnReader = F.col) -> list[Column]:
    return [
        F.max_by(name, read_column(TRANSACTION_DATE_COLUMN)).alias(f"last_{name}")
        for name in LAST_PAYMENT_COLUMNS
    ]


def _total_aggregates(read_column: ColumnReader = F.col) -> list[Column]:
    amount_paid = read_column("actual_amount_paid")
    return [
        F.coalesce(F.sum(read_column("is_cancel")), F.lit(0)).alias("cancel_count"),
        F.avg(read_column("is_auto_renew")).alias("avg_auto_renew_rate"),
        F.avg(amount_paid).alias("avg_paid"),
        F.coalesce(F.sum(amount_paid), F.lit(0)).alias("total_paid"),
        F.count(read_column(TRANSACTION_DATE_COLUMN)).alias("trans_count"),
        F.min(read_column(TRANSACTION_DATE_COLUMN)).alias("first_trans_date"),
    ]


def payment_aggregates(read_column: ColumnReader = F.col) -> list[Column]:
    """Return aggregates for a subscriber's latest payment and totals, reading columns via ``read_column``."""
    return [*_last_payment_aggregates(read_column), *_total_aggregates(read_column)]


def last_transaction(ledger: DataFrame) -> DataFrame:
    """Return each subscriber's latest payment as ``last_`` columns, preserving nulls."""
    return ledger.groupBy(KEY).agg(*_last_payment_aggregates())


def transaction_totals(ledger: DataFrame) -> DataFrame:
    """Compute each subscriber's payment counts, sums, averages and first payment date."""
    return ledger.groupBy(KEY).agg(*_total_aggregates())


def transaction_summary(ledger: DataFrame) -> DataFrame:
    """Compute each subscriber's latest payment and totals in a single aggregation to avoid a join."""
    return ledger.groupBy(KEY).agg(*payment_aggregates())


def transaction_tenure(totals: DataFrame, cutoff: date | Column) -> DataFrame:
    """Replace the first payment date with ``trans_tenure_days``, the days from that date to the cutoff."""
    tenure = F.datediff(F.lit(cutoff), "first_trans_date")
    return totals.withColumn("trans_tenure_days", tenure).drop("first_trans_date")


def ledger_features(ledger: DataFrame, cutoff: date) -> DataFrame:
    """Compute the eleven payment features for every subscriber in a ledger."""
    return transaction_tenure(transaction_summary(ledger), cutoff)


def update_payment_features(
    stored_features: DataFrame,
    changed_rows: DataFrame,
    old_values: Column,
    cutoff: date,
) -> DataFrame:
    """Apply changed ledger rows to ``stored_features`` and their ``INCREMENTAL_STATE_SCHEMA`` columns.

    ``old_values`` is a struct of a changed row's previous ``SUMMED_COLUMNS`` values, or null for an inserted row.
    """

    def compute_delta(name: str, value_func: Callable[[Column], Column]) -> Column:
        return value_func(F.col(name)).cast("bigint") - value_func(
            old_values[name]
        ).cast("bigint")

    deltas = {
        "cancel_count": compute_delta("is_cancel", F.zeroifnull),
        "total_paid": compute_delta("actual_amount_paid", F.zeroifnull),
        "trans_count": old_values.isNull().cast("bigint"),
        "_renewals": compute_delta("is_auto_renew", F.zeroifnull),
        "_renewal_flags": compute_delta("is_auto_renew", F.isnotnull),
        "_amounts": compute_delta("actual_amount_paid", F.isnotnull),
    }
    last_payment_cols = {f"last_{name}": F.col(name) for name in LAST_PAYMENT_COLUMNS}
    update_cols = {
        **deltas,
        **last_payment_cols,
        "_first_day": F.col(TRANSACTION_DATE_COLUMN),
        "_last_day": F.col(TRANSACTION_DATE_COLUMN),
        "_is_new": F.lit(1),
    }
    updates = changed_rows.withColumns(update_cols).select(KEY, *update_cols)
    recency = 2 * F.unix_date("_last_day") + F.col("_is_new")
    return (
        updates.union(
            stored_features.withColumn("_is_new", F.lit(0)).select(*updates.columns)
        )
        .groupBy(KEY)
        .agg(
            *(F.sum(name).alias(name) for name in deltas),
            *(F.max_by(name, recency).alias(name) for name in last_payment_cols),
            F.min("_first_day").alias("_first_day"),
            F.max("_last_day").alias("_last_day"),
        )
        .withColumns(
            {
                "avg_auto_renew_rate": F.try_divide("_renewals", "_renewal_flags"),
                "avg_paid": F.try_divide("total_paid", "_amounts"),
                "trans_tenure_days": F.datediff(F.lit(cutoff), "_first_day"),
            }
        )
    )


def transaction_features(payments: DataFrame, cutoff: date) -> DataFrame:
    """Compute the eleven payment features for every subscriber with a valid raw payment."""
    return ledger_features(clean_transactions(payments), cutoff)


def order_transactions(payments: DataFrame) -> DataFrame:
    """Return every raw payment with its row number in the subscriber's history and its cleaning status.

    ``status`` is the first matching rejection reason, otherwise ``superseded`` or ``kept``. To handle skew, the
    ledger is joined on the unique ``src_seq`` and large histories are numbered across range partitions.
    """
    reject_reason = F.coalesce(
        *(
            F.when(condition, name)
            for name, condition in payment_rejection_rules(payments).items()
        )
    )
    validated = payments.select(
        "src_seq", KEY, TRANSACTION_DATE_COLUMN, reject_reason.alias("fault")
    )
    deduplicated = (
        validated.filter(F.col("fault").isNull())
        .groupBy(*LEDGER_KEY)
        .agg(F.max("src_seq").alias("src_seq"))
        .select("src_seq", F.lit("kept").alias("outcome"))
    )
    numbered = with_row_number(
        validated,
        "history_no",
        [F.asc_nulls_last(TRANSACTION_DATE_COLUMN), "src_seq"],
        keys=[KEY],
    )
    return numbered.join(deduplicated, "src_seq", "left").select(
        "src_seq",
        KEY,
        TRANSACTION_DATE_COLUMN,
        F.when(F.col(KEY).isNotNull(), F.col("history_no")).alias("history_no"),
        F.coalesce("fault", "outcome", F.lit("superseded")).alias("status"),
    )
