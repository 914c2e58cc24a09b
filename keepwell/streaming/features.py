"""Streaming jobs that maintain per-subscriber features."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keepwell.operators.usage import usage_features
from keepwell.plans.ledger import PaymentBook
from keepwell.runtime import materialize
from keepwell.settings import FeatureDates
from keepwell.sources.workspace import Workspace
from keepwell.streaming.runner import start_stream, upsert_into


def stream_usage_features(
    logs_df: DataFrame,
    workspace: Workspace,
    dates: FeatureDates = FeatureDates(),
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains ``streamed.usage_features``. Running sums are kept in Spark's state store."""
    write_batch = upsert_into(workspace.streamed.usage_features)
    return start_stream(
        usage_features(logs_df, dates),
        workspace,
        "usage_features",
        write_batch,
        interval,
    )


def stream_transaction_features(
    payments_df: DataFrame,
    workspace: Workspace,
    dates: FeatureDates = FeatureDates(),
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains ``streamed.ledger`` and ``streamed.payment_features``.

    A correction retracts an earlier payment, which running sums do not support. Each batch is therefore upserted into
    the ledger, keeping the highest ``src_seq`` per day, and the features are updated from the resulting changes.
    """
    payment_book = PaymentBook(
        workspace.streamed.ledger, workspace.streamed.payment_features, dates.cutoff
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        payment_book.catch_up()
        payment_book.ledger.commit_unless_empty(
            materialize(payment_book.changes(batch_df, ["src_seq"]))
        )
        payment_book.catch_up()

    return start_stream(
        payments_df, workspace, "payment_features", write_batch, interval
    )
