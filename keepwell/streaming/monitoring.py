"""Streaming jobs that monitor the scoring service."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keepwell.operators.monitoring import latest_scores
from keepwell.operators.requests import aggregate_hourly_health, request_tallies
from keepwell.sources.workspace import Workspace
from keepwell.streaming.runner import start_stream, upsert_into


def stream_request_health(
    requests_df: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the hourly counts in ``streamed.request_health``.

    Deduplicating arbitrarily late redeliveries requires every request ID, which would outgrow a state store.
    Instead, per-request counts are committed under the batch ID and partitioned by day, and only the affected
    days are re-aggregated.
    """
    request_counts = workspace.streamed.request_tallies
    health = workspace.streamed.request_health

    def recompute_health(new_df: DataFrame) -> DataFrame:
        days_df = request_counts.read(periods=request_counts.periods.held_by(new_df))
        # Aggregate first to avoid skew: joining individual requests by hour would send a busy hour to one task.
        return aggregate_hourly_health(days_df).join(
            new_df.select(*health.keys).distinct(), health.keys, "left_semi"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not batch_df.isEmpty():
            request_counts.commit(request_tallies(batch_df), version=batch_id)
        health.follow(request_counts, recompute_health)

    return start_stream(requests_df, workspace, "request_health", write_batch, interval)


def stream_latest_scores(
    log_df: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each subscriber's latest logged score into ``streamed.latest_scores``."""
    write_batch = upsert_into(workspace.streamed.latest_scores)
    return start_stream(
        latest_scores(log_df), workspace, "latest_scores", write_batch, interval
    )
