import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from keepwell.queries import requests, streams
from keepwell.sources.raw import RawTables
from keepwell.streaming import features, monitoring
from tests.builders import add_file, april_timestamp, sorted_rows
from tests.compare import assert_tables_equal

EMPTY_REQUEST = '{"features": {}}'


@pytest.fixture
def inbox(spark, tmp_path):
    return RawTables(spark, tmp_path)


def remove_last_checkpoint_commit(workspace) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a micro-batch."""
    (commits_dir,) = Path(workspace.root).glob("checkpoints/*/commits")
    latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    latest_commit.unlink()
    latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


def test_redeliveries_are_counted_by_event_hour_across_empty_batches(
    inbox, tmp_path, workspace
):
    retried_row = (1, april_timestamp(1, 9), "single", EMPTY_REQUEST)
    invalid_row = (2, april_timestamp(1, 9), "single", None)
    for rows in (
        [retried_row] * 50,
        [],
        [(3, april_timestamp(9), "explain", EMPTY_REQUEST)],
        [retried_row, invalid_row, invalid_row],
    ):
        add_file(tmp_path, "api_requests", rows)
    monitoring.stream_request_health(
        inbox.stream("api_requests", max_files_per_batch=1), workspace
    ).awaitTermination()
    assert sorted_rows(workspace.streamed.request_health.read()) == [
        (april_timestamp(1, 9), "single", 53, 2, 1, 1),
        (april_timestamp(9), "explain", 1, 1, 0, 1),
    ]


def test_streaming_explanations_match_batch_explanations(spark, odd_dir):
    assert_tables_equal(
        streams.explain_stream(spark, odd_dir),
        requests.explain_requests(spark, odd_dir),
    )
