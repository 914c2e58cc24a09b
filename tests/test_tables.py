from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from keepwell.errors import ConcurrentWriteError, KeepwellError, MissingInputError
from keepwell.runtime import run_concurrently
from keepwell.schemas import INT, STRING, schema
from keepwell.sources import files
from keepwell.sources.publishing import PublishedTable
from keepwell.sources.tables import ABSENT, AppendTable, KeyedTable, PartitionedTable
from tests.builders import make_df, sorted_rows

SCHEMA = schema(id=INT, value=STRING, at=INT)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


@pytest.fixture
def failing(rows):
    return (
        rows((1, "new", 1), (2, "new", 1))
        .repartition(2)
        .filter(F.assert_true(F.col("id") < 2).isNull())
    )


@pytest.fixture
def log(spark, tmp_path):
    return AppendTable(spark, str(tmp_path / "a log [1]"), SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "keyed"), SCHEMA, ["id"], fan_in=2)


def test_missing_table_reads_as_empty(log, keyed):
    for table in (log, keyed):
        assert (table.version, table.read().columns, table.read().count()) == (
            ABSENT,
            SCHEMA.names,
            0,
        )


def test_commit_is_idempotent_per_version(log, rows):
    for _ in range(2):
        log.start_from(rows((1, "first", 0)))
        log.commit(rows((2, "second", 0)).drop("at"), version=5)
    log.commit(rows((3, "third", 0)))
    assert log.version == 6
    assert sorted_rows(log.read()) == [
        (1, "first", 0),
        (2, "second", None),
        (3, "third", 0),
    ]
    assert sorted_rows(log.read(after=5)) == [(3, "third", 0)]


def test_failed_write_leaves_table_unchanged(log, keyed, rows, failing):
    for table in (log, keyed):
        table.start_from(rows((1, "old", 0)))
        with pytest.raises(Exception, match="is not true|TASK_WRITE_FAILED"):
            table.commit(failing)
        assert (table.version, sorted_rows(table.read())) == (0, [(1, "old", 0)])


def test_files_without_success_marker_are_ignored(log, rows):
    log.commit(rows((1, "half written", 0)))
    (Path(urlparse(log.commits()[0].path).path) / "_SUCCESS").unlink()
    restarted = AppendTable(log.spark, log.path, SCHEMA)
    restarted.commit(rows((1, "whole", 0)))
    assert (restarted.version, sorted_rows(restarted.read())) == (2, [(1, "whole", 0)])


def test_write_conflict_raises_and_preserves_first_commit(
    spark, log, rows, monkeypatch
):
    def inject_concurrent_write(df):
        AppendTable(spark, log.path, SCHEMA).start_from(rows((1, "first", 0)))
        return df

    monkeypatch.setattr(log, "_conform", inject_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        log.start_from(rows((1, "second", 0)))
    assert sorted_rows(log.read()) == [(1, "first", 0)]


def test_concurrent_appends_all_succeed(spark, log, rows):
    writers = (AppendTable(spark, log.path, SCHEMA, fan_in=2) for _ in range(12))
    run_concurrently(
        spark,
        (partial(writer.commit, rows((n, "a", 0))) for n, writer in enumerate(writers)),
    )
    assert sorted_rows(log.read(), "id") == [(n,) for n in range(12)]


def test_unseen_returns_only_rows_with_new_ids(log, rows):
    log.commit(rows((1, "a", 0), (3, "a", 0), (None, "a", 0)))
    assert sorted_rows(
        log.unseen(rows((2, "b", 0), (3, "b", 0), (4, "b", 0)), "id"), "id"
    ) == [(2,), (4,)]
    assert sorted_rows(log.unseen(rows(), "id")) == []


def test_compaction_preserves_upserts(keyed, rows):
    expected = {}
    for version in range(1, 8):
        changes = [(0, "often", version), (version, "once", version)]
        keyed.commit(rows(*changes))
        expected |= {row[0]: row for row in changes}
        assert sorted_rows(keyed.read()) == sorted(expected.values())
        assert sorted_rows(keyed.read(after=version - 1)) == changes
    assert [commit[:2] for commit in keyed.commits()] == [(1, 1), (2, 5), (6, 7)]
    assert len(keyed.superseded()) == 8


def test_compaction_skips_ranges_with_in_progress_writes(spark, tmp_path, rows):
    fast_writer, slow_writer = (
        AppendTable(spark, str(tmp_path), SCHEMA, fan_in=2) for _ in range(2)
    )
    for version in range(1, 6):
        if version == 3:
            assert slow_writer._claim() == version
        else:
            fast_writer.commit(rows((version, "quick", 0)))
    slow_writer._store(rows((3, "slow", 0)), 3)
    assert [commit[:2] for commit in fast_writer.commits()] == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 5),
    ]
    assert sorted_rows(fast_writer.read(), "id") == [
        (version,) for version in range(1, 6)
    ]
    assert sorted_rows(fast_writer.read(after=4), "id") == [(5,)]


def test_upsert_keeps_latest_row_regardless_of_arrival_order(keyed, rows):
    keyed.start_from(rows((1, "exported", None), (2, "exported", None)))
    for batch in (
        [(1, None, 5), (1, "older", 4)],
        [(1, "late", 3), (3, "new", 1)],
        [(1, "late", 3)],
    ):
        keyed.commit(keyed.latest_with(rows(*batch), ["at"]))
    assert sorted_rows(keyed.read()) == [
        (1, None, 5),
        (2, "exported", None),
        (3, "new", 1),
    ]


def test_follow_processes_each_change_exactly_once(log, keyed, rows):
    processed_ids = []

    def transform(changes_df):
        processed_ids.append(sorted_rows(changes_df, "id"))
        return changes_df

    for batches in ([[(1, "a", 0)], [(2, "b", 0)]], [], [[(3, "c", 0)]]):
        for batch in batches:
            log.commit(rows(*batch))
        keyed.follow(log, transform)
    assert processed_ids == [[(1,), (2,)], [(3,)]]
    assert keyed.version == log.version


def test_table_is_replaced_only_after_successful_write(spark, tmp_path, rows, failing):
    table = PublishedTable(spark, str(tmp_path / "a table [1]"))
    with pytest.raises(MissingInputError):
        table.location()
    path = table.replace(rows((1, "old", 0)).write.format("parquet"))
    with pytest.raises(Exception, match="is not true|TASK_WRITE_FAILED"):
        table.replace(failing.write.format("parquet"))
    assert sorted_rows(spark.read.parquet(path)) == [(1, "old", 0)]
    table.replace(rows((2, "new", 1)).write.format("parquet"))
    assert sorted_rows(spark.read.parquet(path)) == [(2, "new", 1)]
    (superseded_path,) = table.superseded()
    assert sorted_rows(spark.read.parquet(files.literal_path(superseded_path))) == [
        (1, "old", 0)
    ]


def test_replace_recovers_after_crash_between_renames(
    spark, tmp_path, rows, monkeypatch
):
    table = PublishedTable(spark, str(tmp_path / "table"))
    original_rename = files.rename
    table.replace(rows((1, "old", 0)).write.format("parquet"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            files,
            "rename",
            lambda *args: 1 / 0 if args[-1] == table.path else original_rename(*args),
        )
        table.replace(rows((2, "stopped", 0)).write.format("parquet"))
    table.replace(rows((3, "new", 0)).write.format("parquet"))
    assert sorted_rows(spark.read.parquet(table.path)) == [(3, "new", 0)]


def test_replace_rejects_unmanaged_directory(spark, tmp_path, rows):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(KeepwellError, match="left alone"):
        PublishedTable(spark, str(tmp_path)).replace(rows().write.format("parquet"))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_partitions_are_replaced_atomically(spark, tmp_path, rows, failing):
    table = PartitionedTable(spark, str(tmp_path / "a table [1]"), SCHEMA, "at")
    assert sorted_rows(table.read()) == []
    table.replace_partitions(
        rows((1, "a", 1), (2, "a", 2), (3, "a", 2), (4, "a", None))
    )
    table.replace_partitions(rows())
    with pytest.raises(Exception, match="is not true|TASK_WRITE_FAILED"):
        table.replace_partitions(failing)
    table.replace_partitions(rows((5, "b", 2), (6, "b", 3)))
    assert sorted_rows(table.read()) == [
        (1, "a", 1),
        (4, "a", None),
        (5, "b", 2),
        (6, "b", 3),
    ]
