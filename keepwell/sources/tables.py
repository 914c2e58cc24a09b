"""Versioned append and upsert tables with atomic commits, so a failed job never leaves a partial update.

Each commit is a regular Spark write to a new, numbered subdirectory, and becomes visible once Spark writes its
``_SUCCESS`` marker. Nothing is overwritten or deleted. A writer reserves its version before writing, so concurrent
appends are safe. Tables that are upserted, or that feed a downstream table, support only one writer at a time.

Version 0 is the initial load. A derived table reuses the version numbers of its source, which lets it track
the changes it has not applied yet.
"""

import uuid
from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keepwell.errors import ConcurrentWriteError
from keepwell.functions.dates import month_name, utc_day
from keepwell.operators.frames import get_latest_per_key
from keepwell.runtime import create_local_df
from keepwell.schemas import LONG, STRING, schema
from keepwell.sources import files

ABSENT, INITIAL = -1, 0
VERSION, REPLACED = "_version", "replaced"


class Commit(NamedTuple):
    """A completed write covering versions ``first`` through ``version``, compacted ``level`` times.

    ``token`` is an idempotency key: if several commits share it, only the first to complete is visible.
    """

    first: int
    version: int
    level: int
    token: str
    path: str


class TimePartitioning(NamedTuple):
    """A partition column ``name``, derived from the day or month of the ``source`` column."""

    name: str
    source: str
    of: Callable[[str], Column]

    def column(self, source_col: str | None = None) -> Column:
        """Return each row's partition value as a string column."""
        return F.coalesce(
            self.of(source_col or self.source).cast("string"), F.lit("none")
        )

    def held_by(self, df: DataFrame, source_col: str | None = None) -> list[str]:
        """Collect the distinct partition values in ``df``. The result is small: at most one per day or month."""
        return sorted(
            period
            for (period,) in df.select(self.column(source_col)).distinct().collect()
        )


def partition_by_day(timestamp_col: str) -> TimePartitioning:
    """Partition by the UTC day of a timestamp column."""
    return TimePartitioning("day", timestamp_col, utc_day)


def partition_by_month(date_col: str) -> TimePartitioning:
    """Partition by the month of a date column."""
    return TimePartitioning("month", date_col, month_name)


class VersionedTable:
    """A directory of versioned Parquet commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._finished_at: dict[str, int | None] = {}

    def commits(self) -> list[Commit]:
        """Return the active commits, oldest first. A compacted commit supersedes all commits that it covers."""
        deduped = {
            commit.token or commit.path: commit for commit in reversed(self._finished())
        }
        order = {
            commit: (commit.first, -commit.version, self._finished_at[commit.path])
            for commit in deduped.values()
        }
        active = []
        for commit in sorted(order, key=lambda commit: (order[commit], commit.path)):
            if not active or commit.first > active[-1].version:
                active.append(commit)
        return active

    @property
    def version(self) -> int:
        """The latest committed version, or ``ABSENT`` if there are no commits."""
        return max((commit.version for commit in self.commits()), default=ABSENT)

    def superseded(self) -> list[str]:
        """Return the directories that new readers no longer need, which a storage retention policy can expire."""
        return sorted(
            commit.path for commit in set(self._finished()) - set(self.commits())
        )

    def _finished(self) -> list[Commit]:
        """Return all completed commits in completion order, using one listing and a marker check per new directory."""
        completed = []
        for commit_dir in files.glob(
            self.spark, f"{files.literal_path(self.path)}/commit=*"
        ):
            if self._finished_at.get(commit_dir) is None:
                if (
                    finished_at := files.get_modification_time(
                        self.spark, f"{commit_dir}/_SUCCESS"
                    )
                ) is None:
                    continue
                self._finished_at[commit_dir] = finished_at
            *numbers, token, _ = commit_dir.rpartition("commit=")[2].split("_")
            completed.append(
                (
                    self._finished_at[commit_dir],
                    Commit(*map(int, numbers), token, commit_dir),
                )
            )
        return [commit for _, commit in sorted(completed)]

    def _claim(self) -> int:
        """Reserve a new version number that is unique across writers."""
        version = max(self.version, INITIAL) + 1
        while not files.create_if_absent(self.spark, self._claim_path(version)):
            version += 1
        return version

    def _claim_path(self, version: int) -> str:
        return f"{self.path}/_claims/{version:010d}"

    def _write(
        self,
        writer: DataFrameWriter,
        first: int,
        version: int,
        level: int = 0,
        token: str = "",
    ) -> bool:
        """Write a commit. Return False if another writer committed the same version range or token first."""
        name = f"commit={first:010d}_{version:010d}_{level}_{token}_{uuid.uuid4().hex[:12]}"
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(f"{self.path}/{name}")
        matches = (
            c
            for c in self._finished()
            if (c.first, c.version) == (first, version) or token and c.token == token
        )
        return next(matches).path.endswith(name)

    def _scan(self, paths: Sequence[str], columns: StructType) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], columns)
        reader = self.spark.read.schema(columns).option("basePath", self.path)
        return reader.parquet(*map(files.literal_path, paths)).drop("commit")


class PartitionedTable(VersionedTable):
    """A table partitioned by one column, where each partition is read from the latest commit that contains it.

    ``subpartition_cols`` optionally adds nested partition columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        partition_by: str,
        *subpartition_cols: str,
    ):
        super().__init__(spark, path)
        self.schema = columns
        self.partition_by = partition_by
        self.within = subpartition_cols

    def replace_partitions(self, df: DataFrame) -> None:
        """Atomically overwrite the partitions present in ``df``, leaving the others unchanged."""
        version = self._claim()
        self._write(
            df.write.partitionBy(self.partition_by, *self.within), version, version
        )

    def read(self) -> DataFrame:
        """Read the full table. Filters on the partition column benefit from partition pruning."""
        latest_partitions = {
            partition_dir.rpartition("/")[2]: partition_dir
            for commit in self.commits()
            for partition_dir in files.glob(
                self.spark, f"{files.literal_path(commit.path)}/{self.partition_by}=*"
            )
        }
        return self._scan(list(latest_partitions.values()), self.schema).select(
            *self.schema.names
        )


class AppendTable(VersionedTable):
    """An append-only table containing the rows of all its commits.

    ``periods`` partitions the table by day or month so that readers can prune partitions. Whenever the last ``fan_in``
    commits have the same compaction level, they are compacted into one. This keeps both the number of directories to
    read and the write amplification logarithmic in the number of commits. The first commit is never rewritten.

    An ``open_ended`` table extends its schema with any extra columns in the initial load.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        periods: TimePartitioning | None = None,
        fan_in: int = 16,
        open_ended: bool = False,
    ):
        super().__init__(spark, path)
        self.periods = periods
        self.fan_in = fan_in
        self._schema = columns
        self._schema_is_open = open_ended

    @property
    def schema(self) -> StructType:
        """The stored schema. Columns with a leading underscore are internal metadata, which ``read`` drops."""
        if self._schema_is_open and (commits := self.commits()):
            self._schema = (
                self.spark.read.parquet(files.literal_path(commits[0].path))
                .drop(VERSION)
                .schema
            )
            self._schema_is_open = False
        return self._schema

    def read(
        self, after: int = ABSENT, periods: Sequence[str] | None = None
    ) -> DataFrame:
        """Read all rows, or only those newer than version ``after`` and in ``periods``. A missing table is empty."""
        return self.read_versioned(after, periods).drop(
            VERSION, *(n for n in self.schema.names if n.startswith("_"))
        )

    def read_versioned(
        self, after: int = ABSENT, periods: Sequence[str] | None = None
    ) -> DataFrame:
        """Like ``read``, but include the metadata columns and the ``VERSION`` that wrote each row."""
        return self._rows(self.commits(), after, periods)

    def commit(self, df: DataFrame, version: int | None = None) -> None:
        """Commit ``df`` as a new version, or as ``version`` unless the table has already reached it."""
        if version is None:
            self._store(df, self._claim())
        elif version > self.version:
            self._store(df, version)

    def commit_unless_empty(self, df: DataFrame) -> None:
        """Commit ``df`` unless it is empty. It is evaluated twice, so materialize it first."""
        if not df.isEmpty():
            self.commit(df)

    def start_from(self, df: DataFrame) -> None:
        """Write ``df`` as the initial load. This is a no-op if the table already exists."""
        self.commit(df, INITIAL)

    def follow(
        self, source: "AppendTable", transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the rows committed to ``source`` since the last sync, and commit the result."""
        current_version = self.version
        source_version = source.version
        if current_version < source_version:
            self.commit(transform(source.read(after=current_version)), source_version)

    def unseen(
        self, df: DataFrame, id_col: str, periods: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the rows of ``df`` whose ID is not stored yet. ``periods`` must cover all possible matches."""
        return df.join(self.read(periods=periods).select(id_col), id_col, "left_anti")

    def _conform(self, df: DataFrame) -> DataFrame:
        """Align ``df`` with the table schema, filling missing columns with nulls."""
        target_schema = self.schema
        if self._schema_is_open:
            target_schema = schema(df.schema, target_schema)
        missing_cols = {
            f.name: F.lit(None).cast(f.dataType)
            for f in target_schema
            if f.name not in df.columns
        }
        return (df.withColumns(missing_cols) if missing_cols else df).to(target_schema)

    def _rows(
        self,
        commits: Sequence[Commit],
        after: int = ABSENT,
        periods: Sequence[str] | None = None,
    ) -> DataFrame:
        read_schema = schema(self.schema, **{VERSION: LONG})
        commit_dirs = [commit.path for commit in commits if commit.version > after]
        if self.periods is None:
            df = self._scan(commit_dirs, read_schema)
        else:
            partition_col = self.periods.name
            value_glob = "*" if periods is None else f"{{{','.join(periods)}}}"
            patterns = (
                f"{files.literal_path(commit_dir)}/{partition_col}={value_glob}"
                for commit_dir in commit_dirs
            )
            paths = (
                commit_dirs
                if periods is None
                else [path for p in patterns for path in files.glob(self.spark, p)]
            )
            df = self._scan(paths, schema(read_schema, **{partition_col: STRING}))
            df = (
                df
                if periods is None
                else df.filter(F.col(partition_col).isin(list(periods)))
            ).drop(partition_col)
        return df.filter(F.col(VERSION) > after) if after > ABSENT else df

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        return self._rows(commits)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.periods is None:
            return df.write
        return df.withColumn(
            self.periods.name, self.periods.column()
        ).write.partitionBy(self.periods.name)

    def _store(self, df: DataFrame, version: int, token: str = "") -> None:
        versioned_df = self._conform(df).withColumn(
            VERSION, F.lit(version).cast("bigint")
        )
        if (
            not self._write(self._writer(versioned_df), version, version, token=token)
            and not token
        ):
            raise ConcurrentWriteError(
                f"Another job wrote version {version} of {self.path} first, and that stands"
            )
        while group := self._due_for_merging():
            self._write(
                self._writer(self._merged(group)),
                group[0].first,
                group[-1].version,
                group[0].level + 1,
            )

    def _due_for_merging(self) -> list[Commit]:
        """Return the last ``fan_in`` commits if they share a level and no write can be in flight between them."""
        group = self.commits()[1:][-self.fan_in :]
        if len(group) < self.fan_in or len({commit.level for commit in group}) > 1:
            return []
        gaps = (
            prev.version + 1
            for prev, curr in pairwise(group)
            if curr.first > prev.version + 1
        )
        return (
            []
            if any(
                files.get_modification_time(self.spark, self._claim_path(gap))
                for gap in gaps
            )
            else group
        )


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key, where each commit is an upsert.

    Keys must be unique within a commit, and write cost scales only with the number of changed rows. Readers apply
    the upserts on top of the first commit. The ``periods`` partition value must be derivable from the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        keys: Sequence[str],
        **options,
    ):
        super().__init__(spark, path, columns, **options)
        self.keys = list(keys)

    def read_versioned(
        self, after: int = ABSENT, periods: Sequence[str] | None = None
    ) -> DataFrame:
        commits = self.commits()
        delta_commits = [commit for commit in commits[1:] if commit.version > after]
        base_df = self._rows(commits[:1], after, periods)
        if not delta_commits:
            return base_df
        updates_df = self._rows(delta_commits, after, periods)
        updates_df = (
            get_latest_per_key(updates_df, self.keys, [VERSION])
            if len(delta_commits) > 1
            else updates_df
        )
        return updates_df.unionByName(
            base_df.join(updates_df.select(*self.keys), self.keys, "left_anti")
        )

    def latest_with(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Return the latest row per key by ``order_by``, if the key is new or the row is newer than the stored one.

        The stored row is attached as ``REPLACED``. Committing the result is idempotent and independent of arrival
        order. Only the partitions present in ``df`` are read.
        """
        incoming_df = get_latest_per_key(
            self._conform(df).drop(REPLACED), self.keys, order_by
        )
        stored_df = self.read(periods=self.periods and self.periods.held_by(df)).drop(
            REPLACED
        )
        joined_df = incoming_df.join(
            stored_df.select(*self.keys, F.struct("*").alias(REPLACED)),
            self.keys,
            "left",
        )
        stored_sort_key = F.struct(
            *(F.col(REPLACED)[name].alias(name) for name in order_by)
        )
        return joined_df.filter(
            F.isnull(REPLACED) | (F.struct(*order_by) > stored_sort_key)
        )

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        return get_latest_per_key(self._rows(commits), self.keys, [VERSION])
