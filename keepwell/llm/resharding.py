"""Reshard a Parquet corpus with minimal data movement.

A shard is a list of files tracked in a manifest. Resharding solves a minimum-cost flow from the current shard sizes
to the target capacities, takes each transfer as a contiguous block from the end of its source shard, and rewrites only
the files that overlap those blocks. The new manifest references all other files in place. No files are deleted.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keepwell.errors import KeepwellError
from keepwell.llm.batches import quoted_col, unique_column_name, with_fields
from keepwell.llm.flow import min_cost_flow
from keepwell.llm.joins import broadcast_if_small
from keepwell.operators.ranking import exclusive_running_sum
from keepwell.runtime import create_local_df, materialize
from keepwell.schemas import INT, LONG, STRING, schema
from keepwell.sources.files import literal_path

# Planning runs on the driver, which holds one cost per shard pair and one entry per file.
MAX_SHARD_PAIRS = 1 << 22
# Byte offsets are summed within runs of this many rows, then across runs, so no task processes an entire large file.
RUN_ROWS = 1024

MANIFEST_SCHEMA = schema(place=LONG, shard=INT, file=STRING, rows=LONG, bytes=LONG)
METADATA_SCHEMA = schema(shards=INT, text_column=STRING, columns=STRING)
BLOCKS_SCHEMA = schema(file=STRING, shard=INT, start=LONG, stop=LONG)


class ShardFile(NamedTuple):
    """A manifest entry: a file with its shard, row count and total document size."""

    shard: int
    file: str
    rows: int
    bytes: int


class Block(NamedTuple):
    """A byte or row range ``[start, stop)`` of a file, and its target shard."""

    file: str
    shard: int
    start: int
    stop: int


def document_size(text: Column) -> Column:
    """Return the UTF-8 byte length of a text (0 if null), plus one byte for its separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def even_capacities(total_bytes: int, shards: int) -> list[int]:
    """Return shard capacities that sum to ``total_bytes`` and differ by at most one byte."""
    return [
        total_bytes // shards + (shard < total_bytes % shards)
        for shard in range(shards)
    ]


class ShardSet:
    """A corpus split into ``shards`` shards, each an ordered list of ``files``. Shards may be empty."""

    def __init__(
        self,
        spark: SparkSession,
        shards: int,
        files: Sequence[ShardFile],
        columns: StructType,
        text_column: str,
    ):
        self.spark = spark
        self.shards = shards
        self.files = list(files)
        self.columns = columns
        self.text_column = text_column

    @classmethod
    def adopt(
        cls, spark: SparkSession, path: str, shards: int, text_column: str = "text"
    ) -> ShardSet:
        """Assign the files of an unpartitioned Parquet table to shards round-robin, without copying them."""
        df = spark.read.option("recursiveFileLookup", True).parquet(path)
        if df.columns != spark.read.parquet(path).columns:
            raise ValueError(
                f"{path} keeps columns in its folder names, which its files would lose"
            )
        entries = [
            ShardFile(i % shards, *stats)
            for i, stats in enumerate(_collect_file_stats(df, text_column))
        ]
        return cls(spark, shards, entries, df.schema, text_column)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ShardSet:
        """Load the shard set that ``reshard`` wrote to ``folder``."""
        shards, text_column, schema_json = spark.read.parquet(
            literal_path(f"{folder}/description")
        ).first()
        manifest_rows = sorted(
            spark.read.parquet(literal_path(f"{folder}/manifest")).collect()
        )
        entries = [ShardFile(*entry) for _, *entry in manifest_rows]
        return cls(
            spark,
            shards,
            entries,
            StructType.fromJson(json.loads(schema_json)),
            text_column,
        )

    def sizes(self) -> list[int]:
        """Return the total ``document_size`` of each shard."""
        sizes = [0] * self.shards
        for entry in self.files:
            sizes[entry.shard] += entry.bytes
        return sizes

    def read(self) -> DataFrame:
        """Read all documents with their ``shard`` and ``slot``, a consecutive zero-based index within the shard."""
        offsets, blocks = Counter(), []
        for entry in self.files:
            blocks.append(
                Block(
                    entry.file,
                    entry.shard,
                    offsets[entry.shard],
                    offsets[entry.shard] + entry.rows,
                )
            )
            offsets[entry.shard] += entry.rows
        docs, source_col, block_col = self._beside(self.files, self._frame(blocks))
        slot = F.col(f"{block_col}.start") + F.col(f"{source_col}.row")
        return with_fields(
            docs, F.struct(f"{block_col}.shard", slot.alias("slot"))
        ).drop(source_col, block_col)

    def plan(
        self, capacities: Sequence[int], costs: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the number of bytes to transfer from each source shard to each target shard.

        The default cost per byte is 0 if the source and target shard have the same index, and 1 otherwise.
        """
        if self.shards * len(capacities) > MAX_SHARD_PAIRS:
            raise ValueError(
                f"Cannot plan for more than {MAX_SHARD_PAIRS} pairs of old and new shards"
            )
        if costs is None:
            costs = 1 - np.eye(self.shards, len(capacities), dtype=np.int64)
        return min_cost_flow(self.sizes(), capacities, np.asarray(costs))

    def reshard(
        self, capacities: Sequence[int], folder: str, costs: np.ndarray | None = None
    ) -> ShardSet:
        """Execute the ``plan``, writing the changed files and the manifest to a new ``folder``.

        Documents are assigned by their midpoint byte, so a shard can deviate from its planned size by half a document
        per block boundary. All rows are preserved, including nulls and duplicates, as are all columns, regardless of
        name. Ties between equal-cost plans are broken deterministically.
        """
        blocks = list(self._byte_blocks(self.plan(capacities, costs)))
        block_counts = Counter(block.file for block in blocks)
        by_file = {entry.file: entry for entry in self.files}
        split_blocks = [block for block in blocks if block_counts[block.file] > 1]
        moved_blocks = [
            block._replace(stop=by_file[block.file].rows)
            for block in blocks
            if block_counts[block.file] == 1
            and block.shard != by_file[block.file].shard
        ]
        affected_files = {
            block.file: by_file[block.file] for block in (*split_blocks, *moved_blocks)
        }
        entries = [entry for entry in self.files if entry.file not in affected_files]
        if affected_files:
            row_blocks_df = self._frame(moved_blocks).unionByName(
                self._as_rows(split_blocks)
            )
            entries += self._rewrite(
                list(affected_files.values()), row_blocks_df, f"{folder}/files"
            )
        result = ShardSet(
            self.spark, len(capacities), entries, self.columns, self.text_column
        )
        if sum(result.sizes()) != sum(self.sizes()):
            raise KeepwellError(
                "The files of the old shards no longer hold what their manifest says"
            )
        result._save(folder)
        return result

    def _byte_blocks(self, transfers: np.ndarray) -> Iterator[Block]:
        """Split transfers into per-file byte ranges. In each shard, retained bytes precede outgoing transfers."""
        offsets = Counter()
        for entry in self.files:
            start = -offsets[entry.shard]
            for target in sorted(
                np.flatnonzero(transfers[entry.shard]).tolist(),
                key=lambda i: i != entry.shard,
            ):
                stop = start + int(transfers[entry.shard, target])
                if start < entry.bytes and stop > 0:
                    yield Block(
                        entry.file, target, max(start, 0), min(stop, entry.bytes)
                    )
                start = stop
            offsets[entry.shard] += entry.bytes

    def _as_rows(self, blocks: Sequence[Block]) -> DataFrame:
        """Convert byte ranges to row ranges, shuffling only the document sizes of the files being split."""
        docs = self._scan({block.file for block in blocks})
        sizes_df = docs.select(
            _source_position(docs).alias("source"),
            document_size(quoted_col(self.text_column)).alias("size"),
        )
        rows_df = materialize(
            sizes_df.selectExpr("source.*", "size", f"source.row DIV {RUN_ROWS} AS run")
        )
        runs_df = rows_df.groupBy("file", "run").agg(F.sum("size").alias("size"))
        runs_df = runs_df.select(
            "file",
            "run",
            exclusive_running_sum("size", ["file"], ["run"]).alias("run_start"),
        )
        midpoint = (
            F.col("run_start")
            + exclusive_running_sum("size", ["file", "run"], ["row"])
            + F.expr("size DIV 2")
        )
        return (
            rows_df.join(runs_df, ["file", "run"])
            .withColumn("middle", midpoint)
            .join(broadcast_if_small(self._frame(blocks)), "file")
            .filter("start <= middle AND middle < stop")
            .groupBy("file", "shard")
            .agg(F.min("row").alias("start"), (F.max("row") + 1).alias("stop"))
        )

    def _rewrite(
        self, entries: Sequence[ShardFile], row_blocks_df: DataFrame, path: str
    ) -> list[ShardFile]:
        """Rewrite files partitioned by target shard. Each task writes the rows it reads, so no document is shuffled."""
        docs, source_col, block_col = self._beside(entries, row_blocks_df)
        shard_col = unique_column_name(docs, "shard")
        df = docs.filter(
            f"{block_col}.start <= {source_col}.row AND {source_col}.row < {block_col}.stop"
        )
        df.withColumn(shard_col, F.col(f"{block_col}.shard")).drop(
            source_col, block_col
        ).write.partitionBy(shard_col).parquet(path)
        output_df = (
            self.spark.read.schema(self.columns)
            .option("recursiveFileLookup", True)
            .parquet(literal_path(path))
        )
        return [
            ShardFile(int(file.split("/")[-2].partition("=")[2]), file, row_count, size)
            for file, row_count, size in _collect_file_stats(
                output_df, self.text_column
            )
        ]

    def _scan(self, uris: set[str]) -> DataFrame:
        return self.spark.read.schema(self.columns).parquet(
            *(literal_path(unquote(uri)) for uri in sorted(uris))
        )

    def _frame(self, blocks: Sequence[Block]) -> DataFrame:
        return create_local_df(self.spark, map(Block._asdict, blocks), BLOCKS_SCHEMA)

    def _beside(
        self, entries: Sequence[ShardFile], blocks_df: DataFrame
    ) -> tuple[DataFrame, str, str]:
        """Join documents to their file's blocks. Return the result and the source and block struct column names."""
        docs = self._scan({entry.file for entry in entries})
        source_col = unique_column_name(docs, "source")
        block_col = unique_column_name(docs, "block")
        lookup_df = broadcast_if_small(blocks_df.select(F.struct("*").alias(block_col)))
        same_file = F.col(source_col)["file"] == F.col(block_col)["file"]
        return (
            docs.withColumn(source_col, _source_position(docs)).join(
                lookup_df, same_file
            ),
            source_col,
            block_col,
        )

    def _save(self, folder: str) -> None:
        manifest_rows = (
            {"place": i, **entry._asdict()} for i, entry in enumerate(self.files)
        )
        metadata = {
            "shards": self.shards,
            "text_column": self.text_column,
            "columns": self.columns.json(),
        }
        create_local_df(self.spark, manifest_rows, MANIFEST_SCHEMA).coalesce(
            1
        ).write.parquet(f"{folder}/manifest")
        create_local_df(self.spark, [metadata], METADATA_SCHEMA).coalesce(
            1
        ).write.parquet(f"{folder}/description")


def _source_position(scan_df: DataFrame) -> Column:
    """Return a struct of each row's source ``file`` and its ``row`` index in that file."""
    metadata = scan_df.metadataColumn("_metadata")
    return F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def _collect_file_stats(
    scan_df: DataFrame, text_column: str
) -> list[tuple[str, int, int]]:
    """Collect the path, row count and total document size of each non-empty file."""
    sizes_df = scan_df.select(
        _source_position(scan_df)["file"].alias("file"),
        document_size(quoted_col(text_column)).alias("size"),
    )
    return sorted(
        map(tuple, sizes_df.groupBy("file").agg(F.count("*"), F.sum("size")).collect())
    )
