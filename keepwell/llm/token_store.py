"""Store a tokenized corpus in Parquet list columns, supporting document, token-range and metadata-only reads.

``tokens/`` holds one file per document ID range, sorted by ID, with small row groups, small pages and page indexes.
``index/`` holds the global token offset of each file. It is written last, so its presence marks the store as complete.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from keepwell.errors import MissingInputError
from keepwell.llm.arrays import to_list_array
from keepwell.llm.batches import MEGABYTE, quoted_col, sanitize_text, iter_slices
from keepwell.llm.chunks import SLICE_BYTES
from keepwell.llm.vocabulary import TokenizerSpec, build_library_encoder
from keepwell.operators.ranking import exclusive_running_sum
from keepwell.schemas import INT, LONG, schema
from keepwell.sources import files

# Limits the size of the index, which is summed in a single task and broadcast.
MAX_FILES = 1_000_000
ENCODED_SCHEMA = schema(offset=LONG, n_tokens=LONG, token_ids=ArrayType(INT))
RESERVED_COLUMNS = {
    "doc_id",
    "text",
    "part",
    "part_start",
    "start",
    *ENCODED_SCHEMA.names,
}


@dataclass(frozen=True)
class StorageLayout:
    """Parquet layout settings. Readers skip whole row groups and pages, so smaller ones reduce read amplification.

    ``dictionary`` encoding uses only as many bits per token ID as the vocabulary needs; ``delta`` packs differences.
    """

    encoding: str = "dictionary"
    text_bytes_per_file: int = 128 * MEGABYTE
    row_group_bytes: int = 16 * MEGABYTE
    page_bytes: int = MEGABYTE // 2
    page_rows: int = 128

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"encoding must be 'dictionary' or 'delta', not {self.encoding!r}"
            )

    def writer_options(self) -> dict[str, object]:
        """Return options for Spark's Parquet writer, which adds column and offset indexes automatically."""
        return {
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.dictionary.page.size": 4 * MEGABYTE,
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.writer.version": (
                "PARQUET_1_0" if self.encoding == "dictionary" else "PARQUET_2_0"
            ),
        }


class TokenStore:
    """Reader for an existing token store. A document's ``start`` is its global token offset."""

    def __init__(self, spark: SparkSession, path: str):
        folder = files.literal_path(str(path))
        if not files.exists(spark, f"{folder}/index/*.parquet"):
            raise MissingInputError(f"There is no complete token store at {path}")
        self.tokens = spark.read.parquet(f"{folder}/tokens")
        self.index = spark.read.parquet(f"{folder}/index")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, metadata, ``n_tokens``, ``token_ids`` and ``start``. Filters on ``doc_id`` skip pages."""
        return self._with_start(self.tokens)

    def metadata(self) -> DataFrame:
        """Return the documents without ``token_ids``, so that column is pruned from the scan."""
        return self.documents().drop("token_ids")

    def span(self, start: int, stop: int) -> DataFrame:
        """Return the documents that overlap the token range ``[start, stop)``, each sliced to that range."""
        parts_df = self.index.filter(
            (F.col("part_start") < stop)
            & (F.col("part_start") + F.col("part_tokens") > start)
        )
        first_part, last_part, first_start, last_start, max_doc_tokens = parts_df.agg(
            F.min("part"),
            F.max("part"),
            F.min("part_start"),
            F.max("part_start"),
            F.min_by("longest", "part"),
        ).first()
        predicate = F.lit(False)
        if first_part is not None:
            # Only simple comparisons on stored columns are pushed down to the page indexes.
            part, offset = F.col("part"), F.col("offset")
            predicate = (part > first_part) | (part == first_part) & (
                offset > start - first_start - max_doc_tokens
            )
            predicate &= (part < last_part) | (part == last_part) & (
                offset < stop - last_start
            )
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        token_slice = F.slice(
            "token_ids",
            (slice_start - F.col("start") + 1).cast("int"),
            length.cast("int"),
        )
        overlapping_df = self._with_start(self.tokens.filter(predicate)).filter(
            length > 0
        )
        return overlapping_df.withColumns(
            {"token_ids": token_slice, "n_tokens": length, "start": slice_start}
        )

    def _with_start(self, tokens_df: DataFrame) -> DataFrame:
        joined_df = tokens_df.join(
            F.broadcast(self.index.select("part", "part_start")), "part"
        )
        return joined_df.withColumn(
            "start", F.col("part_start") + F.col("offset")
        ).drop("part", "part_start", "offset")


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    end_id: int,
    metadata: Sequence[str] = (),
    layout: StorageLayout = StorageLayout(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TokenStore:
    """Encode each text with the ``tokenizers`` library, append ``end_id``, and write the result to a new ``path``.

    Null and empty texts encode to just ``end_id``. Null document IDs sort first. Rows with duplicate IDs are all kept,
    ordered by text hash. Of the other columns, only those in ``metadata`` are stored, excluding reserved names.
    The shuffle happens before encoding because texts are smaller than their token IDs.
    """
    spark = docs.sparkSession
    spec = TokenizerSpec(tokenizer_path)
    metadata_cols = [
        quoted_col(name) for name in metadata if name.lower() not in RESERVED_COLUMNS
    ]
    df = docs.select(
        quoted_col(id_column).alias("doc_id"),
        quoted_col(text_column).alias("text"),
        *metadata_cols,
    )
    sort_keys = ("doc_id", F.xxhash64("text"))
    df = df.repartitionByRange(
        _file_count(df, layout), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    df = df.withColumns(
        {"text": sanitize_text(F.col("text")), "part": F.spark_partition_id()}
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = build_library_encoder(spec)
        token_offset = 0
        for batch in batches:
            for row_slice in iter_slices(batch["text"], SLICE_BYTES):
                ids, offsets = encoder(batch["text"][row_slice])
                ids = np.insert(ids.view(np.int32), offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                meta = batch[row_slice].drop_columns("text")
                arrays = [
                    pa.array(token_offset + offsets[:-1]),
                    pa.array(np.diff(offsets)),
                    to_list_array(ids, offsets),
                ]
                yield pa.record_batch(
                    [*meta.columns, *arrays],
                    [*meta.schema.names, "offset", "n_tokens", "token_ids"],
                )
                token_offset += len(ids)

    encoded_df = df.mapInArrow(encode, schema(df.drop("text").schema, ENCODED_SCHEMA))
    encoded_df.write.options(**layout.writer_options()).parquet(f"{path}/tokens")
    tokens_df = spark.read.parquet(files.literal_path(f"{path}/tokens"))
    parts_df = tokens_df.groupBy("part").agg(
        F.sum("n_tokens").alias("part_tokens"), F.max("n_tokens").alias("longest")
    )
    parts_df.withColumn(
        "part_start", exclusive_running_sum("part_tokens", [], ["part"])
    ).write.parquet(f"{path}/index")
    return TokenStore(spark, path)


def _file_count(df: DataFrame, layout: StorageLayout) -> int:
    """Return the file count for the target file size, rounded up to a multiple of the default parallelism."""
    (text_bytes,) = df.agg(F.sum(F.octet_length("text"))).first()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return min(
        parallelism
        * math.ceil((text_bytes or 1) / layout.text_bytes_per_file / parallelism),
        MAX_FILES,
    )
