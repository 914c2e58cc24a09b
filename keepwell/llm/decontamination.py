"""Detect benchmark contamination: documents containing an exact or fuzzy match of a benchmark item."""

import math
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from keepwell.llm.batches import (
    MEGABYTE,
    TextKernel,
    map_texts,
    quoted_col,
    sanitize_text,
    with_fields,
)
from keepwell.llm.edit_search import PassageIndex
from keepwell.llm.words import normalize_texts
from keepwell.runtime import materialize
from keepwell.schemas import INT, LONG, schema

# Only letters, marks and numbers are compared. Runs of other characters collapse to a single space.
COMPARED_UNICODE_CATEGORIES = "LMN"
MATCHES = "matches"
MATCHES_SCHEMA = schema(
    matches=ArrayType(schema(item_id=LONG, distance=INT, item_length=INT))
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 10,
    min_characters: int = 20,
    text_column: str = "text",
    block_characters: int = 2_000_000,
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` (``item_id``, edit ``distance`` and ``item_length`` per matched item).

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores case and punctuation. An item matches
    if its edit distance to a substring of the document is at most ``error_percent`` of the item's length, rounded
    down, with no false negatives. Null items and items shorter than ``min_characters`` are skipped because they
    would match by chance.

    Null or empty documents are never flagged, and duplicate documents get identical results. Benchmark rows are
    deduplicated, and a null ``item_id`` is reported as null. Items are serialized with the tasks in blocks of about
    ``block_characters``. Documents are scanned once per block and never shuffled.
    """
    if not 0 <= error_percent < 100 or min_characters < 1:
        raise ValueError(
            "error_percent must lie in [0, 100), and min_characters must be at least 1"
        )
    result_df = with_fields(
        docs, F.struct(F.array().cast(MATCHES_SCHEMA[MATCHES].dataType).alias(MATCHES))
    )
    for block_index, items in enumerate(
        _iter_benchmark_blocks(benchmark, block_characters)
    ):
        block_matches = _matches(
            quoted_col(text_column), items, error_percent, min_characters
        )
        # Materialize earlier passes so that each executor holds only one index in memory at a time.
        result_df = with_fields(
            materialize(result_df) if block_index else result_df,
            F.struct(F.concat(MATCHES, block_matches).alias(MATCHES)),
        )
    output_struct = F.struct(
        (F.size(MATCHES) > 0).alias("contaminated"),
        F.sort_array(MATCHES).alias(MATCHES),
    )
    return with_fields(result_df, output_struct)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_characters: int
) -> Iterator[list[Row]]:
    items_df = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text(F.col("text")).alias("text")
    )
    items_df = materialize(items_df.distinct())
    (total_characters,) = items_df.agg(F.sum(F.length("text") + 1)).first()
    num_blocks = math.ceil((total_characters or 0) / block_characters)
    for block_index in range(num_blocks):
        if block_items := items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_index
        ).collect():
            yield block_items


def _matches(
    text: Column, items: list[Row], error_percent: int, min_characters: int
) -> Column:
    """Match each text against one block of benchmark items."""
    item_code_points, item_offsets = normalize_texts(
        pa.array([item.text for item in items]), COMPARED_UNICODE_CATEGORIES
    )
    normalized = (
        item_code_points[start:stop].tobytes().decode("utf-32-le").strip(" ")
        for start, stop in pairwise(item_offsets)
    )
    eligible_items = [
        (item.item_id, passage)
        for item, passage in zip(items, normalized)
        if len(passage) >= min_characters
    ]
    if not eligible_items:
        return F.array().cast(MATCHES_SCHEMA[MATCHES].dataType)
    item_ids, passages = zip(*eligible_items)

    def make_kernel() -> TextKernel:
        index = PassageIndex(
            passages, [len(passage) * error_percent // 100 for passage in passages]
        )

        def search(texts: pa.Array) -> dict[str, list]:
            code_points, offsets = normalize_texts(texts, COMPARED_UNICODE_CATEGORIES)
            matches = [[] for _ in range(len(texts))]
            for row_index, item_index, distance in index.search(
                code_points.tobytes().decode("utf-32-le"), offsets
            ):
                matches[row_index].append(
                    (item_ids[item_index], distance, len(passages[item_index]))
                )
            return {MATCHES: matches}

        return search

    return map_texts(text, make_kernel, MATCHES_SCHEMA, 2 * MEGABYTE)[MATCHES]
