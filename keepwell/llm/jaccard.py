"""An exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Sketch each full text. Texts with identical shingle sets are deduplicated to one representative.
2. Apply prefix filtering (Bayardo et al., 2007): matching sets must share one of their rarest shingles, their
   *prefix*. Sets that share none are pruned, which covers most of a corpus even when it contains boilerplate.
3. Partition the remaining sets into bounded *blocks* within a size band, co-locating likely matches. A *tile* pairs a
   block with itself or another block, and contains only sets that share a prefix token with the other side. Each pair
   belongs to one tile, and a large near-duplicate cluster is spread over many tiles.
4. Within a tile, signature popcounts give an upper bound on each overlap. Only the remaining candidates are reloaded
   as sorted arrays and intersected.
5. Emit one row per matched set in each tile, never one per pair, and merge the tiles with connected components.

Counting links requires every pair in a near-duplicate cluster, but finding components does not. When only components
are needed, sets containing a hot token are first matched within random blocks, which connects most of a cluster in
linear time. Sets already known to be connected then no longer need to share a tile.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StructType

from keepwell.llm import jaccard_tiles as tiles
from keepwell.llm.batches import (
    MEGABYTE,
    map_texts,
    quoted_col,
    sanitize_text,
    iter_slices,
    with_fields,
)
from keepwell.llm.components import connected_components
from keepwell.llm.jaccard_tiles import SimilarityParams
from keepwell.llm.joins import broadcast_if_small
from keepwell.runtime import create_local_df, materialize
from keepwell.schemas import LONG, schema

# These limits only affect performance, never results.
MAX_COMMON_SHINGLES = 1 << 20
BLOCK_SETS, BLOCK_SHINGLES = 256, 1 << 18
# A set with hot tokens is first assigned to up to this many random blocks, which connects those blocks.
HOT_TOKEN_BLOCKS = 2

SKETCH_SCHEMA = schema(
    fingerprint=BinaryType(),
    n_shingles=LONG,
    signature=BinaryType(),
    prefix=ArrayType(LONG),
)
SHINGLE_SET_SCHEMA = schema(fingerprint=BinaryType(), shingles=BinaryType())
TILE_KEYS = ("low_block", "high_block")
NEIGHBOURS_SCHEMA = schema(doc_id=LONG, reached=LONG, partners=LONG)
ROOTS_SCHEMA = schema(node=LONG, root=LONG)


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityParams = SimilarityParams(),
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id``, ``n_links`` and ``n_rows``.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text shorter than the shingle width has one shingle;
    a null or blank text has none and matches nothing. The similarity threshold is inclusive.
    ``component_id`` is the minimum id in the connected component, and ``n_links`` counts directly linked documents.
    Disabling ``count_links`` omits that column and is much faster on large near-duplicate clusters.

    Ids must be integers, and rows with a null id are dropped. The ``n_rows`` rows sharing an id are treated as one
    document; if their texts differ, one is chosen deterministically. No other column is read or returned.
    Shingles are compared by 58-bit hashes.
    """
    texts = docs.select(
        quoted_col(id_column).cast("bigint").alias("doc_id"),
        quoted_col(text_column).alias("text"),
    )
    texts = texts.where(F.isnotnull("doc_id"))
    sketches = materialize(_build_sketches(texts, similarity))
    non_empty = sketches.where("n_shingles > 0")
    distinct_sets = materialize(
        non_empty.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )

    def find_links(members: DataFrame) -> DataFrame:
        members = members.join(
            non_empty.select("doc_id", "n_shingles", "signature"), "doc_id"
        )
        candidates = materialize(
            _apply_per_tile(
                members, partial(tiles.screen_tile, similarity), members.schema
            )
        )
        candidate_sets = candidates.join(
            distinct_sets.drop("fingerprint"), "doc_id"
        ).join(_build_shingle_sets(texts, candidates, similarity), "doc_id")
        return materialize(
            _apply_per_tile(
                candidate_sets,
                partial(tiles.verify_tile, similarity, count_links),
                NEIGHBOURS_SCHEMA,
            )
        )

    duplicate_ids = broadcast_if_small(
        non_empty.select("doc_id").join(distinct_sets, "doc_id", "left_anti")
    )
    postings = materialize(
        _build_shared_postings(
            non_empty.join(duplicate_ids, "doc_id", "left_anti"), similarity
        )
    )
    # Materialize so that downstream joins reshuffle and Spark can split partitions skewed by a hot token.
    token_counts = materialize(postings.groupBy("token").count().where("count > 1"))
    hot_tokens = token_counts.where(F.col("count") > BLOCK_SETS)
    if count_links or hot_tokens.isEmpty():
        known_roots = create_local_df(docs.sparkSession, [], ROOTS_SCHEMA)
    else:
        known_roots = connected_components(
            find_links(_build_hot_token_tiles(postings, hot_tokens)),
            "doc_id",
            "reached",
        )
    edges = find_links(_assign_tiles(postings, token_counts, known_roots, similarity))
    edges = edges.unionByName(
        known_roots.toDF("doc_id", "reached"), allowMissingColumns=True
    )

    roots = connected_components(edges, "doc_id", "reached").withColumnRenamed(
        "node", "doc_id"
    )
    set_components = (
        distinct_sets.join(roots, "doc_id", "left")
        .join(
            edges.groupBy("doc_id").agg(F.sum("partners").alias("partners")),
            "doc_id",
            "left",
        )
        .selectExpr(
            "fingerprint",
            "coalesce(root, doc_id) AS root",
            "coalesce(partners, 0) + copies - 1 AS links",
        )
    )
    joined = sketches.join(set_components, "fingerprint", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "coalesce(links, 0) AS n_links",
        "n_rows",
    )
    return joined if count_links else joined.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityParams = SimilarityParams(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row with the minimum id per ``jaccard_join`` component. All rows with a null id are kept."""
    components = jaccard_join(
        docs, similarity, id_column, text_column, count_links=False
    )
    duplicates = materialize(components.where("doc_id <> component_id OR n_rows > 1"))

    def join_on_id(selected: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(selected.select("doc_id")).alias("chosen")
        return docs.alias("docs").join(
            ids, quoted_col("docs", id_column) == F.col("chosen.doc_id"), how
        )

    unique_docs = join_on_id(duplicates, "left_anti")
    repeated_roots = duplicates.where("doc_id = component_id")
    return (
        unique_docs
        if repeated_roots.isEmpty()
        else unique_docs.union(
            join_on_id(repeated_roots, "left_semi").dropDuplicates([id_column])
        )
    )


def _find_common_shingles(texts: DataFrame, width: int) -> pa.Table:
    """Return up to ``MAX_COMMON_SHINGLES`` of the most frequent shingles with their log-scaled counts."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch[0], 4 * MEGABYTE):
                yield tiles.count_repeated_shingles(batch[0][rows], width)

    partial_counts = texts.select(
        sanitize_text(F.col("text")).alias("text")
    ).mapInArrow(count_shingles, "shingle long, holders long")
    level = F.least(
        F.floor(F.log2(F.sum("holders"))), F.lit(2 ** (63 - tiles.HASH_BITS) - 1)
    )
    levels = materialize(partial_counts.groupBy("shingle").agg(level.alias("level")))
    level_counts = dict(sorted(levels.groupBy("level").count().collect(), reverse=True))
    top_levels = [
        level
        for level, total in zip(level_counts, accumulate(level_counts.values()))
        if total <= MAX_COMMON_SHINGLES
    ]
    return levels.where(F.col("level").isin(top_levels)).toArrow()


def _build_sketches(texts: DataFrame, similarity: SimilarityParams) -> DataFrame:
    shingles, levels = (
        column.to_numpy()
        for column in _find_common_shingles(texts, similarity.words).columns
    )
    sketch = map_texts(
        F.col("text"),
        lambda: partial(
            tiles.sketch, similarity, tiles.RarestFirstOrder(shingles, levels)
        ),
        SKETCH_SCHEMA,
    )
    return (
        texts.select("doc_id", sketch.alias("sketch"))
        .groupBy("doc_id")
        .agg(F.max("sketch").alias("sketch"), F.count("*").alias("n_rows"))
        .select("doc_id", "n_rows", "sketch.*")
    )


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("doc_id").distinct()),
        "doc_id",
        "left_semi",
    )
    shingle_sets = with_fields(
        candidate_texts,
        map_texts(
            F.col("text"),
            lambda: partial(tiles.whole_sets, similarity),
            SHINGLE_SET_SCHEMA,
        ),
    )
    return shingle_sets.groupBy("doc_id").agg(
        F.max_by("shingles", "fingerprint").alias("shingles")
    )


def _build_shared_postings(
    sketches: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Return postings for the tokens that may occur in more than one prefix.

    ``reach`` is the size of the largest set the document can match if this is their first shared token.
    """
    postings = sketches.select(
        "doc_id", "n_shingles", F.posexplode("prefix").alias("place", "token")
    )
    is_common = F.col("token") >= 1 << tiles.HASH_BITS
    # Assume common tokens are shared, to avoid shuffling all of a token's postings to one task.
    doc_count = F.count("*").over(
        Window.partitionBy("token", F.when(is_common, F.col("doc_id")))
    )
    reach_expr = f"(n_shingles - place) * {100 + similarity.percent} DIV {similarity.percent} - n_shingles AS reach"
    shared_postings = postings.withColumn("shared", is_common | (doc_count > 1)).where(
        "shared"
    )
    return shared_postings.selectExpr("doc_id", "n_shingles", "token", reach_expr)


def _assign_random_blocks(sets: DataFrame) -> DataFrame:
    """Hash each (``doc_id``, ``n_shingles``, ``pile``) row to a ``block``, using as few per ``pile`` as needed."""
    # Materialize both sides so that the join reshuffles them and Spark can split skewed partitions.
    sets = materialize(sets)
    blocks_needed = F.greatest(
        F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES
    )
    block_counts = materialize(
        sets.groupBy("pile").agg(F.ceil(blocks_needed).alias("blocks"))
    )
    block = F.xxhash64("pile", F.pmod(F.xxhash64("pile", "doc_id"), "blocks"))
    return (
        sets.join(block_counts, "pile")
        .withColumn("block", block)
        .drop("pile", "blocks", "n_shingles")
    )


def _build_hot_token_tiles(postings: DataFrame, hot_tokens: DataFrame) -> DataFrame:
    """Assign each set containing ``hot_tokens`` to a single-block tile for each of its most frequent hot tokens."""
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("count"), "token")
    )
    top_postings = (
        postings.join(broadcast_if_small(hot_tokens), "token")
        .withColumn("place", rank)
        .where(f"place <= {HOT_TOKEN_BLOCKS}")
    )
    assignments = _assign_random_blocks(
        top_postings.selectExpr("doc_id", "n_shingles", "token AS pile")
    )
    return assignments.withColumns(dict.fromkeys(TILE_KEYS, F.col("block")))


def _find_largest_components(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """For each token in a linked set, return the root of the component with the most postings as ``largest``."""
    component_counts = postings.join(roots, "doc_id").groupBy("token", "root").count()
    return component_counts.groupBy("token").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )


def _flag_largest_component_members(
    postings: DataFrame, largest_components: DataFrame
) -> DataFrame:
    """Add an ``inside`` flag marking rows whose ``root`` is that of their token's largest component.

    The flag is null for tokens that occur in no linked set. Flagged rows with the same token are already connected.
    """
    in_largest = F.when(
        F.isnotnull("largest"), F.col("root").eqNullSafe(F.col("largest"))
    )
    return (
        postings.join(largest_components, "token", "left")
        .withColumn("inside", in_largest)
        .drop("largest")
    )


def _select_anchor_tokens(postings: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Select each set's most frequent shared ``token``, if any. Near-duplicates tend to get the same one."""
    anchor = F.max(F.struct("count", "token"))["token"]
    return (
        postings.join(token_counts, "token")
        .groupBy("doc_id", "n_shingles")
        .agg(anchor.alias("token"))
    )


def _assign_blocks(anchors: DataFrame, similarity: SimilarityParams) -> DataFrame:
    """Return each set's ``root`` and ``block``, blocking on anchor token, size band and the ``inside`` flag."""
    size_band = F.floor(F.log("n_shingles") / math.log(101 / similarity.percent))
    return _assign_random_blocks(
        anchors.select(
            "doc_id",
            "n_shingles",
            "root",
            F.xxhash64("token", "inside", size_band).alias("pile"),
        )
    )


def _assign_tiles(
    postings: DataFrame,
    token_counts: DataFrame,
    known_roots: DataFrame,
    similarity: SimilarityParams,
) -> DataFrame:
    """Pair each set with every block, including its own, where a set of compatible size shares one of its tokens.

    The join key excludes pairs that are both in the token's largest component, so those pairs are never generated.
    Each set's root is looked up in ``known_roots`` once and joined to its postings along with its block.
    """
    roots = broadcast_if_small(
        known_roots.toDF("doc_id", "root").union(
            known_roots.selectExpr("root AS doc_id", "root").distinct()
        )
    )
    largest_components = broadcast_if_small(_find_largest_components(postings, roots))
    anchors = _flag_largest_component_members(
        _select_anchor_tokens(postings, token_counts).join(roots, "doc_id", "left"),
        largest_components,
    )
    postings = materialize(
        _flag_largest_component_members(
            postings.join(_assign_blocks(anchors, similarity), "doc_id"),
            largest_components,
        ).drop("root")
    )
    block_stats = postings.groupBy(
        "token", F.col("block").alias("other"), F.col("inside").alias("from_inside")
    ).agg(
        F.min("n_shingles").alias("smallest"),
        F.max("reach").alias("furthest"),
        F.count("*").alias("holders"),
    )
    block_stats = block_stats.withColumn(
        "to_inside",
        F.explode(F.expr("if(NOT from_inside, array(false, true), array(false))")),
    )
    return (
        postings.withColumn("to_inside", F.expr("inside IS TRUE"))
        .join(block_stats, ["token", "to_inside"])
        .where("smallest <= reach AND n_shingles <= furthest")
        .where("other <> block OR holders > 1 OR from_inside <> inside")
        .selectExpr(
            "doc_id",
            "block",
            "least(block, other) AS low_block",
            "greatest(block, other) AS high_block",
        )
        .distinct()
    )


def _apply_per_tile(
    members: DataFrame,
    kernel: Callable[[Sequence[tiles.Member], bool], Sequence[Mapping]],
    output_schema: StructType,
) -> DataFrame:
    """Apply ``kernel`` to each tile's members and return the output rows. A tile spans at most two blocks."""
    arrow_schema = to_arrow_schema(output_schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                {**tile, **row}
                for tile, tile_members in zip(
                    batch.select(TILE_KEYS).to_pylist(), batch["members"]
                )
                for row in kernel(
                    tile_members.as_py(), tile["low_block"] == tile["high_block"]
                )
            )
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    tile_members = F.collect_list(F.struct(*members.drop(*TILE_KEYS).columns)).alias(
        "members"
    )
    return (
        members.groupBy(*TILE_KEYS)
        .agg(tile_members)
        .where(F.size("members") > 1)
        .mapInArrow(apply_kernel, output_schema)
    )
