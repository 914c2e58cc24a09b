"""Predefined queries built on the corpus operators. Each takes a SparkSession and a folder of Parquet tables."""

import logging
import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.llm.arrays import flatten_lists
from keepwell.llm.bpe import bpe_encode
from keepwell.llm.decontamination import find_contamination
from keepwell.llm.jaccard import jaccard_join
from keepwell.llm.language import identify_language, train_language_model
from keepwell.llm.pseudonyms import pseudonymize
from keepwell.llm.quality import evaluate_quality
from keepwell.llm.resharding import ShardSet, document_size, even_capacities
from keepwell.llm.token_store import write_token_store
from keepwell.llm.unigram import count_tokens
from keepwell.llm.vocabulary import resolve_tokenizer_path
from keepwell.runtime import new_scratch_dir
from keepwell.schemas import LONG, schema

log = logging.getLogger(__name__)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.keepwell.pseudonym.secret"
DEMO_KEY = "a public key, for trying things out"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key, falling back to a publicly known demo key that gives no protection."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if key is None:
        log.warning(
            "%s is not set, so anybody can reverse these pseudonyms", PSEUDONYM_KEY_CONF
        )
    return (DEMO_KEY if key is None else key).encode()


def balanced_shards(
    spark: SparkSession, folder: str, old_shards: int = 6, shards: int = 8
) -> DataFrame:
    """Rebalance the table's files from ``old_shards`` to ``shards`` even shards and return each document's location."""
    source = ShardSet.adopt(spark, f"{folder}/documents.parquet", old_shards)
    resharded = source.reshard(
        even_capacities(sum(source.sizes()), shards), new_scratch_dir(spark)
    )
    return resharded.read().select(
        "doc_id",
        document_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count, and its component and degree in the near-duplicate graph."""
    return jaccard_join(read_table(spark, folder, "documents")).drop("n_rows")


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens using a vocabulary of 32,000 scored pieces as a unigram model."""
    return count_tokens(
        read_table(spark, folder, "documents"), resolve_tokenizer_path(PIECES)
    ).select("doc_id", "n_tokens")


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudonymized text and PII spans."""
    pseudonymized = pseudonymize(
        read_table(spark, folder, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymized.select("doc_id", "text", "n_pii", "pii_spans")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from classifier training."""
    is_holdout = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", is_holdout.alias("held_out")
    )
    predictions = identify_language(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word-level BPE token count, with digests of the token ids and the decoded text."""
    docs = read_table(spark, folder, "documents")
    tokenizer_path = resolve_tokenizer_path(WORD_BPE)
    return bpe_encode(docs, tokenizer_path, ["packed_ids", "decoded"]).select(
        "doc_id", *round_trip_digests()
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write a byte-level BPE token store and read back each document's offset, token count and checksum."""
    docs = read_table(spark, folder, "documents")
    metadata = [name for name in ("lang", "source") if name in docs.columns]
    store = write_token_store(
        docs,
        new_scratch_dir(spark),
        resolve_tokenizer_path(BYTE_BPE),
        end_id=0,
        metadata=metadata,
    )
    stored_docs = store.documents().select("doc_id", "start", "n_tokens", "token_ids")
    return stored_docs.mapInArrow(
        _with_checksums, schema(stored_docs.drop("token_ids").schema, ids_crc32=LONG)
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag and list the benchmark items in each document, allowing an edit distance of up to 10% of item length."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id", "contaminated", "matches"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and filter result, calibrated to retain 95% of good texts per language."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    signals = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(docs, labels, "lang").select(
        "doc_id", *signals, "base_failed", "kept", "failed_rules"
    )


def round_trip_digests() -> list[Column]:
    """Build the ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` columns from ``packed_ids`` and ``decoded``."""
    return [
        F.expr("octet_length(packed_ids) DIV 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``token_ids`` with the CRC-32 of the ids encoded as little-endian unsigned 32-bit integers.

    This is not a UDF because Spark would buffer every input row, including its ids, until the UDF returned its checksum.
    """
    for batch in batches:
        values, offsets = flatten_lists(batch["token_ids"])
        ids = values.to_numpy().astype("<i4", copy=False)
        checksums = [
            zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets.tolist())
        ]
        yield batch.drop_columns("token_ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
