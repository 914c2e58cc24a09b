"""Corpus pipeline from raw documents to token ids: filter by language, deduplicate, decontaminate, pseudonymize, encode.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the
last preserve the input columns, regardless of their names. See each operator for how it handles nulls, duplicate
rows and empty tables.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.llm.bpe import bpe_encode
from keepwell.llm.decontamination import find_contamination
from keepwell.llm.jaccard import drop_near_duplicates
from keepwell.llm.language import identify_language, train_language_model
from keepwell.llm.pseudonyms import pseudonymize
from keepwell.llm.queries import (
    WORD_BPE,
    get_pseudonym_key,
    read_table,
    round_trip_digests,
)
from keepwell.llm.vocabulary import resolve_tokenizer_path
from keepwell.runtime import new_scratch_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are rejected by a classifier trained on the ``lang`` labels."""
    return (
        identify_language(_wrap_rows(docs), train_language_model(docs))
        .filter("NOT rejected")
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    flagged_df = find_contamination(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars`` for modified documents."""
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(F.col("n_pii") > 0, F.length("text")).otherwise(
                F.col("row.n_chars")
            ),
        )
    return (
        pseudonymize(_wrap_rows(docs), get_pseudonym_key(spark))
        .select(row.alias("row"))
        .select("row.*")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests of the ids and the decoded text."""
    encoded_df = bpe_encode(
        docs, resolve_tokenizer_path(WORD_BPE), ["token_ids", "packed_ids", "decoded"]
    )
    return encoded_df.select("doc_id", *round_trip_digests(), "token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pseudonyms", replace_personal_data),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, checkpointing each result as Parquet under ``output``.

    ``output`` must be a new path. It defaults to a scratch directory under the session's shared directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    output = output or new_scratch_dir(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all input columns in a ``row`` struct so that operators cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))
