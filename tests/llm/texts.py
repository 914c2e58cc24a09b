"""Sample texts for the corpus operator tests. All are synthetic, including the corrupted ones."""

import random
from collections.abc import Sequence

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

SYLLABLES = {
    "north": "th er in an st ing ed wh ly ble".split(),
    "south": "ción ñ os ue ado ll rr í que ez".split(),
    "east": "sch ung ö keit pf ü ver ß ein tz".split(),
}


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Twice the same.",
    "Twice the same.",
    "it's   2024,\n\nand  ΟΔΟΣ İ é ﬁ \U0001f600 漢字\x00\x1c  end \n",
    "a <|endoftext|>\n\n<|endoftext|>b<|startoftext|> <|ENDOFTEXT|>",
    "a" * 40_001,
    generate_text(0, 30_000),
]

# Combinations of these fragments cover the word boundary cases in tokenization.
FRAGMENTS = [
    *" \n\t\r.,!?'<|1aAsß",
    "  ",
    "the",
    "ing",
    "'ll",
    "é",
    "é",
    "̸",
    " ",
    "　",
    "\x85",
]
FRAGMENTS += [
    "Σ",
    "İ",
    "漢",
    "\U0001f600",
    "\x1c",
    "▁",
    "<|endoftext|>",
    "<|startoftext|>",
]
edge_case_text_lists = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
    min_size=1,
)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    conflicting_columns: Sequence[str] = (),
) -> DataFrame:
    """Build a documents DataFrame with zero-based IDs, adding ``conflicting_columns`` as constant strings."""
    return make_df(spark, "doc_id long, text string", enumerate(texts)).select(
        "*", *(F.lit("theirs").alias(name) for name in conflicting_columns)
    )


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return (
        df.select("doc_id", F.col(name).alias("value"))
        .toArrow()
        .sort_by("doc_id")["value"]
        .to_pylist()
    )
