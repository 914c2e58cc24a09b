"""Text quality signals: counts of words, symbols, duplicate lines and repeated n-grams."""

from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keepwell.llm.arrays import flatten_bytes, row_sums
from keepwell.llm.batches import map_texts, quoted_col, with_fields
from keepwell.llm.words import (
    GOLDEN,
    WordSpans,
    between,
    hash_spans,
    hash_windows,
    is_whitespace,
    is_continuation,
    split_words,
)
from keepwell.schemas import LONG, schema

# Characters typical of markup, tables and spam.
SYMBOLS = b"#*$%&|<>"
WINDOW = 5

_BYTES = np.arange(256, dtype=np.uint8)
# Mask of the byte values counted by each character-level signal.
COUNTED_BYTES = {
    "word_chars": ~is_whitespace(_BYTES) & ~is_continuation(_BYTES),
    "n_symbols": np.isin(_BYTES, list(SYMBOLS)),
    "n_capitals": between(_BYTES, "A", "Z"),
    "n_digits": between(_BYTES, "0", "9"),
    "n_punctuation": np.isin(_BYTES, list(punctuation.encode())),
}
SIGNALS_SCHEMA = schema(
    **dict.fromkeys(
        ["n_words", *COUNTED_BYTES, "n_lines", "n_dup_lines", "n_repeat_words"], LONG
    )
)


def with_quality_signals(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the ``SIGNALS_SCHEMA`` columns, which are all 0 for null or blank text. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words; the capital, digit and punctuation counts are ASCII-only.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by 5-grams that occur more than once, including the first occurrence.
    """
    return with_fields(
        docs, map_texts(quoted_col(text_column), lambda: measure, SIGNALS_SCHEMA)
    )


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``SIGNALS_SCHEMA`` fields for each text."""
    data, offsets = flatten_bytes(texts)
    words = split_words(data, offsets)
    bin_indices = np.repeat(np.arange(len(texts)) * 256, np.diff(offsets)) + data
    byte_counts = np.bincount(bin_indices, minlength=len(texts) * 256).reshape(-1, 256)
    n_lines, n_distinct_lines = _count_lines(data, offsets, words)
    return {
        "n_words": np.diff(words.bounds),
        **{
            name: byte_counts[:, mask].sum(axis=1)
            for name, mask in COUNTED_BYTES.items()
        },
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeat_words(data, words),
    }


def _salt_hashes_by_row(hashes: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Salt hashes with their row index so they only match within the same text."""
    return hashes + row_ids.view(np.uint64) * GOLDEN


def _count_lines(
    data: np.ndarray, offsets: np.ndarray, words: WordSpans
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    newlines = np.flatnonzero(data == ord("\n"))
    # Each newline gets its own span, which is filtered out because it contains no words.
    boundaries = np.sort(np.concatenate([offsets, newlines, newlines + 1]))
    has_words = np.diff(words.starts.searchsorted(boundaries)) > 0
    starts = boundaries[:-1][has_words]
    ends = boundaries[1:][has_words]
    row_ids = offsets.searchsorted(starts, "right") - 1
    _, first_idx = np.unique(
        _salt_hashes_by_row(hash_spans(data, starts, ends), row_ids), return_index=True
    )
    return np.bincount(row_ids, minlength=len(offsets) - 1), np.bincount(
        row_ids[first_idx], minlength=len(offsets) - 1
    )


def _count_repeat_words(data: np.ndarray, words: WordSpans) -> np.ndarray:
    ngram_hashes, offsets = hash_windows(
        hash_spans(data, words.starts, words.ends), words.bounds, WINDOW
    )
    row_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keys = _salt_hashes_by_row(ngram_hashes, row_ids)
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_ngrams = order[np.concatenate([duplicate_idx, duplicate_idx + 1])]
    ngram_starts = repeated_ngrams + (words.bounds - offsets)[row_ids[repeated_ngrams]]
    is_repeated = np.zeros(len(words.starts), bool)
    for pos in range(WINDOW):
        is_repeated[ngram_starts + pos] = True
    return row_sums(is_repeated, words.bounds)
