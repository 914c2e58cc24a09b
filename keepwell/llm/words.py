"""Word splitting, n-gram hashing and Unicode normalization for batches of texts, using NumPy arrays."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from keepwell.llm.arrays import lengths_to_offsets, concat_ranges, row_sums

SPACE = ord(" ")
# The odd multipliers of the SplitMix64 generator.
GOLDEN, FIRST_MIX, SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class WordSpans(NamedTuple):
    """Start and end byte offsets of words. ``bounds`` holds each text's offsets into those arrays."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of bytes in the ASCII range ``first`` to ``last``, inclusive."""
    return (data >= ord(first)) & (data <= ord(last))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes."""
    return (data == SPACE) | between(data, "\t", "\r")


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def split_words(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Split each text on ASCII whitespace and return the word spans."""
    in_word = ~is_whitespace(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    return WordSpans(
        starts,
        np.flatnonzero(in_word & is_boundary[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * FIRST_MIX
    values = (values ^ (values >> 27)) * SECOND_MIX
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    block_counts = (ends - starts + 7) >> 3
    block_offsets = concat_ranges(np.zeros_like(starts), block_counts) << 3
    remaining = (np.repeat(ends - starts, block_counts) - block_offsets).view(np.uint64)
    blocks = uint64_view[np.repeat(starts, block_counts) + block_offsets] << (
        (8 - np.minimum(remaining, 8)) << 3
    )
    return row_sums(
        mix64(mix64(blocks) + remaining * GOLDEN),
        lengths_to_offsets(block_counts),
        np.uint64,
    )


def hash_windows(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of all ``width``-word windows, with per-text offsets. Shorter non-empty texts form one window."""
    word_counts = np.diff(offsets)
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for i in range(width):
        rolling_hashes = rolling_hashes * GOLDEN + padded[i : i + len(rolling_hashes)]
    window_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return mix64(
        rolling_hashes[concat_ranges(starts[:-1], window_counts)]
    ), lengths_to_offsets(window_counts)


def normalize_texts(texts: pa.Array, categories: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of NFKC-normalized, case-folded texts, padded with a space at each end.

    Only characters in the major Unicode ``categories`` (e.g. ``L`` for letters) are kept. Other runs become one space.
    """
    padded = [
        f" {unicodedata.normalize('NFKC', text).casefold()} "
        for text in texts.to_pylist()
    ]
    offsets = lengths_to_offsets(np.fromiter(map(len, padded), np.int64))
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(np.intp)
    counts = np.bincount(codes)
    allowed = [
        code
        for code in np.flatnonzero(counts).tolist()
        if unicodedata.category(chr(code))[0] in categories
    ]
    translation_table = np.full(len(counts), SPACE, "<u4")
    translation_table[allowed] = allowed
    codes = translation_table[codes]
    keep_mask = codes != SPACE
    keep_mask[1:] |= codes[:-1] != SPACE
    keep_mask[offsets[:-1]] = True
    return codes[keep_mask], lengths_to_offsets(row_sums(keep_mask, offsets))
