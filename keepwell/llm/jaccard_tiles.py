"""Executor-side kernels for the Jaccard join: shingle sets, bitmap signatures and matching within a tile."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa

from keepwell.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    row_sums,
    to_binary_array,
    to_list_array,
)
from keepwell.llm.words import (
    GOLDEN,
    between,
    hash_spans,
    hash_windows,
    mix64,
    split_words,
)

# Width of a shingle hash. In a prefix token, the higher bits encode the shingle's frequency level.
HASH_BITS = 58
# Minimum number of signature bits per shingle.
SIGNATURE_DENSITY = 2
# A shingle is reported only if it occurs in at least this many texts of a slice.
MIN_SHINGLE_FREQUENCY = 3

# A document in a tile: doc_id, n_shingles, block and signature, plus copies and shingles for exact verification.
Member = Mapping[str, Any]


@dataclass(frozen=True)
class SimilarityParams:
    """Two texts are linked when their ``words``-word shingle sets have a Jaccard similarity of at least ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "words must be at least 1, and percent must lie in (0, 100]"
            )

    def links(self, overlap: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        """Return whether each overlap meets the similarity threshold."""
        return 100 * overlap >= self.percent * (summed_sizes - overlap)

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return each set's prefix length: one more than the number of its shingles a matching set may lack."""
        return np.minimum(sizes * (100 - self.percent) // 100 + 1, sizes)


class RarestFirstOrder:
    """A global ordering of shingles by frequency, then hash. The choice of ordering does not affect the results."""

    def __init__(self, common_shingles: np.ndarray, levels: np.ndarray):
        self.levels = np.zeros(16 << len(levels).bit_length(), np.uint8)
        np.maximum.at(
            self.levels,
            common_shingles & (len(self.levels) - 1),
            levels.astype(np.uint8),
        )

    def tokens(self, shingles: np.ndarray) -> np.ndarray:
        """Encode shingles as integer sort keys for this ordering."""
        return (
            shingles
            | self.levels[shingles & (len(self.levels) - 1)].astype(np.int64)
            << HASH_BITS
        )


def _sort_rows(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    for start, stop in pairwise(bounds.tolist()):
        values[start:stop].sort()
    return values


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, along with the row offsets."""
    data, bounds = flatten_bytes(texts)
    data = data | between(data, "A", "Z").view(np.uint8) << 5
    words = split_words(data, bounds)
    window_hashes, bounds = hash_windows(
        hash_spans(data, words.starts, words.ends), words.bounds, width
    )
    shingles = _sort_rows((window_hashes >> (64 - HASH_BITS)).view(np.int64), bounds)
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[bounds] = True
    return shingles[is_first[:-1]], lengths_to_offsets(row_sums(is_first[:-1], bounds))


def count_repeated_shingles(texts: pa.Array, width: int) -> pa.RecordBatch:
    """Return the shingles found in at least ``MIN_SHINGLE_FREQUENCY`` texts, with their document frequencies."""
    shingles, doc_counts = np.unique(
        compute_shingle_sets(texts, width)[0], return_counts=True
    )
    return pa.record_batch({"shingle": shingles, "holders": doc_counts}).filter(
        doc_counts >= MIN_SHINGLE_FREQUENCY
    )


def _compute_fingerprints(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Compute a 128-bit fingerprint for each set. Equal sets have equal fingerprints."""
    halves = [
        row_sums(mix64(shingles.view(np.uint64) + salt), bounds, np.uint64)
        for salt in (GOLDEN, ~GOLDEN)
    ]
    return to_binary_array(np.column_stack(halves).ravel(), 2 * np.arange(len(bounds)))


def _compute_signatures(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a bitmap of power-of-two width per set. Each shingle sets the bit indexed by the low bits of its hash."""
    sizes = np.diff(bounds)
    widths = 1 << np.ceil(np.log2(np.maximum(SIGNATURE_DENSITY * sizes, 64))).astype(
        np.int64
    )
    starts = lengths_to_offsets(widths)
    bits = np.zeros(starts[-1], bool)
    bits[np.repeat(starts[:-1], sizes) + (shingles & np.repeat(widths - 1, sizes))] = (
        True
    )
    return to_binary_array(np.packbits(bits), starts // 8)


def sketch(
    similarity: SimilarityParams, order: RarestFirstOrder, texts: pa.Array
) -> dict[str, Any]:
    """Summarize each text for candidate filtering: set size, fingerprint, signature and prefix of rarest shingles."""
    shingles, bounds = compute_shingle_sets(texts, similarity.words)
    lengths = similarity.prefix_lengths(np.diff(bounds))
    prefixes = _sort_rows(order.tokens(shingles), bounds)[
        concat_ranges(bounds[:-1], lengths)
    ]
    return {
        "fingerprint": _compute_fingerprints(shingles, bounds),
        "n_shingles": np.diff(bounds),
        "signature": _compute_signatures(shingles, bounds),
        "prefix": to_list_array(prefixes, lengths_to_offsets(lengths)),
    }


def whole_sets(similarity: SimilarityParams, texts: pa.Array) -> dict[str, Any]:
    """Return each text's fingerprint and full sorted shingle set."""
    shingles, bounds = compute_shingle_sets(texts, similarity.words)
    return {
        "fingerprint": _compute_fingerprints(shingles, bounds),
        "shingles": to_binary_array(shingles, bounds),
    }


def _iter_candidates(
    similarity: SimilarityParams, members: Sequence[Member], one_block: bool
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each member's index with the indices of later members that pass the bitmap filter.

    Each bit that differs between two signatures implies a shingle present in only one set (Sandes et al., 2020).
    """
    sizes, blocks = (
        np.array([member[name] for member in members])
        for name in ("n_shingles", "block")
    )
    bitmaps = [np.frombuffer(member["signature"], np.uint64) for member in members]
    width = min(map(len, bitmaps))
    folded_bitmaps = np.array(
        [np.bitwise_or.reduce(bitmap.reshape(-1, width)) for bitmap in bitmaps]
    )
    for i in range(len(members) - 1):
        candidates = i + 1 + np.flatnonzero(one_block | (blocks[i + 1 :] != blocks[i]))
        hamming_dist = np.bitwise_count(
            folded_bitmaps[candidates] ^ folded_bitmaps[i]
        ).sum(axis=1, dtype=np.int64)
        summed_sizes = sizes[candidates] + sizes[i]
        max_overlap = np.minimum(
            (summed_sizes - hamming_dist) // 2, np.minimum(sizes[candidates], sizes[i])
        )
        if len(candidates := candidates[similarity.links(max_overlap, summed_sizes)]):
            yield i, candidates


def screen_tile(
    similarity: SimilarityParams, members: Sequence[Member], one_block: bool
) -> list[Member]:
    """Return the members that still have a candidate match in the tile after bitmap filtering."""
    is_candidate = np.zeros(len(members), bool)
    for i, candidates in _iter_candidates(similarity, members, one_block):
        is_candidate[i] = is_candidate[candidates] = True
    return [members[index] for index in np.flatnonzero(is_candidate)]


def verify_tile(
    similarity: SimilarityParams,
    count_links: bool,
    members: Sequence[Member],
    one_block: bool,
) -> list[dict[str, int]]:
    """Return each linked member's match count, including duplicates, and its component's minimum id in the tile.

    If ``count_links`` is false, pairs that are already connected are skipped and therefore not counted.
    """
    ids, sizes, copies = (
        np.array([member[name] for member in members])
        for name in ("doc_id", "n_shingles", "copies")
    )
    shingle_sets = [np.frombuffer(member["shingles"], np.int64) for member in members]
    roots = ids.copy()
    link_counts = np.zeros(len(members), np.int64)
    for i, candidates in _iter_candidates(similarity, members, one_block):
        if not count_links and not len(
            candidates := candidates[roots[candidates] != roots[i]]
        ):
            continue
        candidate_shingles = np.concatenate(
            [shingle_sets[j] for j in candidates.tolist()]
        )
        is_shared = (
            shingle_sets[i].take(
                np.searchsorted(shingle_sets[i], candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        matches = candidates[
            similarity.links(
                row_sums(is_shared, lengths_to_offsets(sizes[candidates])),
                sizes[candidates] + sizes[i],
            )
        ]
        link_counts[i] += copies[matches].sum()
        link_counts[matches] += copies[i]
        if len(roots_to_merge := np.unique(roots[np.append(matches, i)])) > 1:
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    rows = zip(ids.tolist(), roots.tolist(), link_counts.tolist())
    return [
        {"doc_id": doc_id, "reached": root, "partners": count}
        for doc_id, root, count in rows
        if count
    ]
