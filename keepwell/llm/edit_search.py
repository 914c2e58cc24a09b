"""Approximate passage search: a pigeonhole filter on exact segments, then Myers' bit-parallel edit distance.

If a passage occurs with at most k edits, one of its k + 1 segments matches exactly. This also holds hierarchically
(Navarro and Baeza-Yates, 1999): one group of segments has fewer edits than segments. A group fits in a machine word,
so segment hits first pass a vectorized check against their group before being verified against the full passage.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, islice, pairwise
from typing import TypeVar

import ahocorasick
import numpy as np

from keepwell.llm.arrays import lengths_to_offsets, concat_ranges

WORD_BITS = 64
# The prefilter compares only the low bits of each character, so it allows false positives but no false negatives.
ALPHABET_SIZE = 128
HITS_PER_BATCH = 1 << 14

Bits = TypeVar("Bits", int, np.ndarray)


def _myers_step(
    match_mask: Bits, v_pos: Bits, v_neg: Bits
) -> tuple[Bits, Bits, Bits, Bits]:
    """Advance one DP column (Myers, 1999) and return the vertical and horizontal +1/-1 delta bit vectors."""
    vertical = match_mask | v_neg
    horizontal = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
    h_pos = v_neg | ~(horizontal | v_pos)
    h_neg = v_pos & horizontal
    return (
        (h_neg << 1) | ~(vertical | (h_pos << 1)),
        (h_pos << 1) & vertical,
        h_pos,
        h_neg,
    )


def substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum Levenshtein distance between ``passage`` and any substring of ``text``."""
    if passage in text:
        return 0
    match_masks = defaultdict(int)
    for position, character in enumerate(passage):
        match_masks[character] |= 1 << position
    high_bit = len(passage) - 1
    full_mask = (1 << len(passage)) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(passage)
    min_distance = len(passage)
    for character in text:
        v_pos, v_neg, h_pos, h_neg = _myers_step(
            match_masks[character], v_pos & full_mask, v_neg & full_mask
        )
        distance += (h_pos >> high_bit & 1) - (h_neg >> high_bit & 1)
        min_distance = min(min_distance, distance)
    return min_distance


class PassageIndex:
    """Search index over non-empty passages. Each passage's edit budget must be less than its length."""

    def __init__(self, passages: Sequence[str], budgets: Sequence[int]):
        self.passages = passages
        self.budgets = budgets
        postings, groups = defaultdict(list), []
        for passage_id, (passage, budget) in enumerate(zip(passages, budgets)):
            segments = list(
                pairwise(len(passage) * i // (budget + 1) for i in range(budget + 2))
            )
            segments_per_group = max(
                1, WORD_BITS // math.ceil(len(passage) / len(segments))
            )
            passage_postings = defaultdict(list)
            for group in np.array_split(
                segments, math.ceil(len(segments) / segments_per_group)
            ):
                group_start = group[0, 0]
                group_stop = group[-1, 1]
                for start, stop in group.tolist():
                    passage_postings[passage[start:stop]].append((len(groups), stop))
                groups.append(
                    (
                        passage_id,
                        group_start,
                        min(group_stop - group_start, WORD_BITS),
                        len(group) - 1,
                    )
                )
            for segment, entries in passage_postings.items():
                # The search windows for a segment's first and last occurrence cover all occurrences in between.
                postings[segment] += (
                    entries
                    if len(entries) <= 2
                    else [(len(groups), entries[i][1]) for i in (0, -1)]
                )
            # Sentinel group for those repeated segments: one character with one edit always passes the prefilter.
            groups.append((passage_id, 0, 1, 1))

        self.matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for segment_id, segment in enumerate(postings):
            self.matcher.add_word(segment, segment_id)
        self.matcher.make_automaton()
        self.use_counts = np.array([len(entries) for entries in postings.values()])
        self.first_uses = lengths_to_offsets(self.use_counts)
        self.use_groups, self.use_ends = np.array(
            list(chain.from_iterable(postings.values()))
        ).T
        self.owners, self.offsets, self.lengths, self.slack = np.array(groups).T
        group_text = "".join(
            passages[passage_id][offset : offset + length]
            for passage_id, offset, length, _ in groups
        )
        mask_indices = np.repeat(
            np.arange(len(groups)) * ALPHABET_SIZE, self.lengths
        ) + _to_symbols(group_text)
        self.places = np.zeros(len(groups) * ALPHABET_SIZE, np.uint64)
        np.bitwise_or.at(
            self.places,
            mask_indices,
            1
            << concat_ranges(np.zeros_like(self.lengths), self.lengths).view(np.uint64),
        )

    def search(self, text: str, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield ``(row, passage_id, min_distance)`` for each passage found in a row of ``text`` within budget."""
        candidates = defaultdict(set)
        symbols = _to_symbols(text)
        hits = self.matcher.iter(text)
        while len(
            batch := np.fromiter(
                chain.from_iterable(islice(hits, HITS_PER_BATCH)), np.int64
            )
        ):
            counts = self.use_counts[batch[1::2]]
            posting_ids = concat_ranges(self.first_uses[batch[1::2]], counts)
            hit_ends = np.repeat(batch[::2], counts)
            groups, origins = (
                self.use_groups[posting_ids],
                hit_ends + 1 - self.use_ends[posting_ids],
            )
            passed = self._group_is_near(symbols, groups, origins)
            rows = bounds.searchsorted(hit_ends[passed], "right") - 1
            for row, passage_id, origin in zip(
                rows.tolist(),
                self.owners[groups[passed]].tolist(),
                origins[passed].tolist(),
            ):
                candidates[row, passage_id].add(origin)

        for (row, passage_id), origins in sorted(candidates.items()):
            passage, budget = self.passages[passage_id], self.budgets[passage_id]
            intervals = _merged(
                (origin - budget, origin + len(passage) + budget)
                for origin in sorted(origins)
            )
            windows = {
                text[max(start, bounds[row]) : min(stop, bounds[row + 1])]
                for start, stop in intervals
            }
            if (
                distance := min(
                    substring_edit_distance(passage, window) for window in windows
                )
            ) <= budget:
                yield row, passage_id, distance

    def _group_is_near(
        self, symbols: np.ndarray, groups: np.ndarray, origins: np.ndarray
    ) -> np.ndarray:
        """Check whether each group matches with fewer edits than segments, given passage starts near ``origins``."""
        lengths = self.lengths[groups]
        max_edits = self.slack[groups]
        mask_offsets = groups * ALPHABET_SIZE
        starts = origins + self.offsets[groups] - max_edits
        high_bit = (lengths - 1).view(np.uint64)
        v_neg = np.zeros(len(groups), np.uint64)
        v_pos = ~v_neg
        distance = high_bit + 1
        min_distance = high_bit + 1
        for column in range((lengths + 2 * max_edits).max()):
            match_mask = self.places[
                mask_offsets + symbols.take(starts + column, mode="clip")
            ]
            v_pos, v_neg, h_pos, h_neg = _myers_step(match_mask, v_pos, v_neg)
            distance += (h_pos >> high_bit & 1) - (h_neg >> high_bit & 1)
            np.minimum(min_distance, distance, out=min_distance)
        return min_distance.view(np.int64) <= max_edits


def _to_symbols(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint8)[::4] & (ALPHABET_SIZE - 1)


def _merged(intervals: Iterator[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping intervals. The intervals must be sorted in ascending order and of equal length."""
    merged = []
    for start, stop in intervals:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = stop
        else:
            merged.append([start, stop])
    return merged
