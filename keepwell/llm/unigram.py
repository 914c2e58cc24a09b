"""Count tokens for a unigram vocabulary with the Viterbi algorithm, without materializing the tokens."""

import heapq
import math
from array import array
from collections.abc import Iterator, Mapping, Sequence
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from keepwell.llm.arrays import row_sums
from keepwell.llm.batches import TextKernel, map_texts, quoted_col, with_fields
from keepwell.llm.chunks import SLICE_BYTES, ChunkCache
from keepwell.llm.words import is_continuation
from keepwell.schemas import LONG, schema

# Unigram tokenizers score an out-of-vocabulary character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0


def count_tokens(
    docs: DataFrame, model_path: str | Path, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the length of the highest-scoring segmentation under a SentencePiece model.

    The model's normalizer and byte fallback apply. Scores are treated as unigram scores regardless of model type,
    so for a BPE model this is not the length of its BPE encoding. As in the ``tokenizers`` library's Unigram model,
    scores are summed in double precision and ties are broken in favor of the longer final piece.
    Null and empty texts have 0 tokens. Each row is counted independently, including duplicates.
    """
    model = Path(model_path).read_bytes()
    counter = PieceCounter.of(SentencePieceProcessor(model_proto=model))

    def make_kernel() -> TextKernel:
        processor = SentencePieceProcessor(model_proto=model)
        cache = ChunkCache(counter.cuts, counter.count_all)
        return lambda texts: {
            "n_tokens": row_sums(
                *cache(pa.array(map(processor.normalize, texts.to_pylist())))
            )
        }

    return with_fields(
        docs,
        map_texts(
            quoted_col(text_column), make_kernel, schema(n_tokens=LONG), SLICE_BYTES
        ),
    )


class PieceCounter:
    """Count pieces in normalized text. Unknown characters count once per byte, or per run without byte fallback."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self.byte_fallback = byte_fallback
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.characters = frozenset(piece for piece in scores if len(piece) == 1)
        self.matcher = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.matcher.add_word(piece, (len(piece), score, True))
        self.matcher.make_automaton()
        self.adjacent = np.zeros(1 << 16, bool)
        # 0xFF is a safe separator because it never occurs in UTF-8.
        self.adjacent[
            _byte_pairs(np.frombuffer(b"\xff".join(map(str.encode, scores)), np.uint8))
        ] = True

    @classmethod
    def of(cls, processor: SentencePieceProcessor) -> "PieceCounter":
        """Build a counter from the pieces that can match text, excluding control, unknown, unused and byte pieces."""
        ids = list(range(len(processor)))
        type_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        is_reserved = map(any, zip(*(check(ids) for check in type_checks)))
        entries = zip(processor.id_to_piece(ids), processor.get_score(ids), is_reserved)
        return cls(
            {piece: score for piece, score, skip in entries if not skip},
            any(processor.is_byte(ids)),
        )

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: character boundaries whose adjacent byte pair occurs in no piece."""
        split_mask = np.zeros(len(data), bool)
        split_mask[1:] = ~self.adjacent[_byte_pairs(data)] & ~is_continuation(data[1:])
        if not self.byte_fallback:
            # Consecutive unknown characters form one token, so split only after a known character.
            split_mask[1:] &= np.array(
                [byte < 0x80 and chr(byte) in self.characters for byte in range(256)]
            )[data[:-1]]
        return split_mask

    def count_all(self, chunks: Sequence[str]) -> Iterator[bytes]:
        """Yield the piece count of each chunk, serialized for ``ChunkCache``."""
        return (array("I", [self.count(chunk)]).tobytes() for chunk in chunks)

    def count(self, text: str) -> int:
        """Count the pieces on the Viterbi path, tracking only the best score and piece count at each position."""
        best_scores = [0.0] + [-math.inf] * len(text)
        piece_counts = [0] * (len(text) + 1)
        unknown_ends = set()
        for last_idx, (length, score, is_known) in self._matches(text):
            end = last_idx + 1
            if (path_score := best_scores[end - length] + score) > best_scores[end]:
                best_scores[end] = path_score
                if is_known:
                    piece_counts[end] = piece_counts[end - length] + 1
                else:
                    increment = (
                        len(text[last_idx].encode())
                        if self.byte_fallback
                        else last_idx not in unknown_ends
                    )
                    piece_counts[end] = piece_counts[last_idx] + increment
                    unknown_ends.add(end)
        return piece_counts[-1]

    def _matches(self, text: str) -> Iterator[tuple[int, tuple[int, float, bool]]]:
        """Return all matches, ordered by end position and then by descending length."""
        matches = self.matcher.iter(text)
        if self.characters.issuperset(text):
            return matches
        unknown_piece = (1, self.unknown_score, False)
        unknown_matches = (
            (i, unknown_piece)
            for i, character in enumerate(text)
            if character not in self.characters
        )
        return heapq.merge(matches, unknown_matches, key=itemgetter(0))


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]
