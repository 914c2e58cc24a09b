"""Byte-pair encoding (BPE) using an inverted index of symbol pairs, and decoding.

Instead of merging word by word, each task concatenates the distinct words in its partition, one slice at a time, and
maps every mergeable pair to its positions. Active merges are then applied in ascending rank order, each to all of
its positions at once, and only the neighbours of a merge are reindexed.
"""

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from keepwell.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    to_binary_array,
    to_list_array,
)
from keepwell.llm.batches import (
    MEGABYTE,
    TextKernel,
    map_texts,
    quoted_col,
    with_fields,
)
from keepwell.llm.chunks import ChunkCache
from keepwell.llm.vocabulary import TokenizerSpec, byte_alphabet
from keepwell.schemas import INT, STRING, schema

TOKEN_IDS = "token_ids"
OUTPUT_SCHEMA = schema(
    token_ids=ArrayType(INT), packed_ids=BinaryType(), decoded=STRING
)
NO_RANK = -1
# Sentinel symbols: the word separator, and the tombstone that replaces the right symbol of a merged pair.
GAP, MERGED = -1, -2
TEXTS_PER_BATCH = 256
# The index uses tens of bytes of memory per byte of uncached words in a slice.
SLICE_BYTES = 3 * MEGABYTE // 2


def bpe_encode(
    docs: DataFrame,
    tokenizer_path: str | Path,
    outputs: Sequence[str] = (TOKEN_IDS,),
    text_column: str = "text",
) -> DataFrame:
    """Add the ids that the ``tokenizers`` library gives for a byte-level BPE file, adding no special tokens.

    ``outputs`` chooses among ``token_ids``, ``packed_ids``, which holds them as little-endian unsigned 32-bit
    integers, and ``decoded``, which is what ``bpe_decode`` would add but needs no second Python worker per task.

    A special token that is spelled out in a text becomes its id. A null or empty text has no ids. Where a pair
    overlaps itself, the leftmost merges first. Every row is encoded on its own, repeated ones too.
    """
    spec = TokenizerSpec(tokenizer_path)
    encoder = ChunkEncoder(spec, MergeTable(spec))
    decoder = Decoder(spec) if "decoded" in outputs else None

    def make_kernel() -> TextKernel:
        cache = ChunkCache(spec.cuts, encoder)

        def encode(texts: pa.Array) -> dict[str, pa.Array]:
            ids, offsets = cache(texts)
            id_lists = to_list_array(ids.view(np.int32), offsets)
            packed = to_binary_array(ids.astype("<u4", copy=False), offsets)
            return {
                TOKEN_IDS: id_lists,
                "packed_ids": packed,
                "decoded": decoder and decoder(id_lists),
            }

        return encode

    output_schema = StructType([OUTPUT_SCHEMA[name] for name in outputs])
    return with_fields(
        docs,
        map_texts(quoted_col(text_column), make_kernel, output_schema, SLICE_BYTES),
    )


def bpe_decode(
    encoded_df: DataFrame, tokenizer_path: str | Path, ids_column: str = TOKEN_IDS
) -> DataFrame:
    """Add ``decoded``: the text of the ids, special tokens included, as the ``tokenizers`` library gives it.

    With a byte-level decoder that is the original text; a file without a decoder gives its tokens joined by spaces.
    Null and unknown ids are skipped, and a null or empty list gives the empty text.
    """
    decoder = Decoder(TokenizerSpec(tokenizer_path))

    def decode(id_lists: pa.Array) -> pa.Array:
        return decoder(id_lists)

    return encoded_df.withColumn(
        "decoded",
        F.arrow_udf(decode, STRING)(quoted_col(ids_column).cast("array<int>")),
    )


class Decoder:
    """Decodes lists of token ids into text."""

    def __init__(self, spec: TokenizerSpec):
        config = json.loads(spec.source)
        if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
            raise ValueError(
                f"The decoder {config['decoder']['type']} is not supported"
            )
        char_to_byte, self.separator = (
            (byte_alphabet(), b"") if config["decoder"] else (None, b" ")
        )
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token)) if char_to_byte else token.encode()
            )
            for token, token_id in config["model"]["vocab"].items()
        } | {token_id: token.encode() for token, token_id in spec.added.items()}
        # All out-of-range ids map to the trailing null entry.
        self.spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        batch_starts = range(0, max(len(id_lists), 1), TEXTS_PER_BATCH)
        return pa.concat_arrays(
            [
                self._texts(id_lists.slice(start, TEXTS_PER_BATCH))
                for start in batch_starts
            ]
        )

    def _texts(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        tokens = self.spellings.take(
            np.minimum(
                ids.fill_null(-1).to_numpy().view(np.uint32), len(self.spellings) - 1
            )
        )
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(tokens.is_valid().to_numpy(False))[offsets],
            )
        joined = pc.binary_join(
            to_list_array(tokens, offsets), self.separator
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


class MergeTable:
    """Lookup arrays for a byte-level BPE model: merge rules, and token ids for word-internal and word-final bytes."""

    def __init__(self, spec: TokenizerSpec):
        config = json.loads(spec.source)
        model = config["model"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        is_plain_bpe = (
            model["type"] == "BPE"
            and spec.added_verbatim
            and not any(map(model.get, unsupported_options))
        )
        if not is_plain_bpe or "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
            raise ValueError(
                f"Only byte-level BPE with verbatim added tokens and without {unsupported_options} is supported"
            )
        vocab = model["vocab"]
        self.inner, self.final = np.zeros((2, 512), np.int32)
        for character in byte_alphabet():
            self.inner[ord(character)] = vocab[character]
            self.final[ord(character)] = vocab[
                character + (model["end_of_word_suffix"] or "")
            ]

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.left, self.right, self.result = np.array(rules, np.int32).reshape(-1, 3).T
        ranks = np.arange(len(rules))
        max_rank_by_token = np.full(max(vocab.values()) + 1, NO_RANK)
        np.maximum.at(max_rank_by_token, self.result, ranks)
        if (
            np.maximum(max_rank_by_token[self.left], max_rank_by_token[self.right])
            >= ranks
        ).any():
            raise ValueError(
                "Every merge must come after the merges that make its two halves"
            )
        keys = _pair_keys(self.left, self.right)
        self._keys = np.append(np.sort(keys), np.iinfo(np.int64).max)
        self._ranks = np.append(np.argsort(keys), NO_RANK).astype(np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each symbol pair, or ``NO_RANK`` if it is not mergeable."""
        keys = _pair_keys(left, right)
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], NO_RANK)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair into an int64 key, which is negative if either symbol is negative."""
    return left.astype(np.int64) << 32 | right


class PairIndex:
    """A linked list of symbols for ``GAP``-separated words, indexing the positions of every mergeable pair."""

    def __init__(self, symbols: np.ndarray, merges: MergeTable):
        self.symbols = symbols
        self.merges = merges
        positions = np.arange(len(symbols))
        self.previous = positions - 1
        self.next = positions + 1
        self.rank_at = np.full(len(symbols), NO_RANK, np.int32)
        self.positions: dict[int, list[np.ndarray]] = defaultdict(list)
        self.active: list[int] = []
        self._index(positions[:-1])

    def merge_all(self) -> np.ndarray:
        """Merge until no mergeable pairs remain and return the resulting symbols, including ``GAP`` separators."""
        while self.active:
            rank = heapq.heappop(self.active)
            candidates = np.concatenate(self.positions.pop(rank))
            # Lazy deletion: entries invalidated by another merge stay in the index until they are filtered out here.
            if len(positions := candidates[self.rank_at[candidates] == rank]):
                can_overlap = self.merges.left[rank] == self.merges.right[rank]
                self._merge(
                    self._leftmost(positions) if can_overlap else positions,
                    self.merges.result[rank],
                )
        return self.symbols[self.symbols != MERGED]

    def _index(self, places: np.ndarray) -> None:
        ranks = self.rank_at[places] = self.merges.ranks(
            self.symbols[places], self.symbols[self.next[places]]
        )
        order = ranks.argsort()[np.count_nonzero(ranks == NO_RANK) :]
        if not len(order):
            return
        places, ranks = places[order], ranks[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self.positions:
                heapq.heappush(self.active, rank)
            self.positions[rank].append(places[start:stop])

    def _leftmost(self, places: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs from left to right within each run of identical symbols."""
        places, indices = np.sort(places), np.arange(len(places))
        is_run_start = np.append(True, self.next[places[:-1]] != places[1:])
        return places[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _merge(self, places: np.ndarray, symbol: int) -> None:
        right = self.next[places]
        successors = self.next[right]
        self.symbols[places], self.symbols[right] = symbol, MERGED
        self.next[places], self.previous[successors] = successors, places
        predecessors = self.previous[places]
        # Skip left neighbours merged in this step: they still have this rank and are already in ``places``.
        predecessors = predecessors[self.rank_at[predecessors] != self.rank_at[places]]
        self.rank_at[right] = NO_RANK
        self._index(np.concatenate([predecessors, places]))


class ChunkEncoder:
    """Encodes chunks as packed token ids, splitting words with the tokenizer file's normalizer and pre-tokenizer."""

    def __init__(self, spec: TokenizerSpec, merges: MergeTable):
        # Only the normalizer and pre-tokenizer are serialized, so tasks never hold the ``tokenizers`` model.
        tokenizer = spec.load()
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        self.added = spec.added
        longest_first = sorted(spec.added, key=len, reverse=True)
        self.around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        self.merges = merges

    def __call__(self, chunks: Sequence[str]) -> Iterator[bytes]:
        normalize = str if self.normalizer is None else self.normalizer.normalize_str
        words, word_offsets, added_ids = [], [0], {}
        for chunk in chunks:
            for part in self.around_added(chunk):
                if part in self.added:
                    added_ids[len(words)] = self.added[part]
                    words.append("?")
                else:
                    words += [
                        word
                        for word, _ in self.splitter.pre_tokenize_str(normalize(part))
                    ]
            word_offsets.append(len(words))

        code_points = np.frombuffer(
            " ".join(["", *words, ""]).encode("utf-16-le"), "<u2"
        )
        gap_positions = np.flatnonzero(code_points == ord(" "))
        symbols = self.merges.inner[code_points]
        symbols[gap_positions[1:] - 1] = self.merges.final[
            code_points[gap_positions[1:] - 1]
        ]
        symbols[gap_positions] = GAP
        symbols[gap_positions[list(added_ids)] + 1] = list(added_ids.values())

        merged = PairIndex(symbols, self.merges).merge_all()
        token_offsets = np.flatnonzero(merged == GAP) - np.arange(len(gap_positions))
        packed = merged[merged != GAP].tobytes()
        return (
            packed[start:stop]
            for start, stop in pairwise((4 * token_offsets[word_offsets]).tolist())
        )
