"""Cache tokenization results so that each distinct chunk in a partition is tokenized once.

Texts are split at boundaries that no token can span, usually between words. Nearly all chunks are duplicates.
"""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keepwell.llm.arrays import flatten_bytes, to_binary_array
from keepwell.llm.batches import MEGABYTE

# Large enough to deduplicate most chunks within a single slice, while keeping memory usage low.
SLICE_BYTES = 4 * MEGABYTE


class ChunkCache:
    """Maps each text to the concatenated uint32 values of its chunks, caching the values per chunk.

    ``find_boundaries`` flags the bytes where a chunk may start, and ``compute`` returns packed values for uncached
    chunks. When the cache exceeds ``max_bytes``, it evicts its newer half, which contains the less frequent chunks.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        compute: Callable[[Sequence[str]], Iterable[bytes]],
        max_bytes: int = 40 * MEGABYTE,
    ):
        self.cuts = find_boundaries
        self.compute = compute
        self.max_bytes = max_bytes
        self.chunks = pa.array([], pa.string())
        self.numbers = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened values for all texts and their row offsets."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.append(self.cuts(data), True)
        # Never split before a text's last byte: that boundary may depend on the first byte of the next text.
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = (
            to_binary_array(data, chunk_offsets).view(pa.string()).dictionary_encode()
        )
        values, value_offsets = flatten_bytes(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return (
            values.view(np.uint32),
            value_offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4,
        )

    def _look_up(self, distinct_chunks: pa.Array) -> pa.Array:
        while (
            len(self.chunks)
            and self.chunks.nbytes + self.numbers.nbytes > self.max_bytes
        ):
            self.chunks, self.numbers = (
                column[: len(column) // 2] for column in (self.chunks, self.numbers)
            )
        # Probe the slice with the cached chunks, so the hash table is built on the slice rather than the cache.
        slice_indices = pc.index_in(self.chunks, distinct_chunks)
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[slice_indices.drop_null().to_numpy()] = np.flatnonzero(
            slice_indices.is_valid()
        )
        misses = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.chunks) + np.arange(len(misses))
        computed = pa.array(
            list(self.compute(misses.to_numpy(zero_copy_only=False).tolist())),
            pa.large_binary(),
        )
        self.chunks, self.numbers = pa.concat_arrays(
            [self.chunks, misses]
        ), pa.concat_arrays([self.numbers, computed])
        return self.numbers.take(cache_indices)
