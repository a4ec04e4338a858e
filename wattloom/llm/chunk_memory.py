"""A cache of per-word tokenizer output with vectorized batch lookups."""

from collections.abc import Callable

import numpy as np

from wattloom.llm.batches import expand_ranges, lengths_to_offsets
from wattloom.llm.word_hashes import hash_ranges

# With these limits, a full cache uses about 130 MB.
_SLOT_BITS = 22
_MAX_VALUES = 1 << 24


class ChunkCache:
    """Cache the output of ``encode`` for byte strings, keyed by a 64-bit hash of each string.

    ``encode`` returns a flat array of values for all input strings, and each string's offset into that array.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self._compute = encode
        self._forget()

    def __call__(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the values and offsets for the given ranges of ``data``, encoding only cache misses."""
        if self._used > _MAX_VALUES:
            self._forget()
        hashes = hash_ranges(data, starts, ends).view(np.int64)
        slots = hashes & ((1 << _SLOT_BITS) - 1)
        spans = self._spans.take(slots, axis=0)
        misses = np.flatnonzero(self._names[slots] != hashes)
        _, first_idx, inverse_idx = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_idx, buf = misses[first_idx], data.tobytes()
        new_spans = self._learn(
            [
                buf[start:end]
                for start, end in zip(starts[new_idx].tolist(), ends[new_idx].tolist())
            ]
        )
        spans[misses] = new_spans[inverse_idx]
        insert_slots, insert_idx = np.unique(slots[new_idx], return_index=True)
        self._names[insert_slots], self._spans[insert_slots] = (
            hashes[new_idx[insert_idx]],
            new_spans[insert_idx],
        )
        return self._values[expand_ranges(*spans.T)], lengths_to_offsets(spans[:, 1])

    def _learn(self, chunks: list[bytes]) -> np.ndarray:
        """Encode the chunks, append their values to the buffer, and return each chunk's offset and length."""
        values, offsets = self._compute(chunks)
        base_offset, self._used = self._used, self._used + len(values)
        if self._used > len(self._values):
            self._values = np.resize(self._values, self._used)
        self._values[base_offset : self._used] = values
        return np.column_stack([base_offset + offsets[:-1], np.diff(offsets)])

    def _forget(self) -> None:
        self._names, self._spans = np.zeros(1 << _SLOT_BITS, np.int64), np.zeros(
            (1 << _SLOT_BITS, 2), np.int32
        )
        self._values, self._used = np.empty(_MAX_VALUES, "<u4"), 0
