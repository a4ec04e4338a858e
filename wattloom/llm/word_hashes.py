"""64-bit content hashes of words and word sequences, deterministic across executors."""

import numpy as np
import pyarrow as pa
import xxhash

from wattloom.llm.text_chunks import find_words, to_utf8_buffer

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the word hashes of all texts, and each text's offset into it."""
    data, offsets = to_utf8_buffer(texts)
    starts, ends, word_offsets = find_words(data, offsets)
    return hash_ranges(data, starts, ends), word_offsets


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range, vectorized over 8-byte blocks. Ranges longer than 32 bytes are hashed individually."""
    blocks = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    lengths = ends - starts
    hashes = hash_pairs(
        lengths.astype(np.uint64),
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in (8, 16, 24):
        remaining = lengths[pending] - offset
        hashes[pending] = hash_pairs(
            hashes[pending],
            blocks[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)],
        )
        pending = pending[remaining > 8]
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts[pending], ends[pending])
    ]
    return hashes


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    hashes = left * _GOLDEN + right
    hashes ^= hashes >> np.uint64(30)
    hashes *= _MIX_1
    hashes ^= hashes >> np.uint64(27)
    hashes *= _MIX_2
    hashes ^= hashes >> np.uint64(31)
    return hashes


def hash_windows(names: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` word hashes in ``names``, using prefix doubling."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        names = hash_pairs(names[:-step], names[step:])
        current_width += step
    return names
