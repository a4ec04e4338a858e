"""Utilities for packing texts into one UTF-8 buffer and splitting it into words and chunks."""

import numpy as np
import pyarrow as pa


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and each text's byte offset. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of all words, and each text's word offset."""
    in_word = ~is_space(data)
    is_inner = np.zeros(len(data) + 1, bool)
    is_inner[1:-1] = in_word[:-1] & in_word[1:]
    is_inner[offsets] = False
    starts = np.flatnonzero(in_word & ~is_inner[:-1])
    ends = np.flatnonzero(in_word & ~is_inner[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def find_chunk_boundaries(
    offsets: np.ndarray, split_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts at ``split_points`` and return the sorted chunk boundaries and each text's chunk offset."""
    is_boundary = np.zeros(offsets[-1] + 1, bool)
    is_boundary[split_points] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return boundaries, np.searchsorted(boundaries, offsets)
