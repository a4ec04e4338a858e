"""Vectorized extraction of alphabetic words and their character n-grams."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattloom.llm.batches import lengths_to_offsets
from wattloom.llm.text_chunks import to_binary_array, find_words, to_utf8_buffer
from wattloom.llm.word_hashes import hash_pairs, hash_ranges

# Sentinel order for whole-word features. Any other order is an n-gram length in characters.
WHOLE_WORD = 0

_SPACE = ord(" ")
_OTHER, _MARK, _LETTER = range(3)


def extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercased runs of letters and combining marks as UTF-8 bytes, and each run's source text index."""
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts))
    char_classes = _build_char_class_table()[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    char_classes[non_ascii] = _build_char_class_table()[code_points][
        np.cumsum(_is_utf8_start_byte(data[non_ascii])) - 1
    ]

    starts, ends, word_offsets = find_words(
        np.where(char_classes > _OTHER, data, _SPACE), offsets
    )
    words = to_binary_array(
        data[char_classes > _OTHER], lengths_to_offsets(ends - starts)
    )
    has_letter = np.maximum.reduceat(char_classes, starts) == _LETTER
    return (
        words.filter(has_letter),
        np.repeat(np.arange(len(texts)), np.diff(word_offsets))[has_letter],
    )


def hash_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of the features of the given order, and each feature's source word index.

    For n-grams of two or more characters, words are padded with a space on each side to mark their boundaries.
    """
    if order > 1:
        space = pa.scalar(b" ", words.type)
        separator = pa.scalar(b"", words.type)
        words = pc.binary_join_element_wise(space, words, space, separator)
    data, offsets = to_utf8_buffer(words)
    if order == WHOLE_WORD:
        starts = offsets[:-1]
        ends = offsets[1:]
        word_ids = np.arange(len(words))
    else:
        char_offsets = np.append(np.flatnonzero(_is_utf8_start_byte(data)), len(data))
        starts = char_offsets[:-order]
        ends = char_offsets[order:]
        word_ids = np.repeat(np.arange(len(words)), np.diff(offsets))[starts]
        within_word = ends <= offsets[word_ids + 1]
        starts = starts[within_word]
        ends = ends[within_word]
        word_ids = word_ids[within_word]
    return (
        hash_pairs(hash_ranges(data, starts, ends), np.uint64(order)).view(np.int64),
        word_ids,
    )


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


@cache
def _build_char_class_table() -> np.ndarray:
    class_by_category = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(
        (class_by_category.get(category[0], _OTHER) for category in categories),
        np.uint8,
    )
