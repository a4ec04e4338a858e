"""Enumerate phrases (word n-grams) as 64-bit hashes, along with the scan at which counting starts for each."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattloom.llm.text_chunks import to_binary_array, find_words, to_utf8_buffer
from wattloom.llm.word_hashes import hash_pairs, hash_ranges

# Sentinel for a scan that has not happened yet.
NEVER = 255

# Delimiters that split a text into segments. Phrases never span a delimiter.
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_BREAK = ord("\n")
_NORMALISED = bytes(
    _BREAK if byte in _BREAKS else byte for byte in bytes(range(256)).lower()
)


class PhraseOccurrences(NamedTuple):
    """Occurrences of phrases that are ``size`` words long.

    ``places`` holds the index of each phrase's first word and ``names`` its hash. ``started`` is the scan at
    which counting began, and ``reached`` is the scan after which the phrase was known to be frequent.
    """

    size: int
    places: np.ndarray
    names: np.ndarray
    started: np.ndarray
    reached: np.ndarray


class PhraseIndex:
    """Index of phrases whose counting has started, over rows of ``lang``, ``text`` and ``seed`` (the language hash).

    ``frequent_since`` maps the low bits of a phrase hash to the scan after which it was known to be frequent.
    """

    def __init__(
        self, texts: pa.RecordBatch, frequent_since: np.ndarray, max_words: int
    ):
        raw, offsets = to_utf8_buffer(texts["text"])
        self._data = np.frombuffer(raw.tobytes().translate(_NORMALISED), np.uint8)
        self._starts, self._ends, first_words = find_words(self._data, offsets)
        self._rows = np.repeat(np.arange(len(texts)), np.diff(first_words))
        self._opens_piece = np.zeros(len(self._starts) + 1, bool)
        self._opens_piece[first_words] = True
        self._opens_piece[
            np.searchsorted(self._starts, np.flatnonzero(self._data == _BREAK))
        ] = True
        self._texts = texts
        self._reached = frequent_since
        self._max_words = max_words

    def __iter__(self) -> Iterator[PhraseOccurrences]:
        """Yield occurrences in order of increasing phrase length.

        Counting starts immediately for the empty phrase and single words. A longer phrase is counted once
        its prefix and suffix, each one word shorter, are both known to be frequent.
        """
        word_hashes = hash_ranges(self._data, self._starts, self._ends)
        seeds = self._texts["seed"].to_numpy().view(np.uint64)[self._rows]
        positions = np.arange(len(word_hashes))
        start_scans = np.zeros(len(word_hashes), np.uint8)
        yield self._occurrences(0, positions, seeds, start_scans)
        occurrences = self._occurrences(
            1, positions, hash_pairs(seeds, word_hashes), start_scans
        )
        yield occurrences
        for n_words in range(2, self._max_words + 1):
            both_frequent_since = np.maximum(
                occurrences.reached[:-1], occurrences.reached[1:]
            )
            is_adjacent = (np.diff(occurrences.places) == 1) & ~self._opens_piece[
                occurrences.places[1:]
            ]
            prefix_indices = np.flatnonzero(is_adjacent & (both_frequent_since < NEVER))
            positions = occurrences.places[prefix_indices]
            phrase_hashes = hash_pairs(
                occurrences.names[prefix_indices],
                word_hashes[positions + (n_words - 1)],
            )
            occurrences = self._occurrences(
                n_words,
                positions,
                phrase_hashes,
                both_frequent_since[prefix_indices] + 1,
            )
            yield occurrences

    def spell(self, positions: np.ndarray, n_words: int) -> dict[str, pa.Array]:
        """Return ``lang`` and the ``phrase`` bytes for the ``n_words`` words starting at each word position."""
        boundaries = np.append(
            np.column_stack([self._starts, self._ends]), len(self._data)
        )
        words_and_gaps = to_binary_array(self._data, boundaries)
        words = words_and_gaps.take(
            2 * (positions[:, None] + np.arange(n_words)).ravel()
        )
        phrases = pa.LargeListArray.from_arrays(
            np.arange(len(positions) + 1) * n_words, words
        )
        return {
            "lang": self._texts["lang"].take(self._rows[positions]),
            "phrase": pc.binary_join(phrases, pa.scalar(b" ", words.type)),
        }

    def _occurrences(
        self,
        n_words: int,
        positions: np.ndarray,
        names: np.ndarray,
        start_scans: np.ndarray,
    ) -> PhraseOccurrences:
        frequent_since = self._reached.take(
            names.view(np.int64) & (len(self._reached) - 1)
        )
        return PhraseOccurrences(
            n_words,
            positions,
            names,
            start_scans,
            np.maximum(frequent_since, start_scans),
        )
