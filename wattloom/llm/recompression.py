"""Recompression of word sequences (Jeż, "Recompression: a simple and powerful technique for word equations").

Each phase replaces maximal runs of one symbol, and then adjacent left-right symbol pairs, with new symbols.
A symbol is identified by a hash of its parts, and one hash bit assigns it to the left or right set. Ids and
assignments are therefore consistent across the corpus without sharing an alphabet between tasks.

Identical substrings parse identically except near their boundaries. To bound this effect, each symbol tracks
its context span, or *reach*: the words examined to create it. The same symbol is created wherever those words
occur. A symbol is *interior* to a window that contains its entire context span, so identical windows have
identical interior symbols.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from wattloom.llm.word_hashes import hash_pairs

# Each phase shortens the sequence by about a quarter, so the final symbols span about ten words.
_PHASES = 8
# Symbols this long rarely match by chance. This value and _PHASES affect only performance, not correctness.
_DISTINCTIVE_WORDS = 7
_SECTION_WORDS = 1 << 17


class _Symbols(NamedTuple):
    """Symbol hashes with their word spans and context spans, both as half-open ranges."""

    name: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    reach_begin: np.ndarray
    reach_end: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        return _Symbols(*(field[indices] for field in self))

    def widen(self, indices: np.ndarray, other: Self) -> None:
        """Extend the context spans at ``indices`` in place to cover the corresponding spans in ``other``."""
        np.minimum.at(self.reach_begin, indices, other.reach_begin)
        np.maximum.at(self.reach_end, indices, other.reach_end)


def find_top_symbols(words: np.ndarray, window: int) -> np.ndarray:
    """Return the highest-ranked interior symbol of the window starting at each word.

    Every window has one, even if it is a single word, and it depends only on the window's contents. Long texts
    can therefore be processed in overlapping sections to bound memory usage.
    """
    starts = range(0, max(len(words), 1), _SECTION_WORDS)
    sections = (words[start : start + _SECTION_WORDS + window - 1] for start in starts)
    return np.concatenate(
        [
            _find_section_top_symbols(section, window)[:_SECTION_WORDS]
            for section in sections
        ]
    )


def _find_section_top_symbols(words: np.ndarray, window: int) -> np.ndarray:
    padded = np.pad(words, 1)
    # sparse_table[k, i] is the top-ranked symbol interior to all 2**k consecutive windows starting at i.
    sparse_table = np.zeros((window.bit_length(), len(padded)), np.uint64)
    for symbols in _generate_symbols(padded):
        symbols = symbols.take(
            np.flatnonzero(symbols.reach_end - symbols.reach_begin <= window)
        )
        first_window = np.maximum(symbols.reach_end - window, 0)
        last_window = symbols.reach_begin
        level = np.log2(last_window - first_window + 1).astype(np.int64)
        ranked_hashes = _ranked_hashes(symbols)
        for start in (first_window, last_window + 1 - (1 << level)):
            np.maximum.at(
                sparse_table.reshape(-1), level * len(padded) + start, ranked_hashes
            )
    for level in range(len(sparse_table) - 1, 0, -1):
        half = 1 << (level - 1)
        parent_row = sparse_table[level]
        child_row = sparse_table[level - 1]
        np.maximum(child_row, parent_row, out=child_row)
        np.maximum(child_row[half:], parent_row[:-half], out=child_row[half:])
    return sparse_table[0, 1:-1].copy()


def _ranked_hashes(symbols: _Symbols) -> np.ndarray:
    """Prefix each hash with a rank that favours longer symbols, then shorter contexts, which fit more windows."""
    length = np.minimum(symbols.end - symbols.begin, _DISTINCTIVE_WORDS)
    context_score = 255 - np.minimum(symbols.reach_end - symbols.reach_begin, 255)
    return (length << 8 | context_score).astype(np.uint64) << np.uint64(
        52
    ) | symbols.name >> np.uint64(12)


def _generate_symbols(words: np.ndarray) -> Iterator[_Symbols]:
    """Yield the single-word symbols, then the symbols created by each compression step."""
    positions = np.arange(len(words), dtype=np.int32)
    sequence = _Symbols(words, positions, positions + 1, positions, positions + 1)
    yield sequence
    for bit in range(_PHASES):
        sequence, runs = _compress_runs(sequence, words)
        yield runs
        sequence, pairs = _compress_pairs(sequence, bit)
        yield pairs


def _compress_runs(symbols: _Symbols, words: np.ndarray) -> tuple[_Symbols, _Symbols]:
    """Merge each maximal run into one symbol and return the compressed sequence and the new symbols."""
    is_run_start = np.concatenate([[True], symbols.name[1:] != symbols.name[:-1]])
    run_starts = np.flatnonzero(is_run_start)
    continuations = np.flatnonzero(~is_run_start)
    run_ends = np.append(run_starts[1:], len(is_run_start)) - 1
    merged = symbols.take(run_starts)._replace(end=symbols.end[run_ends])
    merged.widen(
        np.searchsorted(run_starts, continuations) - 1, symbols.take(continuations)
    )

    # One adjacent word usually determines a run boundary. If it is ambiguous, include the neighbour's full context.
    np.minimum(merged.reach_begin[1:], merged.begin[1:] - 1, out=merged.reach_begin[1:])
    np.maximum(merged.reach_end[:-1], merged.end[:-1] + 1, out=merged.reach_end[:-1])
    first_word = words[merged.begin]
    last_word = words[merged.end - 1]
    ambiguous = np.flatnonzero(last_word[1:] == last_word[:-1]) + 1
    merged.widen(ambiguous, symbols.take(run_starts[ambiguous] - 1))
    ambiguous = np.flatnonzero(first_word[:-1] == first_word[1:])
    merged.widen(ambiguous, symbols.take(run_ends[ambiguous] + 1))

    runs = np.flatnonzero(run_ends > run_starts)
    merged.name[runs] = hash_pairs(
        merged.name[runs], (run_ends[runs] - run_starts[runs]).astype(np.uint64)
    )
    return merged, merged.take(runs)


def _compress_pairs(symbols: _Symbols, bit: int) -> tuple[_Symbols, _Symbols]:
    """Merge each adjacent left-right pair into one symbol and return the compressed sequence and the new symbols."""
    is_left = (symbols.name & np.uint64(1 << bit)) != 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    starts = np.flatnonzero(~np.roll(is_pair_start, 1))
    # Even when unpaired, a left symbol depends on its successor and a right symbol on its predecessor.
    neighbours = symbols.take(
        np.clip(starts + 2 * is_left[starts] - 1, 0, len(is_left) - 1)
    )
    merged = symbols.take(starts)
    np.minimum(merged.reach_begin, neighbours.reach_begin, out=merged.reach_begin)
    np.maximum(merged.reach_end, neighbours.reach_end, out=merged.reach_end)

    pairs = np.flatnonzero(is_pair_start[starts])
    merged.name[pairs] = hash_pairs(merged.name[pairs], neighbours.name[pairs])
    merged.end[pairs] = neighbours.end[pairs]
    return merged, merged.take(pairs)
