"""Word shingling, MinHash signatures, candidate pruning and Jaccard similarity."""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa

from wattloom.llm.batches import expand_ranges, lengths_to_offsets
from wattloom.llm.word_hashes import hash_pairs, hash_windows, hash_words

# Each LSH band packs four 16-bit MinHash values into one long.
_VALUES_PER_BAND = 4
_VALUES_PER_STEP = 16
_PAIRS_PER_BATCH = 1 << 15
_CELLS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH recall settings for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band with probability 5e-8 and is incorrectly
    pruned with probability below 1e-6. Both probabilities drop quickly as similarity increases.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    tolerance: float = 1e-7

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.tolerance < 1
            and min(self.shingle_words, self.bands) >= 1
        ):
            raise ValueError(f"Not a usable setting: {self}")

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """Minimum matches a pair needs to avoid pruning, keyed by the number of MinHash values compared.

        Under a uniform prior, the posterior similarity after ``m`` matches in ``n`` values is
        Beta(m + 1, n - m + 1). Its mass above ``t`` equals the probability of at most ``m`` successes in
        ``n + 1`` trials with success probability ``t`` (Satuluri and Parthasarathy, "Bayesian LSH", 2012).
        """
        n_hashes = self.bands * _VALUES_PER_BAND
        t = self.threshold
        min_matches = {}
        for n in [*range(_VALUES_PER_STEP, n_hashes, _VALUES_PER_STEP), n_hashes]:
            posteriors = accumulate(
                comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches[n] = sum(posterior < self.tolerance for posterior in posteriors)
        return min_matches


def shingle(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in text order, and each text's offset into them.

    A text with at least one but fewer than ``width`` words is padded to a single shingle.
    """
    word_hashes, offsets = hash_words(texts)
    word_counts = np.diff(offsets)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
    shingle_counts = np.maximum(word_counts + padding - width + 1, 0)
    return hash_windows(word_hashes, width)[
        expand_ranges(lengths_to_offsets(word_counts + padding)[:-1], shingle_counts)
    ], lengths_to_offsets(shingle_counts)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text."""
    shingles, offsets = shingle(texts, width)
    return [
        np.unique(text_shingles) for text_shingles in np.split(shingles, offsets[1:-1])
    ]


def compute_signatures(
    shingles: np.ndarray, starts: np.ndarray, bands: int
) -> np.ndarray:
    """Compute a MinHash signature of ``bands`` longs for the non-empty shingle set at each offset in ``starts``."""
    seeds = np.arange(1, bands * _VALUES_PER_BAND + 1, dtype=np.uint64)
    shingles_u32 = shingles.astype(np.uint32)
    minhashes = np.empty((len(starts), len(seeds)), np.uint16)
    for i, multiplier in enumerate(
        hash_pairs(seeds, seeds).astype(np.uint32) | np.uint32(1)
    ):
        minhashes[:, i] = np.minimum.reduceat(shingles_u32 * multiplier, starts)
    return minhashes.view(np.int64)


def prune_candidates(
    signatures: np.ndarray, candidates: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return the candidate pairs (row indices into ``signatures``) that may still meet the similarity threshold.

    MinHash values are compared incrementally, and a pair is pruned once its posterior drops below the tolerance.
    """
    minhashes = signatures.view(np.uint16)
    retained_pairs = [candidates[:0]]
    for batch_start in range(0, len(candidates), _PAIRS_PER_BATCH):
        pairs = candidates[batch_start : batch_start + _PAIRS_PER_BATCH]
        matches = np.zeros(len(pairs), np.int64)
        step_start = 0
        for step_end, min_matches in similarity.least_matches.items():
            step_hashes = minhashes[:, step_start:step_end]
            matches += (
                step_hashes.take(pairs[:, 0], axis=0)
                == step_hashes.take(pairs[:, 1], axis=0)
            ).sum(axis=1)
            retained_indices = np.flatnonzero(matches >= min_matches)
            pairs = pairs.take(retained_indices, axis=0)
            matches = matches[retained_indices]
            step_start = step_end
        retained_pairs.append(pairs)
    return np.concatenate(retained_pairs)


def exact_jaccard(sets: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """Compute the exact Jaccard similarity of the given pairs of sets using incidence matrix products.

    Only elements shared by at least two sets get a column, and columns are processed in bounded batches.
    """
    sizes = np.array([len(elements) for elements in sets])
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    order = np.argsort(elements)
    is_duplicate = np.diff(elements[order]) == 0
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    set_ids = set_ids[order[equals_prev | equals_next]]
    columns = np.cumsum(~equals_prev[equals_prev | equals_next]) - 1

    intersection_sizes = np.zeros(len(pairs), np.int64)
    n_columns = int(columns.max(initial=-1)) + 1
    batch_width = max(min(_CELLS_PER_BATCH // len(sets), n_columns), 1)
    for batch_start in range(0, n_columns, batch_width):
        cells = slice(
            *np.searchsorted(columns, [batch_start, batch_start + batch_width])
        )
        incidence = np.zeros((len(sets), batch_width), np.float32)
        incidence[set_ids[cells], columns[cells] - batch_start] = 1
        intersection_sizes += (incidence @ incidence.T)[
            pairs[:, 0], pairs[:, 1]
        ].astype(np.int64)
    return intersection_sizes / (sizes[pairs].sum(axis=1) - intersection_sizes)
