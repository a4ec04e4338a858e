"""Exact top-k maximum inner product search using tiled matrix multiplication.

Queries are hash-partitioned by id into blocks and candidates into shards, so identical vectors cannot cause
skew. Each task multiplies one block by one shard and selects the top k per query without a full sort. The
partial results are then merged by tree aggregation. Neither side is broadcast, since both can be large.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, sumprod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.batches import Columns, expand_ranges, map_groups, lengths_to_offsets
from wattloom.llm.scratch import keep
from wattloom.operators.tables import first_row_per_key

_PARTIAL_TOP_K_SCHEMA = (
    "query_id long, part int, best array<struct<negated_score: long, vec_id: long>>"
)
_QUERIES_PER_BATCH = 256
_MAX_SCORE = 2**63 - 1
_EXCLUDED = -(2**63)


@dataclass(frozen=True)
class TilingConfig:
    """Tile sizes and merge fan-in. These settings do not affect the results.

    Each side is shuffled once per partition of the other side, so use the largest tiles that fit in memory.
    """

    block_queries: int = 16_384
    shard_rows: int = 16_384
    fan_in: int = 16

    def __post_init__(self) -> None:
        if min(self.block_queries, self.shard_rows, self.fan_in - 1) < 1:
            raise ValueError(f"Not a usable setting: {self}")


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and the integer ``vector``.

    Null vectors and those with null or non-finite components are dropped. Overflowing a long raises an error.
    """
    components = F.col("embedding").cast("array<double>")
    valid = embeddings.filter(F.forall(components, lambda x: F.abs(x) < float("inf")))
    return valid.select(
        "vec_id",
        F.transform(components, lambda x: _in_range(F.floor(x * scale))).alias(
            "vector"
        ),
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = True,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are broken by lowest
    ``vec_id``. All candidates are returned if there are fewer than ``k``. ``skip_own`` excludes self-matches by id.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the vector that
    sorts first. Shorter vectors are zero-padded. Scores are exact, so a top-k score that overflows a long raises
    an error. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    queries = keep(_deduplicate_vectors(queries), "queries")
    candidates = keep(_deduplicate_vectors(candidates), "candidates")
    n_blocks = max(ceil(queries.count() / tiling.block_queries), 1)
    n_shards = max(ceil(candidates.count() / tiling.shard_rows), 1)
    tiled_queries = queries.select(
        "*", F.lit(True), _hash_partition_id(n_blocks), _explode_partition_ids(n_shards)
    )
    tiled_candidates = candidates.select(
        "*",
        F.lit(False),
        _explode_partition_ids(n_blocks),
        _hash_partition_id(n_shards),
    )
    tiles = tiled_queries.union(tiled_candidates).toDF(
        "vec_id", "vector", "is_query", "block", "shard"
    )
    search = partial(_search_tile, k=k, skip_own=skip_own)
    top_k = map_groups(
        tiles, ["block", "shard"], ["is_query", "vec_id"], search, _PARTIAL_TOP_K_SCHEMA
    )

    merge_agg = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
        "best"
    )
    while n_shards > 1:
        top_k = top_k.groupBy(
            "query_id", F.floor(F.col("part") / tiling.fan_in).alias("part")
        ).agg(merge_agg)
        n_shards = ceil(n_shards / tiling.fan_in)
    ranked = top_k.select(
        "query_id", F.posexplode(F.sort_array("best")).alias("place", "hit")
    )
    score = _in_range(-F.col("hit.negated_score")).alias("score")
    return ranked.select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", score
    )


def _in_range(value: Column) -> Column:
    """Raise on values saturated at the int64 limits, where distinct values would otherwise compare equal."""
    overflow_error = F.raise_error(
        "A vector's component or score does not fit into 64 bits."
    )
    return F.when(value.between(1 - _MAX_SCORE, _MAX_SCORE - 1), value).otherwise(
        overflow_error
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return first_row_per_key(
        typed.filter(F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull)),
        ["vec_id"],
        ["vector"],
    )


def _hash_partition_id(parts: int) -> Column:
    return F.pmod(F.hash("vec_id"), F.lit(parts))


def _explode_partition_ids(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))


def _search_tile(
    parts: Iterator[pa.RecordBatch], k: int, skip_own: bool
) -> Iterator[Columns]:
    """Yield the top ``k`` candidates per query in a tile. Candidate rows must come first, sorted by id."""
    tile = pa.concat_batches(list(parts))
    ids = tile["vec_id"].to_numpy()
    lengths = tile["vector"].value_lengths().to_numpy()
    vectors = np.zeros((tile.num_rows, lengths.max()), np.int64)
    vectors[np.arange(lengths.max()) < lengths[:, None]] = (
        tile["vector"].flatten().to_numpy()
    )
    n_candidates = tile["is_query"].false_count
    if not n_candidates:
        return
    candidate_ids = ids[:n_candidates]
    shard = _Shard(vectors[:n_candidates])
    for start in range(n_candidates, tile.num_rows, _QUERIES_PER_BATCH):
        query_slice = slice(start, start + _QUERIES_PER_BATCH)
        scores = shard.products(vectors[query_slice])
        if skip_own:
            self_indices = np.searchsorted(candidate_ids, ids[query_slice])
            has_self_match = (
                candidate_ids.take(self_indices, mode="clip") == ids[query_slice]
            )
            scores[has_self_match, self_indices[has_self_match]] = _EXCLUDED
        top_indices = _select_top_k(scores, min(k, n_candidates))
        top_scores = np.take_along_axis(scores, top_indices, axis=1)
        is_hit = top_scores != _EXCLUDED
        hits = {
            "negated_score": -top_scores[is_hit],
            "vec_id": candidate_ids[top_indices[is_hit]],
        }
        best = pa.ListArray.from_arrays(
            lengths_to_offsets(is_hit.sum(axis=1)),
            pa.record_batch(hits).to_struct_array(),
        )
        yield {
            "query_id": ids[query_slice],
            "part": tile["shard"][query_slice],
            "best": best,
        }


class _Shard:
    """Candidate vectors, preprocessed once and reused for all queries in a tile."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._floats = vectors.astype(np.float64)
        self._sums = np.abs(self._floats).sum(axis=1)

    def products(self, queries: np.ndarray) -> np.ndarray:
        """Compute inner products. Float64 is exact up to 2**53; the few that may exceed it are recomputed as ints."""
        float_queries = queries.astype(np.float64)
        with np.errstate(invalid="ignore"):
            scores = (float_queries @ self._floats.T).astype(np.int64)
        l1_limits = 2.0**52 / np.abs(float_queries).max(axis=1, initial=1)
        for row in np.flatnonzero(l1_limits <= self._sums.max()):
            for column in np.flatnonzero(l1_limits[row] <= self._sums):
                exact = sumprod(queries[row].tolist(), self._vectors[column].tolist())
                scores[row, column] = max(-_MAX_SCORE, min(exact, _MAX_SCORE))
        return scores


def _select_top_k(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` highest scores, breaking ties by lowest index.

    Each row is split into ``k`` ranges, and the smallest range maximum is used as a threshold. At least ``k``
    scores meet it, and only those are sorted.
    """
    n_rows, width = scores.shape
    threshold = np.maximum.reduceat(scores, np.arange(k) * width // k, axis=1).min(
        axis=1, keepdims=True
    )
    flat_indices = np.flatnonzero(scores >= threshold)
    rows = flat_indices // width
    ranked = flat_indices[np.lexsort((~scores.take(flat_indices), rows))]
    top_positions = expand_ranges(
        np.searchsorted(rows, np.arange(n_rows)), np.full(n_rows, k)
    )
    return ranked[top_positions].reshape(n_rows, k) % width
