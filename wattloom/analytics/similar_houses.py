"""Approximate k-nearest-neighbour search over the mean daily load curves of houses.

Curves are first sorted by several random-projection hashes (LSH) and compared within groups of consecutive rows.
The resulting graph is then refined with NN-Descent, which assumes that a neighbour's neighbour is likely a neighbour
(Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction", 2011): each iteration compares a curve's
nearest neighbours and up to as many reverse neighbours pairwise. Both kinds of group have a bounded size
regardless of the number of houses, and the number of iterations grows only logarithmically with it.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.analytics.day_shapes import build_hourly_curves
from wattloom.functions.times import HOURS_PER_DAY
from wattloom.operators.tables import top_n_per_key
from wattloom.storage.workspace import materialize
from wattloom.workers import add_package_to_worker_path

CURVES_PER_GROUP = 1024

_EDGE_SCHEMA = "house string, neighbour string, distance double"
_HASH_SCHEMA = "house string, table long, signs long, projection double"
_HASH_TABLES, _HASH_BITS = 4, 32
_CURVES_PER_SLICE = 500_000
_PAIRS_PER_BATCH = 1 << 20
# The graph has converged when an iteration replaces at most this fraction of the requested edges.
_CONVERGENCE_THRESHOLD = 0.03


def similar_houses(
    hours: DataFrame,
    neighbours: int = 5,
    candidate_factor: int = 4,
    group_curves: int = CURVES_PER_GROUP,
) -> DataFrame:
    """Return each house's nearest neighbours by Euclidean distance between their 24 mean hourly loads.

    The search tracks ``neighbours * candidate_factor`` candidates per curve; a larger factor improves recall.
    It is exact for up to ``group_curves`` curves. Identical curves are deduplicated before the search. Houses
    with no data for some hour of day are excluded.
    """
    hourly_means = hours.groupBy("house", F.hour("ts").alias("hour")).agg(
        F.avg("ap_total").alias("load")
    )
    curves = materialize(build_hourly_curves(hourly_means, ["house"]), "house-curves")

    # Keep one extra house per curve, since every house also matches itself.
    houses_by_curve = top_n_per_key(
        curves, ["curve"], ["house"], neighbours + 1, "copy"
    ).groupBy("curve")
    points = materialize(
        houses_by_curve.agg(
            F.min("house").alias("house"), F.collect_list("house").alias("owners")
        ),
        "curves",
    )
    edges = find_nearest_neighbours(
        points.select("house", "curve"), neighbours, candidate_factor, group_curves
    )
    with_self_edges = edges.union(points.select("house", "house", F.lit(0.0)))
    expanded_edges = with_self_edges.join(
        points.selectExpr("house AS neighbour", "explode(owners) AS owner"), "neighbour"
    )
    candidates = expanded_edges.join(points, "house").selectExpr(
        "curve", "owner AS neighbour", "distance"
    )

    house_pairs = curves.join(candidates, "curve").filter("house <> neighbour")
    ranked = top_n_per_key(
        house_pairs, ["house"], ["distance", "neighbour"], neighbours, "neighbour_rank"
    )
    return ranked.select("house", "neighbour_rank", "neighbour", "distance")


def find_nearest_neighbours(
    points: DataFrame,
    neighbours: int,
    candidate_factor: int,
    group_curves: int = CURVES_PER_GROUP,
) -> DataFrame:
    """Return approximate k-NN edges (``house``, ``neighbour``, exact ``distance``) for ``house`` and ``curve`` rows."""
    add_package_to_worker_path(points.sparkSession)
    num_points = points.count()
    num_candidates = neighbours * candidate_factor
    members = _build_lsh_groups(points, num_points, group_curves)
    graph = None
    for iteration in count():
        pairs = closer_pairs(
            members.join(points, "house"), neighbours if iteration else num_candidates
        )
        candidate_edges = pairs.withColumn("found_in", F.lit(iteration))
        all_edges = (
            candidate_edges
            if graph is None
            else candidate_edges.unionByName(graph.drop("rank"))
        )
        unique_edges = all_edges.groupBy("house", "neighbour", "distance").agg(
            F.min("found_in").alias("found_in")
        )
        graph = materialize(
            top_n_per_key(
                unique_edges,
                ["house"],
                ["distance", "neighbour"],
                num_candidates,
                "rank",
            ),
            "curve-links",
        )
        top_edges = graph.filter(F.col("rank") <= neighbours)
        is_new = F.col("found_in") == iteration
        if (
            num_points <= group_curves
            or top_edges.filter(is_new).count()
            <= _CONVERGENCE_THRESHOLD * num_points * neighbours
        ):
            return top_edges.select("house", "neighbour", "distance")
        members = _build_neighbour_groups(
            graph.withColumn("is_new", is_new), num_candidates
        )


def closer_pairs(members: DataFrame, neighbours: int) -> DataFrame:
    """Find each member's nearest neighbours within its ``group`` and ``radius``, skipping pairs with no new member."""
    member_list = F.sort_array(
        F.collect_list(F.struct("house", "curve", "radius", "is_new"))
    ).alias("members")
    groups = (
        members.groupBy("group")
        .agg(member_list, F.bool_or("is_new").alias("has_news"))
        .filter("has_news")
    )
    return groups.select("members").mapInArrow(
        partial(_compare_groups, neighbours=neighbours), _EDGE_SCHEMA
    )


def _build_lsh_groups(
    points: DataFrame, num_points: int, group_curves: int
) -> DataFrame:
    """Sort curves by hash and split them into bounded groups per hash table. A skewed bucket spans several groups."""
    tables = _HASH_TABLES if num_points > group_curves else 1
    centre = np.array(
        points.select(
            *(F.avg(F.col("curve")[hour]) for hour in range(HOURS_PER_DAY))
        ).first(),
        float,
    )
    hashed = points.mapInArrow(
        partial(_hash_curves, centre=centre, tables=tables), _HASH_SCHEMA
    )
    sort_keys = ("table", "signs", "projection", "house")
    num_partitions = max(math.ceil(num_points * tables / _CURVES_PER_SLICE), 1)
    partitioned = hashed.repartitionByRange(num_partitions, *sort_keys).withColumn(
        "slice", F.spark_partition_id()
    )
    row_index = (
        F.row_number().over(Window.partitionBy("slice", "table").orderBy(*sort_keys))
        - 1
    )
    group_key = F.struct(
        "slice", "table", F.floor(row_index / group_curves).alias("part")
    ).alias("group")
    return partitioned.select(
        "house", group_key, F.lit(math.inf).alias("radius"), F.lit(True).alias("is_new")
    )


def _hash_curves(
    batches: Iterator[pa.RecordBatch], centre: np.ndarray, tables: int
) -> Iterator[pa.RecordBatch]:
    directions = np.random.default_rng(0).normal(
        size=(tables, HOURS_PER_DAY, _HASH_BITS)
    )
    for batch in batches:
        curves = batch["curve"].flatten().to_numpy().reshape(-1, HOURS_PER_DAY)
        for table, projections in enumerate((curves - centre) @ directions):
            signs = (projections > 0) @ (1 << np.arange(_HASH_BITS))
            columns = [
                batch["house"],
                np.full(len(curves), table),
                signs,
                projections[:, 0],
            ]
            yield pa.record_batch(columns, ["house", "table", "signs", "projection"])


def _build_neighbour_groups(graph: DataFrame, num_candidates: int) -> DataFrame:
    """Group each curve with its neighbours and its nearest reverse neighbours."""
    forward_edges = graph.selectExpr("house AS group", "neighbour AS house", "is_new")
    reverse_edges = top_n_per_key(
        graph, ["neighbour"], ["distance", "house"], num_candidates, "rank"
    ).select("neighbour", "house", "is_new")
    self_edges = graph.filter("rank = 1").select("house", "house", F.lit(True))
    members = (
        forward_edges.union(reverse_edges)
        .union(self_edges)
        .groupBy("group", "house")
        .agg(F.bool_and("is_new").alias("is_new"))
    )
    radius = F.coalesce(
        F.max(F.when(F.col("rank") == num_candidates, F.col("distance"))),
        F.lit(math.inf),
    )
    return members.join(graph.groupBy("house").agg(radius.alias("radius")), "house")


def _compare_groups(
    batches: Iterator[pa.RecordBatch], neighbours: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_size = math.ceil(
            _PAIRS_PER_BATCH
            / int(batch["members"].value_lengths().to_numpy().max(initial=1)) ** 2
        )
        for offset in range(0, batch.num_rows, chunk_size):
            yield _find_group_neighbours(
                batch["members"].slice(offset, chunk_size), neighbours
            )


def _find_group_neighbours(groups: pa.ListArray, neighbours: int) -> pa.RecordBatch:
    """Find nearest neighbours within each group with one batched matrix product, padding groups to equal size."""
    houses, curves, radii, is_new = groups.flatten().flatten()
    curves = curves.flatten().to_numpy().reshape(len(houses), -1)
    sizes = groups.value_lengths().to_numpy()
    slots = np.arange(sizes.max())
    is_member = slots < sizes[:, None]
    member_idx = (np.cumsum(sizes) - sizes)[:, None] + slots * is_member

    centred = curves[member_idx] - curves[member_idx[:, :1]]
    squared_norms = (centred**2).sum(axis=2)
    squared_distances = (
        squared_norms[:, :, None]
        + squared_norms[:, None, :]
        - 2 * centred @ centred.transpose(0, 2, 1)
    )
    is_new_member = is_new.to_numpy(zero_copy_only=False)[member_idx]
    pair_mask = (
        is_member[:, :, None] & is_member[:, None, :] & (slots[:, None] != slots)
    )
    pair_mask &= is_new_member[:, :, None] | is_new_member[:, None, :]
    nearest_slots = np.argpartition(
        np.where(pair_mask, squared_distances, np.inf), min(neighbours, slots[-1])
    )[:, :, :neighbours]

    group_idx, slot_idx, neighbour_idx = np.take_along_axis(
        pair_mask, nearest_slots, axis=2
    ).nonzero()
    src_idx = member_idx[group_idx, slot_idx]
    dst_idx = member_idx[group_idx, nearest_slots[group_idx, slot_idx, neighbour_idx]]
    distances = np.linalg.norm(curves[src_idx] - curves[dst_idx], axis=1)
    within_radius = distances <= radii.to_numpy()[src_idx]
    columns = [
        houses.take(src_idx[within_radius]),
        houses.take(dst_idx[within_radius]),
        distances[within_radius],
    ]
    return pa.record_batch(columns, ["house", "neighbour", "distance"])
