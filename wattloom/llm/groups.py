"""Skew-tolerant aggregations, joins and connected components."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.scratch import ScratchSpace

# One salt per bit of a long, so a group's salts fit in a single bitmask.
_SALT_BUCKETS = 64
_EDGES_PER_TASK = 250_000


def with_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    having: Column | None = None,
    **stats: Column,
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without sending a whole group to one task.

    Groups are partially aggregated before the shuffle, then joined back using a salt derived from ``spread_by``.
    A group's aggregates are replicated only for the salts it uses, so rare keys add no overhead.
    Rows with a null key, and groups whose aggregates fail ``having``, are dropped. ``df`` is read twice.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(_SALT_BUCKETS)))
    groups = salted.groupBy(*keys).agg(
        F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts"),
        *(stat.alias(name) for name, stat in stats.items()),
    )
    if having is not None:
        groups = groups.filter(having)
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)),
        lambda salt: F.getbit("_salts", salt) == 1,
    )
    replicated = groups.select(*keys, *stats, F.explode(used_salts).alias("_salt"))
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt")


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner join ``df`` to ``lookup``, which has one row per ``key``, salting as in ``with_group_stats``."""
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(_SALT_BUCKETS)))
    replicated = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(replicated, [key, "_salt"]).drop("_salt")


def connected_components(links: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its connected component.

    ``links`` is a materialized table of ``(node, other)`` edges. Nodes with only self-loops are omitted.
    Large-star and small-star steps alternate until every component is a star (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). Intermediate tables are coalesced based on the input edge count:
    no step increases it, and it is far below the row counts that the session's partitioning is tuned for.
    """
    node = F.col("node")
    other = F.col("other")
    min_neighbour = F.col("least")
    num_partitions = max(
        links.sparkSession.sparkContext.defaultParallelism,
        ceil(links.count() / _EDGES_PER_TASK),
    )
    edges = _orient_edges(links, node, other)
    while not _is_star_forest(edges):
        neighbours = with_group_stats(
            _symmetrize_edges(edges), ["node"], "other", least=F.min(other)
        )
        large_star = scratch.save(
            _orient_edges(
                neighbours.filter(other > node), other, F.least(node, min_neighbour)
            ).coalesce(num_partitions)
        )
        smaller_neighbours = with_group_stats(
            large_star, ["node"], "other", least=F.min(other)
        )
        small_star = _orient_edges(
            smaller_neighbours,
            F.when(other == min_neighbour, node).otherwise(other),
            min_neighbour,
        )
        edges = scratch.save(small_star.distinct().coalesce(num_partitions))
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.least(node, F.min(other)).alias("root"))
    )


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Direct each edge from its larger endpoint to its smaller one, dropping self-loops."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other")
    return edges.filter(src != dst).select(*endpoints)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.max("other").alias("greatest"))
    )
    return nodes.filter("least < node AND least < greatest").count() == 0
