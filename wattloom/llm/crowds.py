"""Link large clusters of near-duplicates using each member's distance to the cluster centroid.

A candidate cluster (the ``crowd`` column) consists of the texts that share large MinHash buckets with one
representative text. Its *centroid* is the set of shingles present in a majority of members. If two members are
missing ``m`` and ``n`` of the centroid's ``c`` shingles and have ``e`` and ``f`` extra shingles, their Jaccard
similarity is at least ``(c - m - n) / (c + e + f)``. Members for which this lower bound meets the threshold form
the cluster's *core* and need no pairwise comparison with each other.

The bound holds for any centroid, so cluster quality affects only performance, never the results.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.llm.batches import Columns, derive_columns
from wattloom.llm.groups import salted_join, with_group_stats
from wattloom.llm.minhash import SimilarityConfig, build_shingle_sets
from wattloom.llm.scratch import ScratchSpace
from wattloom.operators.tables import first_row_per_key

# Texts that share a smaller fraction of bands with the representative are too dissimilar and would distort the centroid.
_MIN_BAND_FRACTION = 1 / 8


def find_cores(
    large_buckets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
    all_linked: bool,
) -> DataFrame:
    """Return ``(document, core)`` assignments for the ``(document, band, bucket, size)`` rows of large buckets.

    If ``all_linked`` is set, every pair in a core meets the similarity threshold. Otherwise, members are only
    guaranteed to be connected through the member nearest the centroid, which roughly doubles the core's radius.
    """
    clusters = scratch.save(_assign_candidate_clusters(large_buckets, similarity))
    if clusters.isEmpty():
        return clusters.withColumnRenamed("crowd", "core")
    members = first_row_per_key(
        texts.join(clusters, "document"), ["document"], ["document"]
    )
    shingle_fn = partial(_to_shingle_sets, width=similarity.shingle_words)
    deviations = scratch.save(
        _compute_centroid_deviations(
            scratch.save(
                derive_columns(members, ["text"], shingle_fn, "held array<long>")
            )
        )
    )

    missing = F.col("missing")
    extra = F.col("extra")
    centroid_size = F.col("centre_size")
    reference = F.struct(
        (missing + similarity.threshold * extra).alias("distance"), missing, extra
    )
    if not all_linked:
        deviations = with_group_stats(
            deviations, ["crowd"], "document", nearest=F.min(reference)
        )
        reference = F.col("nearest")
    lower_bound = (centroid_size - missing - reference["missing"]) / (
        centroid_size + extra + reference["extra"]
    )
    return scratch.save(
        deviations.filter(lower_bound >= similarity.threshold).select(
            "document", F.col("crowd").alias("core")
        )
    )


def _assign_candidate_clusters(
    large_buckets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each document to the most frequent representative among its buckets.

    A bucket's representative is the member with the largest total bucket size.
    """
    weighted = large_buckets.withColumn(
        "weight", F.sum("size").over(Window.partitionBy("document"))
    )
    representative = F.max(F.struct("weight", F.xxhash64("document").alias("name")))[
        "name"
    ]
    with_representative = with_group_stats(
        weighted, ["band", "bucket"], "document", crowd=representative
    )
    band_counts = with_representative.groupBy("document", "crowd").count()
    candidates = band_counts.filter(
        F.col("count") >= similarity.bands * _MIN_BAND_FRACTION
    )
    return candidates.groupBy("document").agg(
        F.max(F.struct("count", "crowd"))["crowd"].alias("crowd")
    )


def _to_shingle_sets(texts: pa.Array, width: int) -> Columns:
    return {
        "held": [
            shingles.view(np.int64) for shingles in build_shingle_sets(texts, width)
        ]
    }


def _compute_centroid_deviations(members: DataFrame) -> DataFrame:
    """Count each member's ``missing`` and ``extra`` shingles relative to its cluster centroid.

    Every centroid shingle occurs in over half of the members, so a centroid is less than twice the mean member size.
    """
    shingle_counts = (
        members.select("crowd", F.explode("held").alias("shingle"))
        .groupBy("crowd", "shingle")
        .count()
    )
    cluster_sizes = members.groupBy("crowd").agg(F.count("*").alias("size"))
    majority_shingles = salted_join(
        shingle_counts.filter("count > 1"), cluster_sizes, "crowd", "shingle"
    ).filter("2 * count > size")
    centroids = majority_shingles.groupBy("crowd").agg(
        F.collect_list("shingle").alias("centre")
    )
    with_centroid = salted_join(members, centroids, "crowd", "document")
    return with_centroid.withColumn(
        "common", F.size(F.array_intersect("held", "centre"))
    ).select(
        "document",
        "crowd",
        F.size("centre").cast("long").alias("centre_size"),
        (F.size("centre") - F.col("common")).alias("missing"),
        (F.size("held") - F.col("common")).alias("extra"),
    )
