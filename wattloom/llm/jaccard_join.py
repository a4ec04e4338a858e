"""A self-join on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

1. Texts with identical words are deduplicated to one representative (the *original*) with a copy count.
2. Originals that match in a MinHash band are candidates. Their signatures are compared incrementally, and a
   pair is pruned once it is very unlikely to reach the threshold. No text is shuffled up to this point.
3. The connected components of the surviving pairs form *neighbourhoods*. The texts are joined to these, and
   every surviving pair is verified on its full shingle sets.
4. The verified links are counted, and their connected components are the final clusters.

Pairs are never materialized as rows. Buckets and neighbourhoods are split into blocks of bounded size, a task
compares two blocks (a *tile*) at a time, and it emits one row of bounded size per member. A text is sent only to
the tiles in which it has a candidate partner, so the cost of a long chain of similar texts is linear in its links.

Large buckets would still need a tile for every pair of blocks. To avoid this, ``crowds`` first proves the links
within the *core* of each large group of near-duplicates, and pairs within the same core skip steps 2 and 3.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.batches import Columns, map_groups, map_slices, lengths_to_offsets
from wattloom.llm.columns import (
    document_key,
    select_keyed_texts,
    index_range,
    isolate_columns,
)
from wattloom.llm.crowds import find_cores
from wattloom.llm.groups import connected_components, with_group_stats
from wattloom.llm.minhash import (
    SimilarityConfig,
    exact_jaccard,
    prune_candidates,
    shingle,
    build_shingle_sets,
    compute_signatures,
)
from wattloom.llm.scratch import ScratchSpace, keep
from wattloom.operators.tables import first_row_per_key

BLOCK_TEXTS = 1024
_BLOCK_SHINGLES = 1 << 20
# A bucket, or a text's partner list, counts as oversized if it fills more than an eighth of a block.
_CROWDS_PER_BLOCK = 8
_LAYOUT = ("main_core", "blocks", "core_blocks")

_KEY = "struct<doc_id: long, variant: long>"
_SKETCHES = f"document {_KEY}, digest binary, shingles long, signature array<long>"
_LIKELY = f"node {_KEY}, other {_KEY}, partners array<struct<core: long, lot: long>>, is_crowded boolean"
_VERIFIED = f"node {_KEY}, other {_KEY}, links long"


@isolate_columns("doc_id", "text")
def link_similar_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Add ``class_id`` and ``n_links``, the number of other similar documents, to every row.

    ``class_id`` is the smallest ``doc_id`` in the document's cluster, a connected component of the links. Words
    are split on ASCII whitespace and are not normalized. ``block_texts`` affects task size, not the result.

    A text shorter than a shingle counts as one shingle, and long texts are not truncated. A null or blank text
    matches nothing. A row with a null id also matches nothing, and its ``class_id`` is null. Duplicate rows count
    as one document and share its result; different texts with the same id are distinct documents. The threshold
    is inclusive. Empty input gives an empty result. Added columns overwrite existing columns of the same name.
    """
    clusters = _cluster_documents(docs, similarity, block_texts, count_links=True)
    clustered = docs.select("*", document_key()).join(clusters, "document", "left")
    return clustered.select(
        *docs.columns,
        F.coalesce("root", "document")["doc_id"].alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


@isolate_columns("doc_id", "text")
def drop_similar_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest ``doc_id`` per ``link_similar_documents`` cluster.

    Rows with the same id and text, including nulls, are deduplicated. A hash of the other columns breaks ties.
    """
    tiebreak_columns = [
        F.col(name).cast("string") for name in docs.columns if name != "text"
    ]
    deduplicated = first_row_per_key(
        docs.select("*", document_key()), ["document"], [F.xxhash64(*tiebreak_columns)]
    )
    near_duplicates = _cluster_documents(
        docs, similarity, block_texts, count_links=False
    ).filter(F.col("document") != F.col("root"))
    return deduplicated.join(near_duplicates, "document", "left_anti").drop("document")


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, block_texts: int, count_links: bool
) -> DataFrame:
    """Return each linked ``document`` with its cluster ``root``, plus ``n_links`` if ``count_links`` is set."""
    texts = select_keyed_texts(docs)
    with ScratchSpace(docs.sparkSession, "similar") as scratch:
        sketches = scratch.save(
            map_slices(
                texts, partial(_compute_sketches, similarity=similarity), _SKETCHES
            ).distinct()
        )
        members = scratch.save(
            with_group_stats(
                sketches,
                ["digest"],
                "document",
                original=F.min("document"),
                copies=F.count("*"),
            )
        )
        originals = members.filter(F.col("document") == F.col("original"))
        buckets = scratch.save(_find_candidate_buckets(originals))
        oversized_buckets = buckets.filter(
            F.col("size") > block_texts // _CROWDS_PER_BLOCK
        )
        cores = find_cores(
            oversized_buckets, texts, similarity, scratch, all_linked=count_links
        )

        doc_buckets = buckets.groupBy("document").agg(
            F.collect_list(F.struct("band", "bucket")).alias("buckets")
        )
        candidates = scratch.save(doc_buckets.join(cores, "document", "left"))
        candidate_links = scratch.save(
            _prune_candidate_links(candidates, originals, similarity, block_texts)
        )
        neighbours = originals.join(
            _build_neighbourhoods(candidate_links, scratch), "document"
        ).join(cores, "document", "left")
        verified_links = _verify_links(
            scratch.save(neighbours), texts, similarity, block_texts
        )
        links = scratch.save(
            verified_links.union(_build_core_links(cores.join(originals, "document")))
        )

        link_stats = links.groupBy("node").agg(F.sum("links").alias("links"))
        link_stats = link_stats.join(connected_components(links, scratch), "node").toDF(
            "document", "links", "least"
        )
        member_stats = members.select("document", "original").join(
            link_stats, "document", "left"
        )
        stats = {
            "root": F.min(F.coalesce("least", "original")),
            "n_links": F.count("*") - 1 + F.coalesce(F.sum("links"), F.lit(0)),
        }
        clusters = with_group_stats(
            member_stats, ["original"], "document", F.col("n_links") > 0, **stats
        )
        return keep(
            clusters.select("document", *(stats if count_links else ["root"])),
            "similar",
        )


def _find_candidate_buckets(originals: DataFrame) -> DataFrame:
    """Return ``document``, ``band``, ``bucket`` and bucket ``size`` for LSH buckets with more than one member."""
    banded = originals.select(
        "document", F.posexplode("signature").alias("band", "bucket")
    )
    return with_group_stats(
        banded, ["band", "bucket"], "document", F.col("size") > 1, size=F.count("*")
    )


def _build_core_links(cores: DataFrame) -> DataFrame:
    """Build links that span each core. A node's ``links`` counts the other members, including their copies."""
    with_totals = with_group_stats(
        cores, ["core"], "document", other=F.min("document"), total=F.sum("copies")
    )
    return with_totals.selectExpr(
        "document AS node", "other", "total - copies AS links"
    ).filter("links > 0")


def _prune_candidate_links(
    candidates: DataFrame,
    originals: DataFrame,
    similarity: SimilarityConfig,
    block_texts: int,
) -> DataFrame:
    """Return links that span the candidate pairs remaining after pruning.

    ``partners`` lists the block assignment keys (``ticket``) of a node's partners in a tile. If there are
    too many, the list is empty and ``is_crowded`` is set.
    """
    banded = candidates.select("document", "core", F.inline("buckets"))
    blocked = _with_block_counts(banded, ["band", "bucket"], F.lit(1), block_texts)
    with_signatures = blocked.join(
        originals.select("document", "signature"), "document"
    )
    compare = partial(
        _prune_tile, similarity=similarity, most_listed=block_texts // _CROWDS_PER_BLOCK
    )
    return _map_tiles(
        with_signatures.withColumn("to_meet", _blocks_to_compare()),
        ["band", "bucket"],
        compare,
        _LIKELY,
    )


def _build_neighbourhoods(
    candidate_links: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each linked ``document`` with its neighbourhood ``root`` and its partners across all tiles."""
    partners = F.flatten(F.collect_list("partners")).alias("partners")
    nodes = candidate_links.groupBy("node").agg(
        partners, F.bool_or("is_crowded").alias("is_crowded")
    )
    return nodes.join(
        connected_components(candidate_links, scratch), "node"
    ).withColumnRenamed("node", "document")


def _verify_links(
    neighbours: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_texts: int,
) -> DataFrame:
    """Return links that span the pairs verified by exact Jaccard similarity.

    A node's ``links`` values sum to the number of similar documents outside its core.
    """
    weight = F.greatest(
        F.lit(ceil(_BLOCK_SHINGLES / block_texts)),
        F.least("shingles", F.lit(_BLOCK_SHINGLES)),
    )
    with_counts = _with_block_counts(neighbours, ["root"], weight, _BLOCK_SHINGLES)
    partner_blocks = F.array_distinct(F.transform("partners", _block_id))
    target_blocks = (
        F.when(F.col("is_crowded"), _blocks_to_compare())
        .otherwise(partner_blocks)
        .alias("to_meet")
    )
    blocked = with_counts.select(
        "root.*", *_LAYOUT, target_blocks, "document", "core", "copies", "signature"
    )
    with_texts = blocked.join(
        first_row_per_key(texts, ["document"], ["document"]), "document"
    )
    return _map_tiles(
        with_texts,
        ["doc_id", "variant"],
        partial(_verify_tile, similarity=similarity),
        _VERIFIED,
    )


def _with_block_counts(
    members: DataFrame, keys: Sequence[str], weight: Column, capacity: int
) -> DataFrame:
    """Add each group's largest core as ``main_core``, along with the group's block counts.

    ``core_blocks`` is the number of blocks for the main core, and ``blocks`` the number for all other members.
    A group contained in a single core has nothing to compare and is dropped.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / capacity)

    with_main_core = with_group_stats(
        members, keys, "document", main_core=F.mode("core", deterministic=True)
    )
    in_main_core = _is_main_core(F.col("core"))
    block_counts = {
        "blocks": count_blocks(~in_main_core),
        "core_blocks": count_blocks(in_main_core),
    }
    return with_group_stats(
        with_main_core, keys, "document", F.col("blocks") > 0, **block_counts
    )


def _is_main_core(core: Column) -> Column:
    return F.coalesce(core == F.col("main_core"), F.lit(False))


def _block_id(ticket: Column) -> Column:
    """Map a ``ticket`` (core and document hash) to a block id. The main core's blocks are numbered last."""
    core_block_id = F.col("blocks") + F.pmod(
        ticket["lot"], F.greatest("core_blocks", F.lit(1))
    )
    return F.when(_is_main_core(ticket["core"]), core_block_id).otherwise(
        F.pmod(ticket["lot"], F.col("blocks"))
    )


def _blocks_to_compare() -> Column:
    """Return all block ids in a member's group, excluding the main core's blocks if it belongs to that core."""
    return index_range(
        F.col("blocks")
        + F.when(_is_main_core(F.col("core")), 0).otherwise(F.col("core_blocks"))
    )


def _map_tiles(
    members: DataFrame,
    keys: Sequence[str],
    compare: Callable[[pa.RecordBatch], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Hash-partition each group into blocks and apply ``compare`` to each tile.

    A member is replicated to the tiles that pair its own block with each block in ``to_meet``.
    """
    keyed = members.withColumn(
        "ticket", F.struct("core", F.xxhash64("document").alias("lot"))
    )
    paired = keyed.withColumn("block", _block_id(F.col("ticket"))).withColumn(
        "facing", F.explode("to_meet")
    )
    tiles = paired.withColumns(
        {"low": F.least("block", "facing"), "high": F.greatest("block", "facing")}
    )
    return map_groups(
        tiles.drop(*_LAYOUT, "core", "to_meet", "facing"),
        [*keys, "low", "high"],
        ["document"],
        lambda batches: compare(pa.concat_batches(list(batches))),
        schema,
    )


def _compute_sketches(batch: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    shingles, offsets = shingle(batch["text"], similarity.shingle_words)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    starts = offsets[nonempty_rows]
    ends = offsets[nonempty_rows + 1]
    return {
        "document": batch["document"].take(nonempty_rows),
        "digest": [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in zip(starts, ends)
        ],
        "shingles": ends - starts,
        "signature": list(compute_signatures(shingles, starts, similarity.bands)),
    }


def _prune_tile(
    tile: pa.RecordBatch, similarity: SimilarityConfig, most_listed: int
) -> Iterator[Columns]:
    signatures, is_candidate = _unpack_tile(tile)
    # A pair that matches in several bands is evaluated only in the first one.
    for earlier_band in signatures.T[: tile["band"][0].as_py()]:
        is_candidate &= earlier_band[:, None] != earlier_band
        if not is_candidate.any():
            return
    pairs = prune_candidates(signatures, np.argwhere(is_candidate), similarity)
    if not len(pairs):
        return
    is_partner = np.zeros_like(is_candidate)
    is_partner[pairs, pairs[:, ::-1]] = True
    linked = np.flatnonzero(is_partner.any(axis=1))
    is_oversized = is_partner[linked].sum(axis=1) > most_listed
    is_listed = is_partner[linked] & ~is_oversized[:, None]
    yield {
        "node": tile["document"].take(linked),
        "other": tile["document"].take(
            _find_component_roots(pairs, tile.num_rows)[linked]
        ),
        "partners": pa.ListArray.from_arrays(
            lengths_to_offsets(is_listed.sum(axis=1)),
            tile["ticket"].take(is_listed.nonzero()[1]),
        ),
        "is_crowded": is_oversized,
    }


def _verify_tile(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[Columns]:
    signatures, is_candidate = _unpack_tile(tile)
    pairs = prune_candidates(signatures, np.argwhere(is_candidate), similarity)
    if not len(pairs):
        return
    shingle_sets = build_shingle_sets(tile["text"], similarity.shingle_words)
    pairs = pairs[exact_jaccard(shingle_sets, pairs) >= similarity.threshold]
    partner_copies = tile["copies"].to_numpy()[pairs[:, ::-1]]
    link_counts = np.bincount(
        pairs.ravel(), partner_copies.ravel(), tile.num_rows
    ).astype(np.int64)
    linked = np.flatnonzero(link_counts)
    roots = _find_component_roots(pairs, tile.num_rows)[linked]
    yield {
        "node": tile["document"].take(linked),
        "other": tile["document"].take(roots),
        "links": link_counts[linked],
    }


def _unpack_tile(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the signature matrix and a mask of this tile's pairs, excluding any covered by another tile or a core."""
    row_indices = np.arange(tile.num_rows)
    block_ids = tile["block"].to_numpy()
    is_candidate = row_indices[:, None] < row_indices
    if tile["low"][0] != tile["high"][0]:
        is_candidate &= block_ids[:, None] != block_ids
    cores = tile["ticket"].field("core")
    if cores.null_count < len(cores):
        core_ids = cores.dictionary_encode().indices.fill_null(-1).to_numpy()
        is_candidate &= (core_ids[:, None] != core_ids) | (core_ids < 0)
    return (
        tile["signature"].flatten().to_numpy().reshape(tile.num_rows, -1),
        is_candidate,
    )


def _find_component_roots(pairs: np.ndarray, count: int) -> np.ndarray:
    """Return the smallest index in each tile member's connected component."""
    roots = np.arange(count)
    while len(pairs):
        np.minimum.at(roots, np.maximum(*pairs.T), np.minimum(*pairs.T))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        pairs = roots[pairs]
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    return roots
