"""Tests for the Jaccard similarity join against a brute-force pairwise comparison, using synthetic texts."""

from itertools import combinations
from math import comb
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    collect_and_check_passthrough,
    documents,
    generate_sentence,
    split_on_whitespace,
)
from wattloom.llm import jaccard_join, queries, queries_sql
from wattloom.llm.batches import map_groups
from wattloom.llm.jaccard_join import drop_similar_documents, link_similar_documents
from wattloom.llm.minhash import (
    SimilarityConfig,
    exact_jaccard,
    prune_candidates,
    compute_signatures,
)


def cluster_brute_force(rows):
    """Return the cluster ID and link count for each distinct row."""
    shingles = {}
    for row in rows:
        words = split_on_whitespace(row[1]) if row[0] is not None else []
        shingles[row] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    clusters, link_counts = {row: {row} for row in shingles}, dict.fromkeys(shingles, 0)
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 5 * overlap >= 4 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            clusters |= dict.fromkeys(
                merged := clusters[left] | clusters[right], merged
            )
    return {
        row: (min(doc_id for doc_id, _ in clusters[row]), link_counts[row])
        for row in shingles
    }


def make_signature_pairs(n_pairs, n_shared, n_unique):
    """Return MinHash signatures for set pairs with ``n_shared`` common elements and ``n_unique`` more per set."""
    elements = np.random.default_rng(n_shared).integers(
        0, 2**64, (n_pairs, 2, n_shared + n_unique), np.uint64
    )
    elements[:, 1, :n_shared] = elements[:, 0, :n_shared]
    return compute_signatures(
        elements.ravel(),
        np.arange(2 * n_pairs) * (n_shared + n_unique),
        SimilarityConfig().bands,
    )


def replace_random_words(rng, words, n_edits):
    """Join ``words`` into a text, replacing ``n_edits`` of them at random."""
    positions = rng.sample(range(len(words)), n_edits)
    return " ".join(
        generate_sentence(rng, 1) if position in positions else word
        for position, word in enumerate(words)
    )


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of tile rows passed to each ``map_groups`` call."""
    counts = []

    def map_groups_spy(tiles_df, *args):
        counts.append(tiles_df.count())
        return map_groups(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", map_groups_spy)
    return counts


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    pairs = np.arange(4000).reshape(-1, 2)
    at_threshold = make_signature_pairs(2000, 80, 10)
    dissimilar = make_signature_pairs(2000, 40, 30)
    assert (at_threshold[::2] == at_threshold[1::2]).any(axis=1).all()
    assert len(prune_candidates(at_threshold, pairs, SimilarityConfig())) == 2000
    assert len(prune_candidates(dissimilar, pairs, SimilarityConfig())) <= 2


def test_pruning_false_negative_rate_is_within_bound():
    probabilities = np.ones(1)
    for min_matches in SimilarityConfig().least_matches.values():
        probabilities = np.convolve(
            probabilities, [comb(16, m) * 0.8**m * 0.2 ** (16 - m) for m in range(17)]
        )
        probabilities[:min_matches] = 0
    assert 1 - probabilities.sum() < 1e-6


def test_exact_jaccard_handles_multiple_column_blocks():
    sets = [
        np.arange(start, start + 100, dtype=np.uint64) for start in range(0, 20_000, 50)
    ]
    assert exact_jaccard(sets, np.array([[0, 1], [398, 399], [0, 399]])).tolist() == [
        1 / 3,
        1 / 3,
        0,
    ]


def test_clusters_and_links_match_brute_force_when_groups_exceed_block_size(spark):
    rng = Random(0)
    base_words, chain_words, long_words, boundary_words = (
        generate_sentence(rng, count).split() for count in (150, 200, 20_000, 104)
    )
    rows = [
        (100 + n, " ".join([*base_words[:n], f"edit{n}", *base_words[n + 1 :]]))
        for n in range(40)
    ]
    rows += [(200 + n, " ".join(base_words) + " " * n) for n in range(70)]
    rows += [
        (300 + n * 5 % 8, " ".join(chain_words[n * 8 : n * 8 + 100])) for n in range(8)
    ]
    rows += [
        (1, " ".join(boundary_words)),
        (2, " ".join(boundary_words[:84])),
        (3, " ".join(boundary_words[21:])),
    ]
    rows += [
        (4, " ".join(long_words)),
        (5, " ".join(long_words[:-2000])),
        (6, " ".join([*long_words[:15_000], generate_sentence(rng, 5000)])),
    ]
    rows += [
        (7, "too short"),
        (7, "too short"),
        (7, " ".join(base_words)),
        (-8, "too\nshort"),
        (None, "too short"),
    ]
    rows += enumerate(EDGE_CASE_TEXTS * 2, 400)

    actual = collect_and_check_passthrough(
        link_similar_documents(documents(spark, rows), block_texts=16)
    )
    expected = cluster_brute_force(rows)
    assert len(actual) == len(rows)
    assert {
        (row["doc_id"], row["text"]): (row["class_id"], row["n_links"])
        for row in actual
    } == expected
    assert [expected[row] for row in rows if row[0] in (2, 3)] == [(1, 1), (3, 0)]


def test_overlapping_groups_near_threshold_match_brute_force(spark):
    rng = Random(1)
    base_words = generate_sentence(rng, 200).split()
    boundary_words = generate_sentence(rng, 94).split()
    close_variant, distant_variant = (
        [*base_words[:-n_replaced], *generate_sentence(rng, n_replaced).split()]
        for n_replaced in (14, 60)
    )
    texts = [
        replace_random_words(rng, words, n_edits)
        for words in (base_words, close_variant, distant_variant)
        for n_edits in [1] * 30 + [2, 3, 4, 5] * 6
    ]
    # With one edit each, two of these texts have a Jaccard similarity of exactly 0.8.
    texts += [
        replace_random_words(rng, boundary_words, n_edits)
        for n_edits in [1] * 30 + [2] * 5
    ]
    texts += [" ".join(base_words), *rng.choices(texts, k=40)]
    rng.shuffle(texts)
    docs = documents(spark, enumerate(texts))
    expected = cluster_brute_force(list(enumerate(texts)))

    actual = collect_and_check_passthrough(link_similar_documents(docs, block_texts=16))
    assert {
        (row["doc_id"], row["text"]): (row["class_id"], row["n_links"])
        for row in actual
    } == expected
    deduplicated = collect_and_check_passthrough(
        drop_similar_documents(docs, block_texts=64)
    )
    assert sorted(row["doc_id"] for row in deduplicated) == sorted(
        {class_id for class_id, _ in expected.values()}
    )


def test_tile_rows_scale_linearly_with_near_duplicate_count(spark, tile_rows):
    rng, row_totals = Random(2), []
    base_words = generate_sentence(rng, 150).split()
    for count in (2000, 20_000):
        texts = [
            replace_random_words(rng, base_words, 2),
            *(replace_random_words(rng, base_words, 1) for _ in range(count)),
        ]
        counts_df = (
            link_similar_documents(documents(spark, enumerate(texts)))
            .groupBy("class_id", "n_links")
            .count()
        )
        assert [tuple(row) for row in counts_df.collect()] == [(0, count, count + 1)]
        row_totals.append(sum(tile_rows))
        tile_rows.clear()
    assert row_totals[1] <= 12 * row_totals[0]


def test_generated_corpus_matches_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        queries.similar_documents(spark, sample_dir),
        queries_sql.SIMILAR_DOCUMENTS,
        sample_dir,
    )
