"""Test tiled top-k search against brute-force inner products."""

from random import Random

import pytest

from tests.llm.support import assert_matches_corpus_sql, get_physical_plan
from tests.support import assert_rows_equal
from wattloom.llm import queries, queries_sql
from wattloom.llm.top_k import TilingConfig, quantize, search_top_k


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2), "vec_id long, vector array<long>"
    )
    return df.selectExpr("*", "'mine' AS score", "'mine' AS shard", "'mine' AS _rank")


def test_multilevel_tile_merge_finds_top_k_and_breaks_ties_by_lowest_id(spark):
    rng = Random(0)
    rows = [
        (vec_id, rng.choices(range(-2, 3), k=rng.choice([0, 2, 4, 4])))
        for vec_id in range(-20, 80)
    ]
    rows += [(vec_id, [2, 2, 0, -1]) for vec_id in range(100, 150)] + [
        (500, [2**55 + 1]),
        (501, [2**55]),
    ]
    query_rows, expected = rows[:-2:7], []
    for query_id, query in query_rows:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in rows
        )
        top_hits = [(vec_id, -score) for score, vec_id in scores if vec_id != query_id][
            :4
        ]
        expected += [(query_id, rank, *hit) for rank, hit in enumerate(top_hits, 1)]
    ignored_rows = [
        (None, [9, 9]),
        (900, None),
        (901, [9, None]),
        rows[0],
        (100, [9, 9, 9, 9]),
    ]
    result_df = search_top_k(
        make_vectors_df(spark, query_rows * 2),
        make_vectors_df(spark, rows + ignored_rows),
        4,
        tiling=TilingConfig(8, 20, 2),
    )
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Broadcast", "Cartesian", "SinglePartition")
    )
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("k", [1, 7, 599])
def test_single_tile_handles_many_queries_with_ascending_descending_and_tied_scores(
    spark, k
):
    rows = [(vec_id, [vec_id // 3 - 100]) for vec_id in range(600)]
    query_rows = [(-1, [1]), *rows[::2], (600, [-1])]
    expected = []
    for query_id, (query,) in query_rows:
        scores = sorted(
            (-query * candidate, vec_id)
            for vec_id, (candidate,) in rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    assert (
        sorted(
            search_top_k(
                make_vectors_df(spark, query_rows), make_vectors_df(spark, rows), k
            ).collect()
        )
        == expected
    )


def test_handles_fewer_than_k_candidates_and_rejects_score_overflow(spark):
    vectors_df = make_vectors_df(spark, [(1, [2**62, 1]), (2, [-4, 0])])
    assert_rows_equal(
        search_top_k(make_vectors_df(spark, [(3, [1, 1])]), vectors_df, 5),
        [(3, 1, 1, 2**62 + 1), (3, 2, 2, -4)],
    )
    assert_rows_equal(
        search_top_k(vectors_df.filter("vec_id = 2"), vectors_df, 1, skip_own=False),
        [(2, 1, 2, 16)],
    )
    with pytest.raises(Exception, match="does not fit into 64 bits"):
        search_top_k(vectors_df, vectors_df, 5, skip_own=False).collect()


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        search_top_k(non_empty_df, empty_df, 5).collect()
        == search_top_k(empty_df, non_empty_df, 5).collect()
        == []
    )


def test_quantize_keeps_only_finite_vectors_and_rounds_down(spark):
    embeddings = [
        [0.5, -0.001],
        None,
        [None],
        [float("nan")],
        [float("inf")],
        [1.0, float("-inf")],
        [],
    ]
    df = spark.createDataFrame(
        list(enumerate(embeddings)), "vec_id long, embedding array<float>"
    )
    assert_rows_equal(quantize(df), [(0, [128, -1]), (6, [])])


def test_generated_embeddings_match_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        queries.nearest_vectors(spark, sample_dir),
        queries_sql.NEAREST_VECTORS,
        sample_dir,
    )
