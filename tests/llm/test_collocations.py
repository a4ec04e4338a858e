"""Test phrase counts against a brute-force reference, and collocation ranking against SQL. Inline texts are synthetic."""

import re
from collections import Counter
from random import Random

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, assert_matches_corpus_sql
from tests.support import assert_rows_equal
from wattloom.llm import queries, queries_sql
from wattloom.llm.batches import sum_counts
from wattloom.llm.collocations import mine_collocations, rank_collocations
from wattloom.llm.frequent_phrases import count_frequent_phrases


def corpus(spark, rows):
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2), "lang string, text string"
    )
    return df.selectExpr(
        "*",
        *(f"'mine' AS {name}" for name in ("shard", "seed", "name", "phrase", "count")),
    )


def count_phrases_reference(rows, min_count):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                ends = range(start, min(start + 4, len(words)) + 1)
                counts.update(
                    ("und" if lang is None else lang, " ".join(words[start:end]))
                    for end in ends
                )
    return [(*key, count) for key, count in counts.items() if count >= min_count]


def make_phrase_counts_df(spark, counts):
    return spark.createDataFrame(
        [("en", *row) for row in counts.items()],
        "lang string, phrase string, count long",
    )


@pytest.mark.parametrize(("shards", "slot_bits"), [(1, 20), (3, 20), (2, 4)])
def test_counts_are_independent_of_sharding_and_hash_collisions(
    spark, shards, slot_bits
):
    rng = Random(0)
    words = ["a", "B", "b", "É", "é", "황사", "x" * 40, "\xa0"]
    separators = [" "] * 12 + ["\t ", ", ", ".", "\r\n", "\x0b"]

    def generate_text(n_words):
        return "".join(
            rng.choice(words[: rng.randint(1, 8)]) + rng.choice(separators)
            for _ in range(n_words)
        )

    rows = [
        (rng.choice(["en", "und", "", None]), generate_text(rng.randint(0, 60)))
        for _ in range(150)
    ]
    rows += (
        [("en", text) for text in EDGE_CASE_TEXTS]
        + [("de", "only just enough of these")] * 5
        + [("fr", "la " * 300_000)]
    )
    result_df = count_frequent_phrases(
        corpus(spark, rows), min_count=5, shards=shards, slot_bits=slot_bits
    )
    assert_rows_equal(result_df, count_phrases_reference(rows, 5))


def test_ranks_by_lowest_scoring_split_and_drops_subsumed_phrases(spark):
    counts = {
        "": 999,
        "a": 100,
        "b": 200,
        "c": 100,
        "a b": 50,
        "b c": 51,
        "a b c": 40,
        "c a": 40,
        "a c": 40,
    }
    assert_rows_equal(
        rank_collocations(make_phrase_counts_df(spark, counts)),
        [
            ("en", 1, "a b c", 40, 100, 51, 999, 529_801),
            ("en", 2, "a c", 40, 100, 100, 999, 400_000),
            ("en", 3, "c a", 40, 100, 100, 999, 400_000),
            ("en", 4, "b c", 51, 200, 100, 999, 340_000),
        ],
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    large = 2**62
    counts = {
        "": 2**63 - 1,
        "a": large + 1,
        "b": large,
        "c": large + 9,
        "a b": large,
        "b c": large,
        "a b c": large,
    }
    result_df = rank_collocations(make_phrase_counts_df(spark, counts), top=5).select(
        "phrase", "l", "r", "score"
    )
    assert_rows_equal(result_df, [("a b c", large + 1, large, 999_999)])


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", "")]])
def test_empty_corpus_returns_no_rows(spark, rows):
    assert mine_collocations(corpus(spark, rows), top=5).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        queries.top_collocations(spark, sample_dir),
        queries_sql.TOP_COLLOCATIONS,
        sample_dir,
    )


def test_sums_counts_across_batches_within_task(spark):
    counts_df = spark.range(50_000).selectExpr(
        "greatest(id % 3001, 2000) - 2500 AS key", "id AS count"
    )
    assert_rows_equal(sum_counts(counts_df), counts_df.groupBy("key").sum("count"))
