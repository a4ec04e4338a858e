"""Test that deduplication keeps distinct texts separate despite duplicate or null ids. All texts are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents
from wattloom.llm.jaccard_join import drop_similar_documents
from wattloom.llm.line_dedup import remove_repeated_lines
from wattloom.llm.substring_dedup import remove_repeated_passages


@pytest.fixture(scope="module")
def twins(spark):
    """Return two three-line texts that have no words in common but whose 32-bit hashes collide."""
    text = F.concat_ws(
        "\n",
        *(
            F.md5(F.concat(F.col("id").cast("string"), F.lit(suffix)))
            for suffix in "abc"
        ),
    )
    min_max_df = (
        spark.range(300_000)
        .groupBy(F.hash(text))
        .agg(F.min(text).alias("one"), F.max(text).alias("other"))
    )
    return min(min_max_df.filter("one < other").select("one", "other").collect())


def test_hash_collision_does_not_drop_distinct_documents(spark, twins):
    rows = [(doc_id, text) for doc_id in (None, 1) for text in twins]
    assert {
        (row.doc_id, row.text)
        for row in drop_similar_documents(documents(spark, rows)).collect()
    } == set(rows)


@pytest.mark.parametrize("remove", [remove_repeated_lines, remove_repeated_passages])
def test_hash_collision_does_not_remove_unique_text(spark, twins, remove):
    duplicate_text, unique_text = twins
    deduped_df = remove(
        documents(spark, [(1, duplicate_text), (2, duplicate_text), (2, unique_text)]),
        3,
    )
    assert sorted((row.doc_id, row.text) for row in deduped_df.collect()) == [
        (1, duplicate_text),
        (2, ""),
        (2, unique_text),
    ]
