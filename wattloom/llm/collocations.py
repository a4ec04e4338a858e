"""Collocation mining: find phrases whose parts mostly occur together, at every split point."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.frequent_phrases import count_frequent_phrases
from wattloom.llm.groups import with_group_stats
from wattloom.operators.ranking import number_rows
from wattloom.operators.tables import first_row_per_key, union_by_name

# Maximum score, reached when a phrase's parts occur only within that phrase.
FULL_SCORE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    top: int | None = None,
    **count_kwargs: int,
) -> DataFrame:
    """Find and rank collocations in ``text`` per ``lang``, passing ``count_kwargs`` to ``count_frequent_phrases``.

    See that function for the definition of a phrase and the handling of nulls, long texts, duplicate rows, extra
    columns and empty input. See ``rank_collocations`` for the output schema and tie-breaking rules.
    """
    return rank_collocations(
        count_frequent_phrases(docs, min_count, max_words, **count_kwargs), top
    )


def rank_collocations(
    phrases: DataFrame, top: int | None = None, subsumption_percent: int = 80
) -> DataFrame:
    """Score and rank frequent phrases of two or more words, optionally keeping only the ``top`` per language.

    ``a`` is the phrase count, and ``l`` and ``r`` are the counts of a split's left and right sides. Each split's
    ``score`` is the Dice coefficient in millionths, rounded down. The lowest-scoring split is used (the first on ties).
    A phrase is dropped if a superphrase accounts for at least ``subsumption_percent`` of its occurrences.

    Returns ``lang``, 1-based ``rank``, ``phrase``, ``a``, ``l``, ``r``, the language's word count ``n`` and ``score``.
    Ties are broken by descending ``a``, then by phrase in byte order. All arithmetic is exact.
    """
    candidates = phrases.filter(F.col("phrase").contains(" ")).withColumnRenamed(
        "count", "a"
    )
    not_subsumed = F.col("longer").isNull() | (
        100 * _widen_count("longer") < subsumption_percent * _widen_count("a")
    )
    scored_df = (
        _find_weakest_splits(candidates, phrases)
        .join(_get_max_superphrase_counts(candidates), ["lang", "phrase"], "left")
        .filter(not_subsumed)
    )
    numbered_df = number_rows(
        scored_df, ["lang"], [F.desc("score"), F.desc("a"), "phrase"], "place"
    )
    ranked_df = numbered_df.selectExpr(
        "lang", "place + 1 AS rank", "phrase", "a", "l", "r", "n", "score"
    )
    return ranked_df if top is None else ranked_df.filter(F.col("rank") <= top)


def _find_weakest_splits(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each phrase's lowest-scoring split. Count lookups are salted to avoid skew from common words."""
    key_exprs = {
        "l": "substring_index(phrase, ' ', cut)",
        "r": "substring_index(phrase, ' ', cut - size)",
        "n": "''",
    }
    lookup_keys = F.map_from_arrays(
        F.lit(list(key_exprs)), F.array(*map(F.expr, key_exprs.values()))
    )
    sized_df = candidates.withColumn("size", F.size(F.split("phrase", " ")))
    splits_df = sized_df.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    )
    lookups_df = splits_df.select(
        "lang", "phrase", "a", "cut", F.explode(lookup_keys).alias("role", "side")
    )
    union_df = union_by_name(lookups_df, phrases.withColumnRenamed("phrase", "side"))
    counts_df = with_group_stats(
        union_df, ["lang", "side"], "phrase", found=F.max("count")
    ).filter("cut IS NOT NULL")
    count_exprs = (
        F.expr(f"max(found) FILTER (WHERE role = '{role}') AS {role}")
        for role in key_exprs
    )
    score = F.call_function(
        "div", 2 * FULL_SCORE * _widen_count("a"), _widen_count("l") + _widen_count("r")
    )
    scored_df = (
        counts_df.groupBy("lang", "phrase", "a", "cut")
        .agg(*count_exprs)
        .withColumn("score", score)
    )
    return first_row_per_key(scored_df, ["lang", "phrase"], ["score", "cut"])


def _get_max_superphrase_counts(candidates: DataFrame) -> DataFrame:
    """For each ``phrase``, return the count of its most frequent superphrase as ``longer``.

    A phrase is never more frequent than its subphrases, so only superphrases with one extra word need checking.
    """
    subphrases = F.array(
        F.regexp_replace("phrase", r" [^ ]+\z", ""),
        F.regexp_replace("phrase", r"\A[^ ]+ ", ""),
    )
    subphrases_df = candidates.select(
        "lang", "a", F.explode(subphrases).alias("phrase")
    ).filter(F.col("phrase").contains(" "))
    return (
        subphrases_df.groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
        .hint("shuffle_hash")
    )


def _widen_count(name: str) -> Column:
    """Cast a count column to decimal to avoid 64-bit overflow in multiplication."""
    return F.col(name).cast("decimal(20, 0)")
