"""Deduplicate runs of consecutive lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum hash in each window of ``min_run`` lines is a fingerprint, so two identical runs of that length are
guaranteed to share one. Positions are joined on their fingerprint, and matches are extended in both directions
using the neighbouring line hashes stored with it. A match only needs to be extended to ``min_run`` lines:
a longer run contains more fingerprints, whose overlapping matches cover the whole run.

Individual duplicate lines are detected in a separate pass that groups all lines by hash.

Each position is compared only with the earliest matching run, which avoids an all-pairs comparison. Only
built-in functions are used, and the full texts are shuffled once, to remove the duplicate lines.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.columns import (
    document_key,
    expand_struct,
    select_keyed_texts,
    let,
    lines,
    index_range,
    isolate_columns,
    trim_whitespace,
    join_document_results,
    split_words,
)
from wattloom.llm.groups import with_group_stats
from wattloom.llm.scratch import ScratchSpace, keep


@dataclass(frozen=True)
class SingleLineThresholds:
    """Thresholds for treating a single repeated line as a duplicate. Meeting any one is sufficient.

    A line is long if it has at least ``min_words`` words or, since some scripts have no spaces, ``min_chars``
    characters. It is frequent, regardless of length, if it appears in at least ``min_documents`` documents.
    """

    min_words: int = 5
    min_chars: int = 40
    min_documents: int = 10


@isolate_columns("doc_id", "text")
def remove_repeated_lines(
    docs: DataFrame, min_run: int = 2, singles: SingleLineThresholds | None = None
) -> DataFrame:
    """Remove duplicate runs of at least ``min_run`` lines, keeping the first occurrence in the corpus.

    If ``singles`` is set, also deduplicate individual long or frequent lines, regardless of their context.

    Occurrences are ordered by document id, then by line number. Lines are compared by a 64-bit hash after
    trimming whitespace. Blank lines do not count towards a run and are removed only when inside a removed
    run. Returns every row with the deduplicated ``text``, plus ``n_lines`` (before deduplication),
    ``n_removed_lines`` and ``removed_lines`` (zero-based line numbers in ascending order).

    Null text stays null and has zero lines, empty text stays empty, and long text is not truncated.
    Duplicate rows are treated as one document and get the same result. Different texts with the same ``doc_id``
    are ordered by hash. Rows with a null id are excluded from matching. Empty input produces empty output.
    Output columns overwrite existing columns with the same name.
    """
    if min_run < 1:
        raise ValueError("A run has at least one line.")
    with ScratchSpace(docs.sparkSession, "lines") as scratch:
        winnowed = let(
            _hash_lines(F.col("text")),
            lambda hashed_lines: _winnow(hashed_lines, min_run),
        )
        fingerprints = scratch.save(
            select_keyed_texts(docs).select("document", F.inline(winnowed))
        )
        matches = with_group_stats(
            fingerprints,
            ["fingerprint"],
            "document",
            F.col("seen") > 1,
            seen=F.count("*"),
        )
        runs = scratch.save(
            matches.select("document", F.inline(_candidate_runs(min_run)))
        )
        duplicates = _find_duplicate_run_lines(runs)
        if singles is not None:
            line_stats = scratch.save(
                _compute_line_stats(select_keyed_texts(docs), singles)
            )
            duplicates = duplicates.union(
                scratch.save(_find_duplicate_single_lines(line_stats, singles))
            )
        removals = keep(
            duplicates.groupBy("document").agg(
                F.sort_array(F.collect_set("number")).alias("numbers")
            ),
            "lines",
        )
    joined = join_document_results(
        docs.select("*", document_key()), removals
    ).withColumnRenamed("text", "original")
    deduplicated = joined.select(
        "*", expand_struct(_remove_lines(F.col("original"), F.col("numbers")))
    )
    return deduplicated.select(
        *docs.columns, "n_lines", "n_removed_lines", "removed_lines"
    )


def _hash_lines(text: Column) -> Column:
    """Return the ``number`` and ``hash`` of each non-blank line."""
    hashed_lines = F.transform(
        lines(text),
        lambda line, index: F.struct(
            index.alias("number"), F.xxhash64(trim_whitespace(line)).alias("hash")
        ),
    )
    return F.filter(hashed_lines, lambda line: line["hash"] != F.xxhash64(F.lit("")))


def _winnow(hashed_lines: Column, min_run: int) -> Column:
    """Return the hash (``fingerprint``) and context lines (``around``) for each distinct window-minimum position."""

    def window_argmin(start: Column) -> Column:
        window = F.slice(hashed_lines, start + 1, min_run)["hash"]
        return start + F.array_position(window, F.array_min(window)).cast("int") - 1

    def build_fingerprint(index: Column) -> Column:
        context_start = F.greatest(index - min_run + 1, F.lit(0))
        context = F.slice(
            hashed_lines, context_start + 1, index + min_run - context_start
        )
        return F.struct(
            F.get(hashed_lines, index)["hash"].alias("fingerprint"),
            context.alias("around"),
        )

    return F.transform(
        F.array_distinct(
            F.transform(index_range(F.size(hashed_lines) - min_run + 1), window_argmin)
        ),
        build_fingerprint,
    )


def _candidate_runs(min_run: int) -> Column:
    """Return all runs of ``min_run`` lines around a fingerprint in which it is the minimum hash."""
    context = F.col("around")

    def build_run(start: Column) -> Column:
        return F.struct(
            F.slice(context, start + 1, min_run)["hash"].alias("hashes"),
            F.get(context, start)["number"].alias("first_line"),
            F.get(context, start + min_run - 1)["number"].alias("last_line"),
        )

    runs = F.transform(index_range(F.size(context) - min_run + 1), build_run)
    return F.filter(
        runs, lambda run: F.array_min(run["hashes"]) == F.col("fingerprint")
    )


def _find_duplicate_run_lines(runs: DataFrame) -> DataFrame:
    """Return ``document`` and ``number`` for lines in duplicate runs, excluding each run's first occurrence."""
    position = F.struct("document", "first_line")
    with_earliest = with_group_stats(
        runs, ["hashes"], "document", earliest=F.min(position)
    )
    duplicate_runs = with_earliest.filter(position > F.col("earliest"))
    return duplicate_runs.select(
        "document", F.explode(F.sequence("first_line", "last_line")).alias("number")
    )


def _compute_line_stats(texts: DataFrame, singles: SingleLineThresholds) -> DataFrame:
    """Return ``document``, ``number``, ``hash`` and ``is_long`` for each non-blank line."""
    exploded = texts.select(
        "document", F.posexplode(lines(F.col("text"))).alias("number", "line")
    )
    trimmed = trim_whitespace(F.col("line"))
    is_long = (F.length(trimmed) >= singles.min_chars) | (
        F.size(split_words(trimmed)) >= singles.min_words
    )
    return (
        exploded.filter(trimmed != "")
        .withColumns({"hash": F.xxhash64(trimmed), "is_long": is_long})
        .drop("line")
    )


def _find_duplicate_single_lines(
    line_stats: DataFrame, singles: SingleLineThresholds
) -> DataFrame:
    """Return ``document`` and ``number`` for long or frequent lines, excluding each line's first occurrence."""
    position = F.struct("document", "number")
    is_frequent = F.count_distinct("document") >= singles.min_documents
    is_duplicate = (F.count("*") > 1) & (F.bool_or("is_long") | is_frequent)
    aggregations = {"earliest": F.min(position), "is_copied": is_duplicate}
    with_earliest = with_group_stats(
        line_stats, ["hash"], "document", F.col("is_copied"), **aggregations
    )
    return with_earliest.filter(position > F.col("earliest")).select(
        "document", "number"
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def build_result(all_lines: Column) -> Column:
        retained_indices = F.array_except(index_range(F.size(all_lines)), line_numbers)
        retained_text = F.concat_ws(
            "\n", F.transform(retained_indices, lambda index: F.get(all_lines, index))
        )
        removed_lines = F.coalesce(line_numbers, F.array())
        return F.struct(
            F.when(line_numbers.isNull(), text).otherwise(retained_text).alias("text"),
            F.when(text.isNull(), 0)
            .otherwise(F.size(all_lines))
            .cast("long")
            .alias("n_lines"),
            F.size(removed_lines).cast("long").alias("n_removed_lines"),
            removed_lines.alias("removed_lines"),
        )

    return let(lines(text), build_result)
