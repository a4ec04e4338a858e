"""Tests for line deduplication against a brute-force search of consecutive lines, using synthetic texts."""

from random import Random

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    collect_and_check_passthrough,
    documents,
    get_physical_plan,
)
from tests.support import assert_rows_equal
from wattloom.llm import queries, queries_sql
from wattloom.llm.columns import WHITE_SPACE
from wattloom.llm.line_dedup import SingleLineThresholds, remove_repeated_lines


def deduplicate_lines_brute_force(rows, min_run, single_line_candidates=()):
    """Return the deduplicated text and removed line numbers for each document ID."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        non_blank_lines = [
            (index, stripped)
            for index, line in enumerate(lines)
            if (stripped := line.strip(WHITE_SPACE))
        ]
        removed_indices = set()
        for start in range(len(non_blank_lines) - min_run + 1):
            indices, run = zip(*non_blank_lines[start : start + min_run])
            removed_indices |= (
                set(range(indices[0], indices[-1] + 1)) if run in seen else set()
            )
            seen.add(run)
        for index, line in non_blank_lines:
            removed_indices |= (
                {index} if line in seen and line in single_line_candidates else set()
            )
            seen.add(line)
        deduplicated_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results[doc_id] = (text and deduplicated_text, sorted(removed_indices))
    return results


@pytest.mark.parametrize("min_run", [1, 4])
def test_removes_duplicate_runs_and_keeps_first_occurrence(spark, min_run):
    rng = Random(min_run)
    texts = [
        "\n".join(
            rng.choices(["a", "a", " a\r", "b", "c", "d", "e", "", " "], k=n % 25)
        )
        for n in range(100)
    ]
    long_doc_lines = [f"line {number}" for number in range(8_000)]
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                "\n".join(long_doc_lines),
                "\n".join(["new", *long_doc_lines[5:], "end"]),
            ],
            -9,
        )
    )
    actual = collect_and_check_passthrough(
        remove_repeated_lines(documents(spark, reversed(rows)), min_run)
    )
    assert {
        row["doc_id"]: (row["text"], row["removed_lines"]) for row in actual
    } == deduplicate_lines_brute_force(rows, min_run)


def test_combined_pair_and_single_line_dedup_matches_brute_force(spark):
    rng = Random(0)
    long_lines = ["one two three four five", "x" * 40]
    line_pool = [
        *long_lines,
        "",
        *(f"line {int(rng.expovariate(0.05))}" for _ in range(200)),
    ]
    rows = list(
        enumerate("\n".join(rng.choices(line_pool, k=size % 12)) for size in range(100))
    )
    frequent_lines = [
        line
        for line in line_pool
        if sum(line in text.split("\n") for _, text in rows) >= 10
    ]
    actual = collect_and_check_passthrough(
        remove_repeated_lines(documents(spark, rows), singles=SingleLineThresholds())
    )
    expected = deduplicate_lines_brute_force(rows, 2, long_lines + frequent_lines)
    assert {
        row["doc_id"]: (row["text"], row["removed_lines"]) for row in actual
    } == expected


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    rows = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (None, "a\nb\nc"),
        (2, "x\ny\nz\none"),
        (2, "x\ny\nz\ntwo"),
        (3, None),
    ]
    actual = collect_and_check_passthrough(
        remove_repeated_lines(documents(spark, rows))
    )
    counts = sorted(
        (str(row["doc_id"]), row["n_lines"], row["n_removed_lines"]) for row in actual
    )
    assert counts == [
        ("1", 3, 0),
        ("1", 3, 0),
        ("2", 4, 0),
        ("2", 4, 3),
        ("3", 0, 0),
        ("None", 3, 0),
    ]


def make_short_duplicate_cases():
    """Return ``(doc_id, text, expected_text)`` test cases with synthetic boilerplate."""
    five_words = "one two three four five"
    four_words = "six seven eight nine"
    cjk_line = "文" * 40
    return [
        (1, "a\nb\nfirst", "a\nb\nfirst"),
        (2, "second\na\n\nb", "second"),
        (3, five_words, five_words),
        (4, f"{four_words}\n {five_words}\r\n\nend", f"{four_words}\n\nend"),
        (5, four_words, four_words),
        (6, f"{cjk_line}\n{cjk_line[1:]}\n{cjk_line}", f"{cjk_line}\n{cjk_line[1:]}"),
        (7, cjk_line[1:], cjk_line[1:]),
        (8, None, None),
        (10, "Advertisement", "Advertisement"),
        *((n, f"Advertisement\npage {n}", f"page {n}") for n in range(11, 20)),
        *((n, f"Yes.\npage {n}\nYes.", f"Yes.\npage {n}\nYes.") for n in range(20, 29)),
    ]


def test_deduplicates_pairs_and_long_or_frequent_lines_but_keeps_coincidental_matches(
    spark, tmp_path
):
    cases = make_short_duplicate_cases()
    documents(spark, [case[:2] for case in reversed(cases)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = queries.deduplicated_lines(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.text for row in actual} == {
        doc_id: expected_text for doc_id, _, expected_text in cases
    }


def test_pipeline_removes_short_duplicates_and_counts_duplicate_rows_once(spark):
    null_id_text = "Yes.\none two three four five"
    cases = [*make_short_duplicate_cases(), (None, null_id_text, null_id_text)] * 2
    result_df = corpus_pipeline.deduplicate_lines(
        spark, documents(spark, [case[:2] for case in cases]), ""
    )
    below_min_words_id = 4
    expected = [
        (doc_id, expected_text)
        for doc_id, _, expected_text in cases
        if doc_id != below_min_words_id
    ]
    assert_rows_equal(result_df.select("doc_id", "text"), expected)


def test_generated_corpus_matches_sql_without_python_udfs(spark, sample_dir):
    result_df = queries.deduplicated_lines(spark, sample_dir)
    assert not any(
        keyword in get_physical_plan(result_df) for keyword in ("Python", "Arrow")
    )
    assert_matches_corpus_sql(result_df, queries_sql.DEDUPLICATED_LINES, sample_dir)
