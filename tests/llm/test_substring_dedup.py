"""Test substring deduplication against a brute-force search of all windows, using synthetic texts."""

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
from wattloom.llm import queries, queries_sql
from wattloom.llm.recompression import find_top_symbols
from wattloom.llm.substring_dedup import remove_repeated_passages


def find_duplicate_words_brute_force(rows, window):
    """Map each distinct row to the indices of the words that should be removed."""
    windows = {}
    for row in rows:
        words = split_on_whitespace(row[1]) if row[0] is not None else []
        windows[row] = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
    min_doc_ids = {}
    for (doc_id, _), ngrams in windows.items():
        for ngram in ngrams:
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    return {
        row: {
            start + offset
            for start, ngram in enumerate(ngrams)
            if min_doc_ids[ngram] < row[0]
            for offset in range(window)
        }
        for row, ngrams in windows.items()
    }


@pytest.mark.parametrize("window", [1, 2, 7, 20, 50])
@pytest.mark.parametrize("alphabet", [1, 2, 3, 1000])
def test_window_top_symbol_is_independent_of_context(window, alphabet):
    rng = np.random.default_rng([window, alphabet])
    for _ in range(15):
        symbols = rng.integers(0, 2**64, alphabet, np.uint64)
        periodic_runs = [
            np.tile(rng.choice(symbols, rng.integers(1, 9)), rng.integers(1, 5))
            for _ in range(60)
        ]
        text = np.concatenate(periodic_runs)
        start = rng.integers(len(text) - window)
        passage = text[start : start + window + 30]
        padding = rng.choice(symbols, rng.integers(40))
        num_windows = len(passage) - window + 1
        expected = find_top_symbols(passage, window)[:num_windows]
        assert expected.all()
        assert (find_top_symbols(text, window)[start:][:num_windows] == expected).all()
        assert (
            find_top_symbols(np.concatenate([padding, passage, padding]), window)[
                len(padding) :
            ][:num_windows]
            == expected
        ).all()


def test_top_symbols_have_low_cardinality_and_match_across_sections():
    symbols = find_top_symbols(
        np.tile(np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64), 15), 50
    )[:-49]
    assert len(np.unique(symbols)) < 20_000 / 15
    assert (symbols[20_000:] == symbols[:-20_000]).all()


def test_removes_only_windows_seen_in_earlier_documents(spark):
    rng = Random(0)
    common_text = generate_sentence(rng, 70)
    long_text = generate_sentence(rng, 30_000)
    tied_text = generate_sentence(rng, 60)
    rows = [
        (
            100 + n,
            f"{generate_sentence(rng, n % 9)} {common_text}\n{generate_sentence(rng, n % 4)}",
        )
        for n in range(90)
    ]
    rows += [(200 + n, " ".join(rng.choices("ab", [30, 1], k=150))) for n in range(12)]
    rows += [
        (300 + size, f"x {' '.join(long_text.split()[size * 9 : size * 10])} y")
        for size in (49, 50, 51)
    ]
    rows += [
        (-5, long_text),
        (7, long_text.replace(" ", "\t \n")),
        (7, long_text.replace(" ", "\t \n")),
        (None, common_text),
    ]
    rows += [
        (8, f"a {tied_text}"),
        (8, f"b {tied_text}"),
        (9, f"{generate_sentence(rng, 55)} " * 2),
    ]
    rows += [(500, f"Before\n\n{common_text}  after \n")]
    rows += enumerate(EDGE_CASE_TEXTS, 400)

    actual = collect_and_check_passthrough(
        remove_repeated_passages(documents(spark, rows))
    )
    expected = find_duplicate_words_brute_force(rows, 50)

    def summarize_expected(doc_id, text):
        removed = expected[doc_id, text]
        words = split_on_whitespace(text)
        return (
            doc_id,
            len(words),
            len(removed),
            sorted(removed),
            [w for index, w in enumerate(words) if index not in removed],
        )

    def summarize_actual(row):
        removed = [
            index
            for span in row["removed_spans"]
            for index in range(span["start"], span["end"])
        ]
        return (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            removed,
            split_on_whitespace(row["text"]),
        )

    assert sorted(map(summarize_actual, actual), key=str) == sorted(
        (summarize_expected(*row) for row in rows), key=str
    )
    texts = {row["doc_id"]: row["text"] for row in actual}
    assert [texts[doc_id] for doc_id in (350, 351, 7, 500)] == [
        "x y",
        "x y",
        "",
        "Before\n\nafter \n",
    ]
    assert [
        texts[doc_id] for doc_id in range(400, 400 + len(EDGE_CASE_TEXTS))
    ] == EDGE_CASE_TEXTS


def test_generated_corpus_matches_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        queries.repeated_passages(spark, sample_dir),
        queries_sql.REPEATED_PASSAGES,
        sample_dir,
    )
