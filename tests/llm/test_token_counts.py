"""Test the longest-match automaton against greedy matching and a WordPiece tokenizer, using synthetic texts."""

from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    generate_sentence,
    split_on_whitespace,
)
from wattloom.llm import queries
from wattloom.llm.token_counts import (
    UNKNOWN,
    LongestMatchAutomaton,
    count_tokens,
    parse_word_pieces,
)
from wattloom.llm.vocabularies import resolve_tokenizer_path


def count_tokens_greedy(pieces, word):
    remaining, count = b" " + word, 0
    while remaining:
        end = next(
            (
                end
                for end in range(min(len(remaining), 130), 0, -1)
                if remaining[:end] in pieces
            ),
            None,
        )
        if end is None:
            return UNKNOWN
        remaining, count = remaining[end:], count + 1
    return count


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.sets(st.from_regex(rb" ?[ab]{0,4}", fullmatch=True)),
    st.lists(st.from_regex(rb"[ab]{1,12}", fullmatch=True)),
)
def test_automaton_counts_match_greedy_tokenization(pieces, words):
    automaton = LongestMatchAutomaton(pieces)
    assert [automaton.count(word) for word in words] == [
        count_tokens_greedy(pieces, word) for word in words
    ]


def test_counts_match_wordpiece_tokenizer(spark, tmp_path):
    pieces = [
        "[UNK]",
        "a",
        "ab",
        "abcdx",
        "é",
        "##b",
        "##c",
        "##cdy",
        "##dz",
        "##a",
        "##é",
    ]
    tokenizer = Tokenizer(
        WordPiece({piece: token_id for token_id, piece in enumerate(pieces)})
    )
    tokenizer.save(str(tmp_path / "pieces.json"))
    rng = Random(0)
    texts = [
        "".join(rng.choices(["a", "ab", "b", "c", "dz", "d", "é", " ", " a"], k=n))
        for n in range(1, 60)
    ]
    for row in collect_and_check_passthrough(
        count_tokens(documents(spark, enumerate(texts)), str(tmp_path / "pieces.json"))
    ):
        ids = tokenizer.encode(
            split_on_whitespace(texts[row["doc_id"]]), is_pretokenized=True
        ).ids
        assert (row["n_tokens"], row["n_unknown_words"]) == (len(ids), ids.count(0))


def test_byte_level_vocabulary_handles_edge_cases_and_long_texts(spark):
    path = resolve_tokenizer_path(queries.BYTE_VOCABULARY)
    pieces = set(parse_word_pieces(Path(path).read_bytes()))
    texts = [
        *EDGE_CASE_TEXTS,
        generate_sentence(Random(0), 20_000),
        "ab" * 5000,
        "the cat",
    ] * 2
    actual = collect_and_check_passthrough(
        count_tokens(documents(spark, [(None, text) for text in texts]), path)
    )
    expected = [
        [
            count_tokens_greedy(pieces, word.encode())
            for word in split_on_whitespace(text)
        ]
        for text in texts
    ]
    assert [(row["n_words"], row["n_tokens"]) for row in actual] == [
        (len(counts), sum(counts)) for counts in expected
    ]
    assert actual[-1]["n_tokens"] == 2
    assert count_tokens(documents(spark, []), path).collect() == []


def test_rejects_vocabulary_with_end_of_word_markers():
    with pytest.raises(ValueError, match="begin a word"):
        parse_word_pieces(
            Path(resolve_tokenizer_path("word_bpe_49k.json")).read_bytes()
        )
