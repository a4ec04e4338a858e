"""Tests for operators on empty tables, null or empty texts, and passthrough columns of various types."""

import pytest

from tests.llm.support import documents
from tests.support import assert_rows_equal
from wattloom.llm import queries
from wattloom.llm.jaccard_join import drop_similar_documents, link_similar_documents
from wattloom.llm.line_dedup import SingleLineThresholds, remove_repeated_lines
from wattloom.llm.packing import cut_documents, pack_pieces
from wattloom.llm.quality_rules import apply_quality_rules
from wattloom.llm.sentence_pieces import decode_pieces, encode_n_best
from wattloom.llm.substring_dedup import remove_repeated_passages
from wattloom.llm.token_counts import count_tokens
from wattloom.llm.vocabularies import resolve_tokenizer_path

EXTRA_COLUMNS = {
    "nothing": "NULL",
    "moment": "TIMESTAMP '2024-03-10 12:00:00'",
    "price": "1.50",
    "tags": "map('a', array(1, NULL))",
    "nested": "named_struct('text', 'x', 'raw', X'41')",
}


def round_trip(docs):
    model_path = resolve_tokenizer_path(queries.PIECE_MODEL)
    return decode_pieces(encode_n_best(docs, model_path, 1), model_path)


OPERATORS = {
    "passages": remove_repeated_passages,
    "similar": drop_similar_documents,
    "pieces": lambda docs: cut_documents(
        docs, resolve_tokenizer_path(queries.BYTE_VOCABULARY), 2
    ),
    "counts": lambda docs: count_tokens(
        docs, resolve_tokenizer_path(queries.BYTE_VOCABULARY)
    ),
    "segmentations": round_trip,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_extra_columns_for_null_and_empty_texts(spark, name):
    docs = documents(spark, [(1, None), (2, "")]).selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in EXTRA_COLUMNS.items())
    )
    select_exprs = ["doc_id", *(f"string({column})" for column in EXTRA_COLUMNS)]
    assert_rows_equal(
        OPERATORS[name](docs).selectExpr(*select_exprs), docs.selectExpr(*select_exprs)
    )


EMPTY_INPUT_OPERATORS = {
    "passages": remove_repeated_passages,
    "quality": apply_quality_rules,
    "packing": lambda docs: pack_pieces(OPERATORS["pieces"](docs)),
    "lines": lambda docs: remove_repeated_lines(docs, singles=SingleLineThresholds()),
    "links": link_similar_documents,
}


@pytest.mark.parametrize("name", EMPTY_INPUT_OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert EMPTY_INPUT_OPERATORS[name](documents(spark, [])).collect() == []
