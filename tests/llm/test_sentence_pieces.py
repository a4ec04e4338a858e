"""Tests for n-best segmentation against brute-force enumeration and SentencePiece, using synthetic texts."""

from itertools import groupby
from operator import itemgetter
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    generate_sentence,
)
from wattloom.llm import queries
from wattloom.llm.sentence_pieces import decode_pieces, encode_n_best
from wattloom.llm.vocabularies import resolve_tokenizer_path

# Appending this protobuf field to a model file sets its type to unigram and changes nothing else.
UNIGRAM_TYPE_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(queries.PIECE_MODEL)


def score_all_segmentations(model, text):
    """Return the score of every segmentation of ``text``, which must not require byte fallback."""
    if not text:
        return [0.0]
    prefixes = ((end, model.piece_to_id(text[:end])) for end in range(1, len(text) + 1))
    return [
        model.get_score(piece_id) + suffix_score
        for end, piece_id in prefixes
        if piece_id
        for suffix_score in score_all_segmentations(model, text[end:])
    ]


def group_by_document(rows):
    return [
        list(group)
        for _, group in groupby(
            sorted(rows, key=itemgetter("doc_id", "rank")), itemgetter("doc_id")
        )
    ]


def test_n_best_ranking_matches_brute_force(spark, model_path):
    rng = Random(0)
    model = SentencePieceProcessor(model_file=model_path)
    texts = [
        "a",
        "a a a a",
        *("".join(rng.choices("tthheeinr  .é", k=1 + n % 11)) for n in range(120)),
    ]
    actual = group_by_document(
        collect_and_check_passthrough(
            encode_n_best(documents(spark, enumerate(texts)), model_path, 6)
        )
    )
    for text, rows in zip(texts, actual, strict=True):
        top_scores = sorted(
            score_all_segmentations(model, f" {text}".replace(" ", "▁")), reverse=True
        )[:6]
        assert (
            [row["score"] for row in rows]
            == [sum(map(model.get_score, row["ids"])) for row in rows]
            == top_scores
        )
        assert len({tuple(row["ids"]) for row in rows}) == len(rows)
        assert {model.decode(row["ids"]) for row in rows} == {text}


def test_n_best_ranking_matches_sentencepiece_unigram(spark, model_path):
    model = SentencePieceProcessor(
        model_proto=Path(model_path).read_bytes() + UNIGRAM_TYPE_OVERRIDE
    )
    texts = [
        "The internationalization of tokenizers is unremarkable.",
        "Überraschend schnelle Wörter",
        "Hello, world!",
    ]
    actual = group_by_document(
        collect_and_check_passthrough(
            encode_n_best(documents(spark, enumerate(texts)), model_path, 5)
        )
    )
    assert [[row["ids"] for row in rows] for rows in actual] == [
        model.nbest_encode_as_ids(text, 5) for text in texts
    ]


def test_edge_case_and_long_texts_round_trip(spark, model_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> <0x41> <unk>",
        "  lead and trail  ",
        generate_sentence(Random(0), 20_000),
        "a" * 3000,
        "𓀀́",
    ]
    docs = documents(spark, [(None, text) for text in texts * 2]).withColumn(
        "before", F.col("text")
    )
    actual = collect_and_check_passthrough(
        decode_pieces(encode_n_best(docs, model_path, 2), model_path)
    )
    assert all(row["text"] == row["before"] for row in actual)
    assert [row["text"] for row in actual if row["rank"] == 1] == texts * 2


def test_decoding_skips_control_tokens_and_replaces_invalid_ids(spark, model_path):
    ids_df = spark.createDataFrame(
        [([1, 272, 2],), ([272, None, -1, 10**6],), ([3 + 0xC3],)], "ids array<int>"
    )
    assert [
        row.text for row in decode_pieces(ids_df.coalesce(1), model_path).collect()
    ] == ["the", "the ⁇  ⁇  ⁇ ", "�"]


def test_empty_input_returns_no_rows(spark, model_path):
    assert (
        decode_pieces(
            encode_n_best(documents(spark, []), model_path, 1), model_path
        ).collect()
        == []
    )


def test_generated_corpus_round_trips(spark, sample_dir):
    actual = queries.best_segmentations(spark, sample_dir).toArrow().to_pydict()
    assert all(actual["round_trip"])
    assert (
        actual["rank"].count(1)
        == queries.read_table(spark, sample_dir, "documents").count()
    )


def test_query_returns_segmentations_with_hashes(spark, model_path, tmp_path):
    texts = ["Hello, world!", "", None]
    model = SentencePieceProcessor(model_file=model_path)
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.best_segmentations(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "rank",
        "score",
        "ids",
        "n_pieces",
        "ids_hash",
        "round_trip",
    ]
    non_empty_rows, empty_rows, null_rows = group_by_document(
        result_df.withColumn("hashed", F.xxhash64("ids")).collect()
    )
    assert [model.decode(row.ids) for row in non_empty_rows] == [texts[0]] * 3
    assert len({tuple(row.ids) for row in non_empty_rows}) == 3
    assert all(
        (row.n_pieces, row.ids_hash) == (len(row.ids), row.hashed)
        for row in non_empty_rows
    )
    assert [row.ids for row in empty_rows + null_rows] == [[], None]


def test_megabyte_of_repeated_character_encodes_consistently_with_short_runs(
    spark, model_path
):
    lengths = (1600, 3200, 1_000_000)
    docs = documents(spark, enumerate("-" * length for length in lengths))
    actual = (
        encode_n_best(docs, model_path, 3, verify=True)
        .select("doc_id", "rank", "score", "round_trip")
        .collect()
    )
    short_score, double_length_score, long_score = (
        rows[0].score for rows in group_by_document(actual)
    )
    assert long_score == short_score + (double_length_score - short_score) * (
        lengths[2] / lengths[0] - 1
    )
    assert [row.round_trip for row in actual] == [True] * 9
