"""Tests for chunking and sequence packing against the tokenizer and a reference bin packer, using synthetic texts."""

import zlib
from itertools import accumulate, groupby
from operator import itemgetter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    generate_sentence,
)
from tests.support import task_sizes
from wattloom.llm import queries
from wattloom.llm.packing import (
    OpenBins,
    assemble_sequences,
    cut_documents,
    pack_pieces,
)
from wattloom.llm.vocabularies import resolve_tokenizer_path


def encode_token_ids(texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_VOCABULARY))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def assert_contiguous(pieces, capacity):
    for _, sequence in groupby(
        sorted(pieces, key=itemgetter("sequence_id", "offset")),
        itemgetter("sequence_id"),
    ):
        offsets, lengths = zip(
            *((piece["offset"], piece["length"]) for piece in sequence)
        )
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        assert sum(lengths) <= capacity


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 4))
def test_bitset_packing_matches_reference_best_fit(lengths, max_open_bins):
    bins, reference_bins, next_bin_id = OpenBins(12, max_open_bins), [], 0
    for length in lengths:
        candidates = [entry for entry in reference_bins if entry[0] >= length]
        if candidates or len(reference_bins) == max_open_bins:
            reference_bins.remove(
                fullest_bin := min(candidates or reference_bins, key=itemgetter(0))
            )
        free_space, bin_id = fullest_bin if candidates else (12, next_bin_id)
        next_bin_id += not candidates
        reference_bins += [(free_space - length, bin_id)] if free_space > length else []
        assert bins.place(length) == (bin_id, 12 - free_space)


def test_chunking_and_packing_preserve_all_tokens(spark):
    rng = Random(0)
    fragments = [
        "a",
        "The",
        "é",
        " ",
        " ",
        "\n",
        "\t",
        ".",
        ",",
        "'s",
        "'",
        "7",
        " ",
        " ",
        "\x85",
        "\x1c",
    ]
    texts = [
        "".join(rng.choices([*fragments, "황", "😀", "<|endoftext|>"], k=n % 60))
        for n in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_sentence(rng, 3000),
        "x" * 5000,
        *("a" + " a" * count for count in (29, 30, 31, 62)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (None, "no id")]

    pieces_df = cut_documents(
        documents(spark, rows),
        resolve_tokenizer_path(queries.BYTE_VOCABULARY),
        2,
        capacity=32,
    )
    packed_df = pack_pieces(
        pieces_df, capacity=32, open_bins=5, stream_pieces=300, wave_pieces=20
    )
    actual = collect_and_check_passthrough(packed_df)
    assert_contiguous(actual, 32)
    assert sum(piece["doc_id"] is None for piece in actual) == 2
    for doc_id, token_ids in enumerate(encode_token_ids(texts)):
        doc_pieces = sorted(
            (piece for piece in actual if piece["doc_id"] == doc_id),
            key=itemgetter("piece"),
        )
        assert (
            b"".join(piece["ids"] for piece in doc_pieces)
            == np.array(token_ids, "<u4").tobytes()
        ), texts[doc_id]
        assert [piece["length"] for piece in doc_pieces] == [
            (len(token_ids) - 1) % 32 + 1,
            *[32] * ((len(token_ids) - 1) // 32),
        ]
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[piece["sequence_id"]][4 * piece["offset"] :].startswith(piece["ids"])
        for piece in actual
    )


def test_invalid_piece_lengths_get_null_offset(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, size) for size in (None, 0, 9, 8)],
        "doc_id long, piece int, length long",
    )
    assert dict(pack_pieces(pieces_df, 8).select("length", "offset").collect()) == {
        None: None,
        0: None,
        9: None,
        8: 0,
    }


def test_each_stream_runs_in_separate_task(spark):
    pieces_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "0 AS piece", "id % 8 + 1 AS length"
    )
    sizes = task_sizes(pack_pieces(pieces_df, 8, stream_pieces=1000))
    assert len(sizes) == 20 and max(sizes) < 1200


def test_generated_corpus_packing_is_near_optimal(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").toArrow().to_pydict()
    token_ids_by_doc = dict(zip(docs["doc_id"], encode_token_ids(docs["text"])))
    pieces = queries.packed_documents(spark, sample_dir).toArrow().to_pylist()
    assert_contiguous(pieces, 1024)
    for piece in pieces:
        expected_ids = token_ids_by_doc[piece["doc_id"]][piece["start"] :][
            : piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(np.array(expected_ids, "<u4").tobytes())
    n_tokens = sum(map(len, token_ids_by_doc.values()))
    assert sum(piece["length"] for piece in pieces) == n_tokens
    assert len({piece["sequence_id"] for piece in pieces}) == pytest.approx(
        n_tokens / 1024, rel=0.01
    )
