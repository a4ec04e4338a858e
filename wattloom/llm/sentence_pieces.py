"""N-best SentencePiece encoding and decoding of full texts.

A text is split into chunks at every pair of adjacent bytes that no piece contains, and its score is the sum of
the chunk scores. Forward Viterbi runs once per distinct chunk. Only the ``n - 1`` chunks with the smallest margin
between their best and second-best paths can vary across a text's top ``n`` segmentations, so backward A* searches
only their lattice. The result is exact and requires no shuffle.

Segmentations are ranked by the sum of the model's piece scores. These are log-probabilities in a unigram
model. In a BPE model they are negated merge ranks, so the top segmentation may differ from greedy merging.
"""

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattloom.llm.batches import Columns, derive_columns, lengths_to_offsets
from wattloom.llm.columns import isolate_columns
from wattloom.llm.piece_lattice import Lattice, PieceVocabulary
from wattloom.llm.text_chunks import (
    to_binary_array,
    find_chunk_boundaries,
    to_utf8_buffer,
)
from wattloom.llm.vocabularies import BroadcastVocabulary


@isolate_columns("text")
def encode_n_best(
    docs: DataFrame, model_path: str, n_best: int, verify: bool = False
) -> DataFrame:
    """Replace ``text`` with its n-best segmentations, one per row: ``rank`` (1-based), ``score`` and ``ids``.

    Texts are prefixed with a space but not otherwise normalized. Out-of-vocabulary characters use byte fallback,
    so every segmentation decodes losslessly. Ties are broken deterministically. With ``verify``, each
    segmentation is also decoded on the same worker, and ``round_trip`` indicates whether it matches the input.

    A text with fewer than ``n_best`` segmentations returns all of them. An empty text returns one row with empty
    ids, and a null text one row with null score and ids. Long texts are not truncated. Rows are processed
    independently, so document ids and duplicates have no effect. Empty input returns an empty DataFrame.
    Output columns overwrite existing columns of the same name.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive.")
    vocabulary = BroadcastVocabulary(docs.sparkSession, model_path, PieceVocabulary)
    output_schema = "rank int, score double, ids array<int>" + (
        ", round_trip boolean" if verify else ""
    )
    encode = _encode_verified if verify else _encode
    return derive_columns(
        docs,
        ["text"],
        lambda texts: encode(vocabulary.load(), texts, n_best),
        output_schema,
    )


@isolate_columns("ids")
def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``, stripping its leading space.

    A null array decodes to null and an empty array to an empty string. Control pieces are skipped, null or
    out-of-vocabulary ids decode to ``⁇``, and invalid UTF-8 decodes to the replacement character.
    """
    vocabulary = BroadcastVocabulary(encoded.sparkSession, model_path, PieceVocabulary)
    return derive_columns(
        encoded, ["ids"], lambda ids: _decode(vocabulary.load(), ids), "text string"
    )


def _encode(pieces: PieceVocabulary, texts: pa.Array, n_best: int) -> Columns:
    data, offsets = to_utf8_buffer(texts)
    has_text = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][has_text], ord(" "))
    offsets = offsets + lengths_to_offsets(has_text)
    split_points = np.flatnonzero(~pieces.can_adjoin[data[:-1], data[1:]]) + 1
    boundaries, chunk_offsets = find_chunk_boundaries(offsets, split_points)
    encoded_chunks = to_binary_array(data, boundaries).dictionary_encode()
    lattice = Lattice(pieces, *to_utf8_buffer(encoded_chunks.dictionary))
    chunk_ids = encoded_chunks.indices.to_numpy()
    best_paths = pa.LargeListArray.from_arrays(lattice.offsets, lattice.ids).take(
        chunk_ids
    )
    best_ids = best_paths.values.to_numpy()
    id_offsets = best_paths.offsets.to_numpy()
    scores = lattice.scores[chunk_ids]
    margins = lattice.margins[chunk_ids]

    results = []
    for row, (first, stop) in enumerate(
        zip(chunk_offsets.tolist(), chunk_offsets[1:].tolist())
    ):
        if not texts[row].is_valid:
            results.append((row, 1, None, None))
            continue
        ambiguous = first + _smallest_indices(margins[first:stop], n_best - 1)
        starts, ends = (
            id_offsets[[first, *(ambiguous + 1)]],
            id_offsets[[*ambiguous, stop]],
        )
        fixed_ids = [
            best_ids[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        top_score = scores[first:stop].sum()
        for rank, (loss, chunk_paths) in enumerate(
            islice(lattice.paths(chunk_ids[ambiguous].tolist()), n_best), 1
        ):
            parts = [part for pair in zip(fixed_ids, chunk_paths) for part in pair]
            results.append(
                (
                    row,
                    rank,
                    top_score - loss,
                    np.concatenate([*parts, fixed_ids[-1]], dtype=np.int32),
                )
            )
    return dict(zip(("row", "rank", "score", "ids"), map(list, zip(*results))))


def _encode_verified(pieces: PieceVocabulary, texts: pa.Array, n_best: int) -> Columns:
    result = _encode(pieces, texts, n_best)
    ids = pa.array(result["ids"], pa.list_(pa.int32()))
    original, decoded = (
        arr.cast(pa.large_binary()).to_pylist()
        for arr in (texts, _decode(pieces, ids)["text"])
    )
    return {
        **result,
        "ids": ids,
        "round_trip": [
            original[row] == text for row, text in zip(result["row"], decoded)
        ],
    }


def _smallest_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted indices of the ``count`` smallest values, breaking ties by lowest index."""
    if len(values) <= count:
        return np.arange(len(values))
    candidates = np.flatnonzero(values <= np.partition(values, count)[count])
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:count]])


def _decode(pieces: PieceVocabulary, id_lists: pa.Array) -> Columns:
    ids = id_lists.flatten().fill_null(pieces.unknown_id).to_numpy()
    valid_ids = np.where(
        (ids >= 0) & (ids < len(pieces.surfaces)), ids, pieces.unknown_id
    )
    data, offsets = to_utf8_buffer(
        pa.array(pieces.surfaces, pa.large_binary()).take(valid_ids)
    )
    bounds = offsets[
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ].tolist()
    texts = [
        str(data[start:end], "utf-8", "replace").removeprefix(" ")
        for start, end in zip(bounds, bounds[1:])
    ]
    return {
        "text": pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )
    }
