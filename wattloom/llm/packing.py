"""Pack documents into training sequences using bounded-space online best-fit (Csirik and Johnson, 2001).

``cut_documents`` splits documents into pieces that fit a sequence, ``pack_pieces`` assigns them to sequences,
and ``assemble_sequences`` concatenates their token ids. Token ids are stored in binary columns as little-endian
uint32 values, the format that training data loaders memory-map.
"""

import re
from collections import deque
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wattloom.llm.batches import (
    Columns,
    derive_columns,
    expand_ranges,
    map_groups,
    lengths_to_offsets,
)
from wattloom.llm.chunk_memory import ChunkCache
from wattloom.llm.columns import isolate_columns
from wattloom.llm.scratch import keep
from wattloom.llm.text_chunks import (
    to_binary_array,
    find_chunk_boundaries,
    is_space,
    to_utf8_buffer,
)
from wattloom.llm.vocabularies import BroadcastVocabulary

SEQUENCE_TOKENS = 1024

_CHUNKS_PER_CALL = 64


class OpenBins:
    """Best-fit bin packer that keeps at most ``limit`` bins (sequences) open.

    A bitmask indexes free space: bit ``n`` is set while any open bin has exactly ``n`` tokens free.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity = capacity
        self._limit = limit
        self._by_free = [deque() for _ in range(capacity)]
        self._bits = 0
        self._open = 0
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the fullest open bin that fits it, and return the bin id and the piece's offset.

        If no bin fits, open a new one, first closing the fullest bin if the limit has been reached.
        """
        free_tokens = self._least_free(length)
        if free_tokens is not None:
            bin_id = self._take(free_tokens)
        else:
            if self._open == self._limit:
                self._take(self._least_free(1))
            bin_id, free_tokens = self._opened, self._capacity
            self._opened += 1
        if free_tokens > length:
            self._by_free[free_tokens - length].append(bin_id)
            self._bits |= 1 << (free_tokens - length)
            self._open += 1
        return bin_id, self._capacity - free_tokens

    def _least_free(self, min_tokens: int) -> int | None:
        fit_mask = self._bits >> min_tokens
        return (
            min_tokens + (fit_mask & -fit_mask).bit_length() - 1 if fit_mask else None
        )

    def _take(self, free_tokens: int) -> int:
        bin_id = self._by_free[free_tokens].popleft()
        if not self._by_free[free_tokens]:
            self._bits ^= 1 << free_tokens
        self._open -= 1
        return bin_id


@isolate_columns("text")
def cut_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    ``tokenizer_path`` must point to a byte-level ``tokenizers`` file. Only a document's first piece can be shorter
    than ``capacity``. Returns one row per piece, replacing ``text`` with ``piece`` (zero-based), ``start``
    (token offset within the document), ``length`` and ``ids``.

    Null or empty text produces one piece containing only ``end_id``, and long text is not truncated. Each row
    is a separate document, even if its id is null or duplicated. Empty input produces empty output.
    Output columns overwrite existing columns with the same name.
    """
    vocabulary = BroadcastVocabulary(docs.sparkSession, tokenizer_path, _CachingEncoder)

    def tokenize_and_split(texts: pa.Array) -> Columns:
        token_ids, offsets = vocabulary.load().encode(texts)
        token_counts = np.diff(offsets) + 1
        n_pieces = -(-token_counts // capacity)
        rows = np.repeat(np.arange(len(texts)), n_pieces)
        piece_indices = expand_ranges(np.zeros_like(n_pieces), n_pieces)
        ends = token_counts[rows] - (n_pieces[rows] - 1 - piece_indices) * capacity
        lengths = np.minimum(ends, capacity)
        binary_ids = to_binary_array(
            np.insert(token_ids, offsets[1:], end_id), lengths_to_offsets(lengths)
        )
        return {
            "row": rows,
            "piece": piece_indices,
            "start": ends - lengths,
            "length": lengths,
            "ids": binary_ids,
        }

    return derive_columns(
        docs,
        ["text"],
        tokenize_and_split,
        "piece int, start long, length long, ids binary",
    )


@isolate_columns("doc_id", "piece", "length")
def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = 2048,
    stream_pieces: int = 32_768,
    wave_pieces: int = 8192,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    Pieces are hash-partitioned by id, piece and length into streams of about ``stream_pieces`` rows. This avoids
    skew from any one source or duplicate cluster and makes task retries deterministic. Each stream is processed
    in waves of about ``wave_pieces`` rows, each sorted by descending length. The stream's task packs them in a
    single pass, keeping at most ``open_bins`` bins in memory. All other columns are shuffled with the pieces,
    so drop any that are not needed.

    Rows with duplicate keys or null ids are each packed separately. If ``length`` is null or not between 1
    and ``capacity``, both output columns are null. Empty input produces empty output.
    Output columns overwrite existing columns with the same name.
    """
    if min(capacity, open_bins, stream_pieces, wave_pieces) < 1:
        raise ValueError("All sizes must be positive.")
    materialized = keep(pieces, "pieces")
    column_names = pieces.columns
    n_pieces = max(materialized.count(), 1)
    n_streams = ceil(n_pieces / stream_pieces)
    wave = F.pmod(
        F.xxhash64("doc_id", "piece", "length"),
        F.lit(n_streams * ceil(n_pieces / n_streams / wave_pieces)),
    )
    with_streams = materialized.withColumns({"wave": wave, "stream": wave % n_streams})
    schema = StructType(
        [*materialized.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    pack = partial(
        _pack_stream,
        names=column_names,
        streams=n_streams,
        capacity=capacity,
        open_bins=open_bins,
    )
    return map_groups(
        with_streams,
        ["stream"],
        ["wave", F.desc("length"), "doc_id", "piece"],
        pack,
        schema,
        tasks=n_streams,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and ordered ``segments`` for attention masking."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    segments = F.transform("pieces", lambda piece: piece.dropFields("ids"))
    token_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    sequences = (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
    )
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), segments.alias("segments")
    )


def _pack_stream(
    batches: Iterator[pa.RecordBatch],
    names: list[str],
    streams: int,
    capacity: int,
    open_bins: int,
) -> Iterator[Columns]:
    bins = OpenBins(capacity, open_bins)
    for batch in batches:
        lengths = batch["length"].fill_null(0).to_numpy()
        is_valid = (lengths >= 1) & (lengths <= capacity)
        assignments = np.zeros((batch.num_rows, 2), np.int64)
        assignments[is_valid] = np.reshape(
            [bins.place(length) for length in lengths[is_valid].tolist()], (-1, 2)
        )
        sequence_ids = assignments[:, 0] * streams + batch["stream"].to_numpy()
        new_columns = {
            "sequence_id": pa.array(sequence_ids, mask=~is_valid),
            "offset": pa.array(assignments[:, 1], mask=~is_valid),
        }
        yield {name: batch[name] for name in names} | new_columns


class _CachingEncoder:
    """Byte-level tokenizer wrapper that caches ids per word. This is safe because merges never cross words."""

    def __init__(self, content: bytes):
        self._tokenizer = tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        is_plain_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        spans_words = any(
            t.lstrip or t.rstrip or re.search(r"[\s.,]", t.content)
            for t in added_tokens.values()
        )
        if not is_plain_byte_level or spans_words or tokenizer.normalizer is not None:
            raise ValueError(
                "Only a byte-level tokenizer that takes texts as they are can be used."
            )
        byte_lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self._token_bytes = np.array(
            [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
        )
        self._memory = ChunkCache(self._encode_chunks)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        data, offsets = to_utf8_buffer(texts)
        boundaries, first_chunks = find_chunk_boundaries(offsets, _word_ends(data))
        token_ids, chunk_offsets = self._memory(data, boundaries[:-1], boundaries[1:])
        return token_ids, chunk_offsets[first_chunks]

    def _encode_chunks(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize chunks in batches, then recover each chunk's offset from the byte lengths of the tokens."""
        texts = [chunk.decode(errors="replace") for chunk in chunks]
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        encoded = (encode([batch])[0].ids for batch in batched(texts, _CHUNKS_PER_CALL))
        token_ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        chunk_byte_offsets = lengths_to_offsets([len(text.encode()) for text in texts])
        return token_ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]), chunk_byte_offsets
        )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return byte offsets where whitespace follows non-whitespace, or a period or comma follows an ASCII letter."""
    positions = np.flatnonzero(is_space(data[1:]) & (data[:-1] > 0x20)) + 1
    # In UTF-8, non-ASCII whitespace is either two bytes with lead byte C2 or three bytes with lead byte E1 to E3.
    two_back = data.take(positions - 2, mode="clip")
    three_back = data.take(positions - 3, mode="clip")
    space_boundaries = positions[
        (two_back != 0xC2) & ((three_back < 0xE1) | (three_back > 0xE3))
    ]
    lower = data[:-1] | 0x20
    is_punctuation = (data[1:] == ord(".")) | (data[1:] == ord(","))
    return np.append(
        space_boundaries,
        np.flatnonzero(is_punctuation & (lower >= ord("a")) & (lower <= ord("z"))) + 1,
    )
