"""Greedy WordPiece token counting in linear time (Song et al., "Fast WordPiece Tokenization", 2021).

Naive longest-match tokenization backtracks whenever a longer piece fails to match. Here each trie node stores a
precomputed failure link and the number of pieces emitted by following it, so each word is scanned once and no
pieces are materialized.
"""

import json
from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattloom.llm.batches import Columns, derive_columns, lengths_to_offsets
from wattloom.llm.chunk_memory import ChunkCache
from wattloom.llm.columns import isolate_columns
from wattloom.llm.text_chunks import find_words, to_utf8_buffer
from wattloom.llm.vocabularies import BroadcastVocabulary

UNKNOWN = 0

_ROOT = 0
# Byte-level vocabularies map these bytes to themselves, and all others to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class LongestMatchAutomaton:
    """A trie of pieces with failure links. Word-initial pieces start with a space; continuation pieces do not."""

    def __init__(self, pieces: Iterable[bytes]):
        self._children: list[dict[int, int]] = [{}]
        terminals = {self._insert(piece) for piece in pieces if piece}
        self._failure: list[int | None] = [None] * len(self._children)
        self._popped = [0] * len(self._children)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in self._children[parent].items():
                self._failure[node], self._popped[node] = (
                    (_ROOT, 1) if node in terminals else self._fail_over(parent, byte)
                )
                queue.append(node)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or ``UNKNOWN`` if greedy matching fails."""
        children = self._children
        failure = self._failure
        popped = self._popped
        node, total = _ROOT, 0
        for byte in b" " + word:
            while (child := children[node].get(byte)) is None:
                total, node = total + popped[node], failure[node]
                if node is None:
                    return UNKNOWN
            node = child
        while node:
            total, node = total + popped[node], failure[node]
        return UNKNOWN if node is None else total

    def _insert(self, piece: bytes) -> int:
        node = _ROOT
        for byte in piece:
            node = self._children[node].setdefault(byte, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _fail_over(self, node: int, byte: int) -> tuple[int | None, int]:
        """Follow failure links until ``byte`` matches, and return the target node and number of pieces popped."""
        popped = self._popped[node]
        fallback = self._failure[node]
        while fallback is not None and byte not in self._children[fallback]:
            popped = popped + self._popped[fallback]
            fallback = self._failure[fallback]
        return (
            (None, 0) if fallback is None else (self._children[fallback][byte], popped)
        )


@isolate_columns("text")
def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace ``text`` with ``n_words``, ``n_tokens`` and ``n_unknown_words``.

    The vocabulary is parsed by ``parse_word_pieces``. Words are split on ASCII whitespace and not normalized.
    A word that cannot be tokenized counts as one unknown token. Null and empty texts have zero counts, and long
    texts and words are not truncated. Rows are processed independently, so ids, ties and duplicates have no effect.
    Empty input returns an empty DataFrame. Output columns overwrite existing columns of the same name.
    """
    vocabulary = BroadcastVocabulary(
        docs.sparkSession, tokenizer_path, _build_word_counter
    )

    def count_batch(texts: pa.Array) -> Columns:
        data, text_offsets = to_utf8_buffer(texts)
        starts, ends, offsets = find_words(data, text_offsets)
        counts, _ = vocabulary.load()(data, starts, ends)
        n_known, n_unknown = (
            np.diff(lengths_to_offsets(values)[offsets])
            for values in (counts, counts == UNKNOWN)
        )
        return {
            "n_words": np.diff(offsets),
            "n_tokens": n_known + n_unknown,
            "n_unknown_words": n_unknown,
        }

    return derive_columns(
        docs, ["text"], count_batch, "n_words long, n_tokens long, n_unknown_words long"
    )


def parse_word_pieces(content: bytes) -> list[bytes]:
    """Parse a WordPiece or byte-level ``tokenizers`` vocabulary, marking word-initial pieces with a leading space."""
    tokenizer = json.loads(content)
    model = tokenizer["model"]
    if model.get("type") == "WordPiece":
        prefix = model["continuing_subword_prefix"]
        return [
            (piece[len(prefix) :] if piece.startswith(prefix) else f" {piece}").encode()
            for piece in model["vocab"]
        ]
    if (tokenizer.get("decoder") or {}).get("type") != "ByteLevel" or model.get(
        "end_of_word_suffix"
    ):
        raise ValueError(
            "Only WordPiece and byte-level vocabularies tell which pieces begin a word."
        )
    unprintable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + n): byte for n, byte in enumerate(unprintable)
    }
    special_tokens = {token["content"] for token in tokenizer.get("added_tokens", [])}
    return [
        bytes(char_to_byte[char] for char in piece)
        for piece in model["vocab"]
        if piece not in special_tokens
    ]


def _build_word_counter(content: bytes) -> ChunkCache:
    automaton = LongestMatchAutomaton(parse_word_pieces(content))
    return ChunkCache(
        lambda words: (
            np.fromiter(map(automaton.count, words), np.uint32),
            np.arange(len(words) + 1),
        )
    )
