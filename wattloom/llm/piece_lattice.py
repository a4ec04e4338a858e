"""Segmentation lattice for SentencePiece models, with Viterbi decoding and A* n-best search."""

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

# SentencePiece conventions: the whitespace marker, the decoded form of the unknown id, and the penalty
# subtracted from the minimum piece score for out-of-vocabulary characters.
_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ "
_UNKNOWN_PENALTY = 10

_NONE = -1
# This byte never occurs in UTF-8, so no piece can match across a chunk boundary.
_SEPARATOR = 0xFF
# Vectorizing only pays off above this many active chunks. The remainder are processed one at a time.
_FEW_CHUNKS = 32


class PieceVocabulary:
    """Vocabulary of a byte-fallback model: piece bytes and scores by id, plus a trie of non-special pieces."""

    def __init__(self, model_proto: bytes):
        model = SentencePieceProcessor(model_proto=model_proto)
        ids = range(model.get_piece_size())
        self.unknown_id = model.unk_id()
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if self.unknown_id in self.byte_ids:
            raise ValueError("Only a model with byte fallback can spell every text.")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        surface_to_id = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode(): piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        }
        id_to_surface = {
            piece_id: surface for surface, piece_id in surface_to_id.items()
        }
        id_to_surface |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        id_to_surface[self.unknown_id] = _UNKNOWN_SURFACE.encode()
        self.surfaces = [id_to_surface.get(piece_id, b"") for piece_id in ids]
        self.lengths = np.array([len(surface) for surface in self.surfaces])
        self.scores = np.array([model.get_score(piece_id) for piece_id in ids])
        self.scores[self.byte_ids] = self.scores.min() - _UNKNOWN_PENALTY
        self._index(surface_to_id)

    def _index(self, surface_to_id: dict[bytes, int]) -> None:
        self.is_character = np.zeros(len(self.surfaces), bool)
        self.next_shorter = np.full(len(self.surfaces), _NONE, np.int32)
        self.can_adjoin = np.zeros((256, 256), bool)
        edges: dict[int, int] = {}
        node_piece_ids = [_NONE]
        for surface, piece_id in surface_to_id.items():
            self.is_character[piece_id] = len(surface.decode()) == 1
            suffix_ids = (
                surface_to_id.get(surface[start:]) for start in range(1, len(surface))
            )
            self.next_shorter[piece_id] = next(
                (suffix_id for suffix_id in suffix_ids if suffix_id is not None), _NONE
            )
            self.can_adjoin[list(surface[:-1]), list(surface[1:])] = True
            node = 0
            for byte in surface:
                node = edges.setdefault(node << 8 | byte, len(node_piece_ids))
                if node == len(node_piece_ids):
                    node_piece_ids.append(_NONE)
            node_piece_ids[node] = piece_id
        # Edges are ordered by target node, so edge i leads to node i + 1.
        self._branches, self._piece_at = pd.Index(
            list(edges), dtype=np.int64
        ), np.array(node_piece_ids, np.int32)

    def longest_ending(self, data: np.ndarray) -> np.ndarray:
        """Return the id of the longest piece ending at each position in ``data``.

        Follow ``next_shorter`` for the shorter matches. ``data`` must end with a byte that is not in the trie.
        """
        longest = np.full(len(data) + 1, _NONE, np.int32)
        ends = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(ends):
            nodes = self._branches.get_indexer(nodes << 8 | data[ends]) + 1
            active = np.flatnonzero(nodes)
            ends, nodes = ends[active] + 1, nodes[active]
            matched = np.flatnonzero(self._piece_at[nodes] != _NONE)
            longest[ends[matched]] = self._piece_at[nodes[matched]]
        return longest


class Lattice:
    """Segmentation lattices and forward Viterbi scores for a batch of chunks.

    ``_forward[pos]`` is the best score from the start of a chunk to ``pos``. This makes it an exact heuristic
    for the backward A* search, which therefore yields complete paths in score order.
    """

    def __init__(
        self,
        pieces: PieceVocabulary,
        chunk_bytes: np.ndarray,
        chunk_offsets: np.ndarray,
    ):
        self._pieces = pieces
        data = np.insert(chunk_bytes, chunk_offsets[1:], _SEPARATOR)
        bounds = chunk_offsets + np.arange(len(chunk_offsets))
        self._starts = bounds[:-1]
        self._ends = bounds[1:] - 1
        self._longest = pieces.longest_ending(data)
        self._fallback = self._fallback_bytes(data)
        self._run_viterbi()
        self._trace_best_paths()

    def _fallback_bytes(self, data: np.ndarray) -> np.ndarray:
        """Return the fallback id of the byte before each position, or ``_NONE`` if its character has a piece."""
        pieces = self._pieces
        fallback = np.append(np.int32(_NONE), pieces.byte_ids[data])
        ends = np.flatnonzero(self._longest != _NONE)
        for ends, piece_ids in self._chains(ends, self._longest[ends]):
            char_indices = np.flatnonzero(pieces.is_character[piece_ids])
            positions = ends[char_indices]
            lengths = pieces.lengths[piece_ids[char_indices]]
            for offset in range(4):
                fallback[positions[lengths > offset] - offset] = _NONE
        return fallback

    def _chains(
        self, ends: np.ndarray, piece_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield end positions and ids for the given pieces, then for their successively shorter suffix pieces."""
        while len(active := np.flatnonzero(piece_ids != _NONE)):
            ends, piece_ids = ends[active], piece_ids[active]
            yield ends, piece_ids
            piece_ids = self._pieces.next_shorter[piece_ids]

    def _run_viterbi(self) -> None:
        """Run the forward pass over all chunks byte by byte, tracking the top two scores at each position."""
        self._forward, self._runner_up = np.full((2, len(self._longest)), -np.inf)
        self._forward[self._starts] = 0
        self._best_piece = np.full(len(self._longest), _NONE, np.int32)
        positions, stops = self._starts, self._ends
        while len(active := np.flatnonzero(positions < stops)) > _FEW_CHUNKS:
            positions = positions[active] + 1
            stops = stops[active]
            for chain_heads in (self._longest, self._fallback):
                for ends, ids in self._chains(positions, chain_heads[positions]):
                    scores = (
                        self._forward[ends - self._pieces.lengths[ids]]
                        + self._pieces.scores[ids]
                    )
                    best_scores = self._forward[ends]
                    self._runner_up[ends] = np.maximum(
                        self._runner_up[ends], np.minimum(scores, best_scores)
                    )
                    improved = np.flatnonzero(scores > best_scores)
                    self._forward[ends[improved]], self._best_piece[ends[improved]] = (
                        scores[improved],
                        ids[improved],
                    )
        for pos, stop in zip(positions[active].tolist(), stops[active].tolist()):
            self._finish_viterbi(range(pos + 1, stop + 1))

    def _finish_viterbi(self, positions: range) -> None:
        forward, runner_up, best_piece = map(
            memoryview, (self._forward, self._runner_up, self._best_piece)
        )
        longest = memoryview(self._longest)
        fallback = memoryview(self._fallback)
        edge_cache = {}
        lengths = self._pieces.lengths
        scores = self._pieces.scores
        for pos in positions:
            cache_key = longest[pos], fallback[pos]
            if cache_key not in edge_cache:
                edge_cache[cache_key] = [
                    (i, lengths.item(i), scores.item(i))
                    for i in self._ending_at(pos)[::-1]
                ]
            best = second_best = -np.inf
            for piece_id, length, score in edge_cache[cache_key]:
                candidate = forward[pos - length] + score
                if candidate > best:
                    best, second_best, best_piece[pos] = candidate, best, piece_id
                elif candidate > second_best:
                    second_best = candidate
            forward[pos], runner_up[pos] = best, second_best

    def _trace_best_paths(self) -> None:
        """Backtrack each chunk's best path to set ``scores``, ``ids``, ``offsets`` and ``margins``.

        ``offsets`` indexes into ``ids``, and ``margins`` holds the score gap to each second-best path.
        """
        on_path = np.zeros(len(self._longest), bool)
        self.margins = np.full(len(self._starts), np.inf)
        chunks = np.arange(len(self._starts))
        ends = self._ends
        while len(active := np.flatnonzero(ends > self._starts[chunks])) > _FEW_CHUNKS:
            chunks, ends = chunks[active], ends[active]
            on_path[ends] = True
            self.margins[chunks] = np.minimum(
                self.margins[chunks], self._forward[ends] - self._runner_up[ends]
            )
            ends = ends - self._pieces.lengths[self._best_piece[ends]]
        for chunk, pos in zip(chunks[active].tolist(), ends[active].tolist()):
            path = np.fromiter(
                self._best_way_back(pos, self._starts.item(chunk)), np.int64
            )
            on_path[path] = True
            self.margins[chunk] = np.min(
                self._forward[path] - self._runner_up[path], initial=self.margins[chunk]
            )
        self.scores, self.ids = self._forward[self._ends], self._best_piece[on_path]
        self.offsets = np.append(0, np.cumsum(on_path)[self._ends])

    def _best_way_back(self, pos: int, start: int) -> Iterator[int]:
        while pos > start:
            yield pos
            pos -= self._pieces.lengths.item(self._best_piece.item(pos))

    def paths(self, chunks: list[int]) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield all paths through ``chunks``, best first, as (score gap to the best path, piece ids per chunk)."""
        starts = self._starts[chunks].tolist()
        ends = self._ends[chunks].tolist()
        # Break ties in LIFO order to avoid exploring equally scored paths breadth-first.
        tiebreaker = count(0, -1)
        heap = [(0.0, next(tiebreaker), len(chunks), None, None)]
        while heap:
            loss, _, i, pos, path = heapq.heappop(heap)
            if pos is None or pos == starts[i]:
                if i == 0:
                    yield loss, _backtrack(path, len(chunks))
                    continue
                i, pos = i - 1, ends[i - 1]
            best_score = self._forward.item(pos)
            for piece_id in self._ending_at(pos):
                prev_pos = pos - self._pieces.lengths.item(piece_id)
                score = self._forward.item(prev_pos) + self._pieces.scores.item(
                    piece_id
                )
                heapq.heappush(
                    heap,
                    (
                        loss + (best_score - score),
                        next(tiebreaker),
                        i,
                        prev_pos,
                        (i, piece_id, path),
                    ),
                )

    def _ending_at(self, pos: int) -> list[int]:
        """Return the ids of the pieces ending at ``pos``, with the one Viterbi prefers on a tie last."""
        piece_ids = []
        for piece_id in (self._longest.item(pos), self._fallback.item(pos)):
            while piece_id != _NONE:
                piece_ids.append(piece_id)
                piece_id = self._pieces.next_shorter.item(piece_id)
        return piece_ids[::-1]


def _backtrack(path: tuple | None, n_chunks: int) -> list[list[int]]:
    ids: list[list[int]] = [[] for _ in range(n_chunks)]
    while path:
        chunk_index, piece_id, path = path
        ids[chunk_index].append(piece_id)
    return ids
