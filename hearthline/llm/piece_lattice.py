"""Lattice-based subword tokenization: find all piece occurrences, then relax them by position.

Each occurrence of a piece is an edge from its start position to its end position. For every
position, edge relaxation determines the last piece in the encoding of the prefix ending there.

- For a unigram model, the edge with the highest cumulative score is selected (Viterbi).
- For a BPE model, scores are merge priorities, so maximizing their sum does not give the encoding.
  Instead, a piece sequence is the encoding if and only if every adjacent pair is the encoding of
  its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The selected edge
  is therefore the only one that can follow the piece already selected at its start position.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from hearthline.llm.arrays import (
    to_code_points,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
)
from hearthline.llm.piece_model import PieceModel
from hearthline.llm.suffix_array import find_all_occurrences

_INFINITE_RANK = np.iinfo(np.int32).max
_CACHE_BITS = 20
_FIBONACCI_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


class MergeOrder:
    """Determines which pieces of a BPE model can be adjacent in an encoding.

    A piece's merge history has one entry per step in building it from characters: the rank of the
    next merge, and the ids of the leftmost and rightmost parts at that step.
    """

    def __init__(self, model: PieceModel):
        piece_ids = model.piece_ids
        self._size = len(model.scores)
        rank_by_id = np.unique(-model.scores, return_inverse=True)[1].tolist()
        ranks = {text: rank_by_id[piece_id] for text, piece_id in piece_ids.items()}
        histories = {
            text: steps
            for text in piece_ids
            if (steps := self._history(text, ranks, piece_ids))
        }
        self.reachable = list(histories)

        steps = [(_INFINITE_RANK, model.unknown_id, model.unknown_id)]
        self._first_step = np.zeros(self._size, np.int64)
        for text, history in histories.items():
            self._first_step[piece_ids[text]] = len(steps)
            steps += history
        self._next_rank, self._head, self._tail = np.array(steps, np.int32).T.copy()

        merges = sorted(
            (piece_ids[text[:split]] * self._size + piece_ids[text[split:]], rank)
            for text, rank in ranks.items()
            for split in range(1, len(text))
            if text[:split] in piece_ids and text[split:] in piece_ids
        )
        self._join_keys, self._join_ranks = np.array(
            [*merges, (self._size**2, _INFINITE_RANK)]
        ).T.copy()

    def can_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each id pair's concatenated text encodes to exactly those two pieces."""
        keys = left * self._size + right
        entries = self._remembered[_cache_slots(keys)]
        if len(cache_misses := np.flatnonzero(entries >> 1 != keys)):
            new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            new_entries = new_keys << 1 | self._stay_apart(
                *np.divmod(new_keys, self._size)
            )
            self._remembered[_cache_slots(new_keys)] = new_entries
            entries[cache_misses] = new_entries[inverse]
        return (entries & 1).astype(bool)

    @cached_property
    def _remembered(self) -> np.ndarray:
        return np.full(1 << _CACHE_BITS, -1)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both merge histories, rejecting pairs where a cross-boundary merge comes first."""
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        left = self._first_step[left]
        right = self._first_step[right]
        while len(pair_indices):
            keys = self._tail[left].astype(np.int64) * self._size + self._head[right]
            merge_indices = np.searchsorted(self._join_keys, keys)
            cross_rank = np.where(
                self._join_keys[merge_indices] == keys,
                self._join_ranks[merge_indices],
                _INFINITE_RANK,
            )
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            is_merged = (cross_rank < left_rank) & (cross_rank <= right_rank)
            is_compatible[pair_indices[is_merged]] = False
            is_active = ~is_merged & (
                np.minimum(left_rank, right_rank) < _INFINITE_RANK
            )
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            pair_indices = pair_indices[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_compatible

    @staticmethod
    def _history(
        text: str, ranks: dict[str, int], piece_ids: dict[str, int]
    ) -> list[tuple]:
        """Return a piece's merge history, or an empty list if merging never produces the piece."""
        parts, steps = list(text), []
        if not all(part in piece_ids for part in parts):
            raise ValueError(
                f"The piece {text!r} has a character that is no piece itself"
            )
        while len(parts) > 1:
            rank, pos = min(
                (ranks.get(a + b, _INFINITE_RANK), i)
                for i, (a, b) in enumerate(pairwise(parts))
            )
            if rank == _INFINITE_RANK:
                return []
            steps.append((rank, piece_ids[parts[0]], piece_ids[parts[-1]]))
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return [*steps, (_INFINITE_RANK, piece_ids[text], piece_ids[text])]


class PieceLattice:
    """Encodes batches of normalized words with a SentencePiece model."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._merges = MergeOrder(model) if model.is_bpe else None
        reachable_pieces = self._merges.reachable if self._merges else model.piece_ids
        texts = sorted(reachable_pieces, key=lambda text: (len(text), text))
        code_points, offsets = to_code_points(pa.array(texts, pa.string()))
        lengths = np.diff(offsets)
        self._patterns = np.zeros((len(texts), lengths.max()), np.uint32)
        self._patterns[
            offsets_to_row_indices(offsets), ranges(np.zeros_like(lengths), lengths)
        ] = (code_points + 1)
        self._pattern_ids = np.array([model.piece_ids[text] for text in texts])
        self._lengths = np.ones(len(model.scores), np.int64)
        self._lengths[self._pattern_ids] = lengths

    def encode(self, words: pa.Array) -> pa.Array:
        """Return a list of piece ids for each word."""
        code_points, offsets = to_code_points(words)
        starts, ends, pieces = self._edges(code_points, offsets)

        # Positions that no edge crosses split the lattice into independent segments.
        max_ends = np.zeros(len(code_points) + 1, np.int64)
        np.maximum.at(max_ends[1:], starts, ends)
        is_boundary = np.maximum.accumulate(max_ends) <= np.arange(len(max_ends))

        last_piece = np.full(len(max_ends), self._model.unknown_id)
        relax = self._relax_by_merges if self._merges else self._relax_by_score
        relax(
            _group_edges_by_position((starts, ends, pieces), is_boundary),
            last_piece,
            is_boundary,
        )

        is_piece_end = np.zeros(len(max_ends), bool)
        positions = np.flatnonzero(is_boundary)[1:]
        while len(positions):
            is_piece_end[positions] = True
            positions = positions - self._lengths[last_piece[positions]]
            positions = positions[~is_boundary[positions]]
        piece_ends = np.flatnonzero(is_piece_end)
        word_offsets = np.cumsum(is_piece_end)[offsets]
        ids = last_piece[piece_ends].astype(np.int32)
        return self._spell_unknown(ids, code_points[piece_ends - 1], word_offsets)

    def _edges(self, code_points: np.ndarray, offsets: np.ndarray) -> Edges:
        pattern_indices, starts = find_all_occurrences(code_points + 1, self._patterns)
        pieces = self._pattern_ids[pattern_indices]
        ends = starts + self._lengths[pieces]
        is_within_word = ends <= np.repeat(offsets[1:], np.diff(offsets))[starts]
        return starts[is_within_word], ends[is_within_word], pieces[is_within_word]

    def _relax_by_merges(
        self,
        edge_groups: Iterator[Edges],
        last_piece: np.ndarray,
        is_boundary: np.ndarray,
    ) -> None:
        for starts, ends, pieces in edge_groups:
            prev_pieces = np.where(
                is_boundary[starts], self._model.unknown_id, last_piece[starts]
            )
            selected = np.flatnonzero(self._merges.can_follow(prev_pieces, pieces))
            last_piece[ends[selected]] = pieces[selected]

    def _relax_by_score(
        self,
        edge_groups: Iterator[Edges],
        last_piece: np.ndarray,
        is_boundary: np.ndarray,
    ) -> None:
        best_scores = np.full(len(last_piece), -np.inf)
        for starts, ends, pieces in edge_groups:
            path_scores = (
                np.where(is_boundary[starts], 0, best_scores[starts])
                + self._model.scores[pieces]
            )
            np.maximum.at(best_scores, ends, path_scores)
            # Ties go to the longer piece because it is assigned last.
            is_best = path_scores == best_scores[ends]
            last_piece[ends[is_best]] = pieces[is_best]

    def _spell_unknown(
        self, ids: np.ndarray, code_points: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        """Apply byte fallback to unknown characters.

        If the model has no byte pieces, collapse each run of unknowns into one unknown piece.
        """
        is_unknown = ids == self._model.unknown_id
        if self._model.byte_ids is None:
            keep_mask = ~(is_unknown & np.roll(is_unknown, 1))
            keep_mask[offsets[:-1]] = True
            return to_list_array(ids[keep_mask], lengths_to_offsets(keep_mask)[offsets])
        token_counts = np.ones(len(ids), np.int64)
        token_counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[is_unknown], "right"
        )
        utf8_bytes = code_points[is_unknown].tobytes().decode("utf-32-le").encode()
        ids = np.repeat(ids, token_counts)
        ids[np.repeat(is_unknown, token_counts)] = self._model.byte_ids[
            np.frombuffer(utf8_bytes, np.uint8)
        ]
        return to_list_array(ids, lengths_to_offsets(token_counts)[offsets])


def _cache_slots(keys: np.ndarray) -> np.ndarray:
    hashes = keys.view(np.uint64) * _FIBONACCI_MULTIPLIER
    return (hashes >> np.uint64(64 - _CACHE_BITS)).view(np.int64)


def _group_edges_by_position(edges: Edges, is_boundary: np.ndarray) -> Iterator[Edges]:
    """Group edges by end offset within their segment, so all segments are relaxed in lockstep."""
    starts, ends, pieces = edges
    segment_starts = np.maximum.accumulate(np.arange(len(is_boundary)) * is_boundary)
    relative_ends = ends - segment_starts[starts]
    order = np.argsort(
        relative_ends.astype(np.min_scalar_type(relative_ends.max(initial=0))),
        kind="stable",
    )
    for low, high in pairwise(lengths_to_offsets(np.bincount(relative_ends)).tolist()):
        edge_indices = order[low:high]
        yield starts[edge_indices], ends[edge_indices], pieces[edge_indices]
