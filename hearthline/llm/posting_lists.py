"""Batched phrase matching by intersecting the posting lists of one index segment."""

import numpy as np

from hearthline.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    slice_by_weight,
)

_CANDIDATE_BATCH_SIZE = 1 << 20

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


class PostingLists:
    """Positional posting lists by term id, for a segment whose documents start at ``doc_offsets``."""

    def __init__(
        self, lengths: np.ndarray, positions: np.ndarray, doc_offsets: np.ndarray
    ):
        self.lengths = lengths
        self._positions = positions
        self._bounds = doc_offsets
        self._offsets = lengths_to_offsets(lengths)
        self._keys = np.append(
            offsets_to_row_indices(self._offsets) << 32 | positions,
            np.iinfo(np.int64).max,
        )

    def positions_of(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        return self._positions[ranges(self._offsets[term_ids], self.lengths[term_ids])]

    def next_position(
        self, term_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``.

        If there is none, the result lies past the end of the segment.
        """
        next_keys = self._keys[
            np.searchsorted(self._keys, (term_ids << 32) + min_positions)
        ]
        return next_keys - (term_ids << 32)

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the segment-local index of the document that contains each position."""
        return np.searchsorted(self._bounds, positions, "right") - 1


def match_windows(
    postings: PostingLists, items: TokenizedTexts, window: int | None, slop: int
) -> Spans:
    """Return the item index, first and last position of each span matched by an item's windows."""
    item_lengths = np.diff(items.offsets)
    widths = item_lengths if window is None else np.minimum(item_lengths, window)
    missing_prefix_sum = lengths_to_offsets(postings.lengths[items.ids] == 0)
    spans = [(np.zeros(0, np.int64),) * 3]
    for width in np.unique(widths[widths > 0]):
        selected_items = np.flatnonzero(widths == width)
        starts = ranges(
            items.offsets[selected_items], item_lengths[selected_items] - width + 1
        )
        starts = starts[
            missing_prefix_sum[starts + width] == missing_prefix_sum[starts]
        ]
        item_idx = np.searchsorted(items.offsets, starts, "right") - 1
        phrases = items.ids[starts[:, None] + np.arange(width)]
        candidate_counts = postings.lengths[phrases].min(axis=1) * (slop + 1)
        for batch in slice_by_weight(candidate_counts, _CANDIDATE_BATCH_SIZE):
            phrase_idx, first, last = _intersect_postings(
                postings, phrases[batch], slop
            )
            spans.append(_merge_overlaps(item_idx[batch][phrase_idx], first, last))
    return _merge_overlaps(*map(np.concatenate, zip(*spans)))


def _intersect_postings(
    postings: PostingLists, phrases: np.ndarray, slop: int
) -> Spans:
    """Find all matches of equal-length phrases.

    Candidate start positions come from the rarest term and are filtered by the remaining terms.
    """
    num_phrases, width = phrases.shape
    rarity_order = np.argsort(postings.lengths[phrases], axis=1, kind="stable")
    rarest_terms = phrases[np.arange(num_phrases), rarity_order[:, 0]]
    phrase_idx = np.repeat(np.arange(num_phrases), postings.lengths[rarest_terms])
    start = postings.positions_of(rarest_terms) - rarity_order[phrase_idx, 0]
    phrase_idx = np.repeat(phrase_idx, slop + 1)
    start = (start[:, None] - np.arange(slop + 1)).ravel()
    phrase_idx = phrase_idx[start >= 0]
    start = start[start >= 0]

    for rank in range(1, width):
        offset = rarity_order[phrase_idx, rank]
        expected = start + offset
        is_match = (
            postings.next_position(phrases[phrase_idx, offset], expected)
            <= expected + slop
        )
        phrase_idx = phrase_idx[is_match]
        start = start[is_match]

    last = start + width - 1
    if slop:
        # Every term is within slop of its expected position. Also require the terms to appear in
        # order, with the first exactly at the start.
        last = start - 1
        for offset in range(width):
            last = postings.next_position(phrases[phrase_idx, offset], last + 1)
            is_match = last <= start + offset + (slop if offset else 0)
            phrase_idx = phrase_idx[is_match]
            start = start[is_match]
            last = last[is_match]
    in_same_doc = postings.document_at(start) == postings.document_at(last)
    return phrase_idx[in_same_doc], start[in_same_doc], last[in_same_doc]


def _merge_overlaps(item_idx: np.ndarray, first: np.ndarray, last: np.ndarray) -> Spans:
    starts = np.sort(item_idx << 32 | first)
    ends = np.sort(item_idx << 32 | last)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    position_mask = (1 << 32) - 1
    return (
        starts[is_span_start] >> 32,
        starts[is_span_start] & position_mask,
        ends[np.roll(is_span_start, -1)] & position_mask,
    )
