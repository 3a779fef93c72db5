"""Suffix array search for all occurrences of many short patterns in one text.

Texts and patterns are arrays of positive symbols; 0 is reserved for padding past the end.
"""

import numpy as np

from hearthline.llm.arrays import ranges, run_start_mask

_KEY_BITS = 62


def find_all_occurrences(
    text: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pattern index and start position of every occurrence, ordered by pattern.

    The suffixes that start with a pattern form a contiguous range of the suffix array. Binary
    search finds it, first on a prefix packed into one integer, then symbol by symbol for the few
    longer patterns.

    Args:
        text: The symbols to search.
        patterns: One non-empty pattern per row, padded with 0.
    """
    max_length = patterns.shape[1]
    text, patterns, symbol_bits = _remap_alphabet(text, patterns)
    prefix_keys, prefix_length = _pack_prefixes(text, symbol_bits, max_length)
    suffixes = _sort_suffixes(prefix_keys, prefix_length, max_length)

    place_values = 1 << symbol_bits * np.arange(prefix_length)[::-1]
    lower_keys = patterns[:, :prefix_length] @ place_values
    upper_keys = (
        lower_keys
        + place_values[np.count_nonzero(patterns[:, :prefix_length], axis=1) - 1]
    )
    low, high = np.searchsorted(prefix_keys[suffixes], [lower_keys, upper_keys])

    padded = np.pad(text, (0, max_length))
    active = np.arange(len(patterns))
    for column in range(prefix_length, max_length):
        active = active[(low[active] < high[active]) & (patterns[active, column] > 0)]
        targets = patterns[active, column]
        shifted = padded[column:]
        low[active] = _lower_bound(
            targets, shifted, suffixes, low[active], high[active]
        )
        high[active] = _lower_bound(
            targets + 1, shifted, suffixes, low[active], high[active]
        )
    match_counts = high - low
    return (
        np.repeat(np.arange(len(patterns)), match_counts),
        suffixes[ranges(low, match_counts)],
    )


def _remap_alphabet(
    text: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the text and patterns remapped to dense symbol ids, and the bits per symbol.

    All symbols that do not occur in the text map to a single id.
    """
    alphabet = np.flatnonzero(np.bincount(np.append(text, 0)))
    symbol_ids = np.full(alphabet[-1] + 2, len(alphabet), np.int32)
    symbol_ids[alphabet] = np.arange(len(alphabet))
    return (
        symbol_ids[text],
        symbol_ids.take(patterns, mode="clip"),
        len(alphabet).bit_length(),
    )


def _pack_prefixes(
    text: np.ndarray, symbol_bits: int, max_length: int
) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into an integer key; return the keys and prefix length."""
    prefix_keys = text.astype(np.int64)
    prefix_length = 1
    while 2 * prefix_length <= min(max_length, _KEY_BITS // symbol_bits):
        doubled = prefix_keys << prefix_length * symbol_bits
        doubled[:-prefix_length] |= prefix_keys[prefix_length:]
        prefix_keys = doubled
        prefix_length = 2 * prefix_length
    return prefix_keys, prefix_length


def _sort_suffixes(
    prefix_keys: np.ndarray, prefix_length: int, max_length: int
) -> np.ndarray:
    """Return suffix start positions, sorted by at least their first ``max_length`` symbols.

    Uses prefix doubling: each round re-sorts only the suffixes that are still tied, by the rank of
    what follows their common prefix (Larsson and Sadakane, "Faster Suffix Sorting", 2007).
    """
    suffixes = np.argsort(prefix_keys)
    is_run_start = run_start_mask(prefix_keys[suffixes])
    while prefix_length < max_length and not is_run_start.all():
        ranks = np.zeros(len(prefix_keys) + prefix_length, np.int64)
        ranks[suffixes] = np.cumsum(is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        starts = suffixes[tied]
        sort_keys = ranks[starts] << 32 | ranks[starts + prefix_length]
        order = np.argsort(sort_keys)
        suffixes[tied], is_run_start[tied] = starts[order], run_start_mask(
            sort_keys[order]
        )
        prefix_length *= 2
    return suffixes


def _lower_bound(
    targets: np.ndarray,
    text: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        is_less = text[suffixes[mid]] < targets[active]
        low[active[is_less]] = mid[is_less] + 1
        high[active[~is_less]] = mid[~is_less]
    return low
