"""NumPy and Arrow helpers for processing a batch of texts within a task.

A ragged array is stored as ``values`` and ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Byte translation tables applied before splitting text on ASCII whitespace.
IDENTITY_TABLE = bytes(range(256))
LOWERCASE_TABLE = IDENTITY_TABLE.lower()
LOWERCASE_NO_PUNCTUATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in LOWERCASE_TABLE
)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, dictionary-encoded as indices into ``vocabulary``."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Apply a byte translation table and split on whitespace. Null texts yield no words."""
    data, offsets = to_utf8_bytes(texts)
    tokens = pc.ascii_split_whitespace(
        to_string_array(data.translate(translation_table), offsets)
    )
    is_non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_non_empty).dictionary_encode()
    return TokenizedTexts(
        words.indices.to_numpy().astype(np.int64),
        lengths_to_offsets(is_non_empty)[tokens.offsets.to_numpy()],
        words.dictionary,
    )


def to_utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and row offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(binary):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and row offsets. Nulls are treated as empty."""
    code_points = np.frombuffer(
        to_utf8_bytes(texts)[0].decode().encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )


def to_string_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets; the inverse of ``to_utf8_bytes``."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def to_list_array(
    values: np.ndarray, offsets: np.ndarray, null_mask: pa.Array | None = None
) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged integer or boolean array."""
    return np.diff(lengths_to_offsets(values)[offsets])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def safe_ratios(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    """Divide counts element-wise, capping ratios at 1 and treating 0/0 as 0."""
    return np.minimum(numerators / np.maximum(denominators, 1), 1.0)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield row slices with total weight up to ``max_weight``. Oversized rows get their own."""
    cum_weights = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(cum_weights, cum_weights[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop
