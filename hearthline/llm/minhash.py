"""Shingle hashing, b-bit MinHash signatures, and multi-index hashing keys for those signatures.

Signatures follow Li and Koenig, "b-Bit Minwise Hashing" (2010), with b = 16. For two sets with
Jaccard similarity J, the expected fraction of differing signature symbols is 1 - J. The index
follows Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

import math
from dataclasses import dataclass
from itertools import combinations, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, size, zip_with

from hearthline.llm.arrays import (
    LOWERCASE_TABLE,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    split_words,
)

MAX_FALSE_NEGATIVE_RATE = 5e-6

_MAX_SYMBOLS = 128
_MAX_CHUNK_SYMBOLS = 8

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing layout for signatures of ``chunks * chunk_symbols`` symbols.

    If two signatures differ in at most ``radius`` symbols, then by the pigeonhole principle at
    least one chunk has at most ``chunk_errors`` mismatches. Each key hashes one chunk with
    ``chunk_errors`` symbols omitted. All combinations are enumerated, so such a pair is guaranteed
    to share a key.
    """

    chunks: int
    chunk_symbols: int
    chunk_errors: int = 1

    @classmethod
    def for_similarity(
        cls,
        similarity_percent: int,
        max_false_negative_rate: float = MAX_FALSE_NEGATIVE_RATE,
    ) -> Self:
        """Return the most selective layout within the false negative limit at this similarity."""
        for chunk_symbols in range(_MAX_CHUNK_SYMBOLS, 1, -1):
            for chunks in range(1, _MAX_SYMBOLS // chunk_symbols + 1):
                if (index := cls(chunks, chunk_symbols)).miss_chance(
                    similarity_percent
                ) <= max_false_negative_rate:
                    return index
        raise ValueError(
            f"No signature of {_MAX_SYMBOLS} symbols suits a similarity of {similarity_percent}%"
        )

    @property
    def symbols(self) -> int:
        """The signature length in symbols."""
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_chance(self, similarity_percent: int) -> float:
        """Return the probability that a pair with exactly this similarity is outside the radius."""
        match_prob = similarity_percent / 100
        return sum(
            math.comb(self.symbols, mismatches)
            * (1 - match_prob) ** mismatches
            * match_prob ** (self.symbols - mismatches)
            for mismatches in range(self.radius + 1, self.symbols + 1)
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of 64-bit bucket keys for each row of the signature matrix."""
        position_salts = np.arange(self.symbols, dtype=np.uint64) << np.uint64(16)
        symbol_hashes = _mix_hash(
            position_salts + signatures.astype(np.uint16) + _GOLDEN_GAMMA
        )
        symbol_hashes = symbol_hashes.reshape(
            len(signatures), self.chunks, self.chunk_symbols
        )
        subsets = combinations(
            range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
        )
        keys = [symbol_hashes[:, :, list(subset)].sum(axis=2) for subset in subsets]
        return np.concatenate(keys, axis=1).astype(np.int64)


def hamming_distance(left_column: str, right_column: str) -> Column:
    """Return the number of positions at which two signature columns differ."""
    return size(
        array_remove(zip_with(left_column, right_column, lambda a, b: a == b), True)
    )


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    A shingle is ``shingle_words`` consecutive words. Texts are split on ASCII whitespace, and ASCII
    letters are lowercased. A text with fewer words yields a single shingle, and a null text or one
    with no words yields the empty set.
    """
    words = split_words(texts, LOWERCASE_TABLE)
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )

    # Zero-pad each text so that a short text's single shingle cannot extend into the next text.
    padded = np.insert(
        word_hashes[words.ids], np.repeat(words.offsets[1:], shingle_words), 0
    )
    window_hashes = padded[: len(padded) - shingle_words + 1]
    for shift in range(1, shingle_words):
        window_hashes = (
            _mix_hash(window_hashes) + padded[shift : shift + len(window_hashes)]
        )
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = words.offsets[:-1] + shingle_words * np.arange(len(texts))
    hashes = _mix_hash(window_hashes[ranges(starts, shingle_counts)]).view(np.int64)
    offsets = lengths_to_offsets(shingle_counts)

    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = run_start_mask(hashes)
    is_first[offsets[:-1][shingle_counts > 0]] = True
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, num_symbols: int
) -> np.ndarray:
    """Return one row of 16-bit MinHash symbols per set. Empty sets get all zeros."""
    is_nonempty = np.diff(offsets) > 0
    signatures = np.zeros((len(is_nonempty), num_symbols), np.int16)
    if is_nonempty.any():
        unsigned_hashes = hashes.view(np.uint64)
        starts = offsets[:-1][is_nonempty]
        multipliers = _mix_hash(
            np.arange(1, num_symbols + 1, dtype=np.uint64) * _GOLDEN_GAMMA
        ) | np.uint64(1)
        min_hashes = [
            np.minimum.reduceat(unsigned_hashes * multiplier, starts)
            for multiplier in multipliers
        ]
        signatures[is_nonempty] = _mix_hash(np.stack(min_hashes, axis=1)).astype(
            np.int16
        )
    return signatures


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> np.uint64(27)) * _MIX_MULTIPLIERS[1]
    return values ^ values >> np.uint64(31)
