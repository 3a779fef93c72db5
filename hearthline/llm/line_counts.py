"""Per-line counts for a batch of texts, from which the quality operators derive features.

Lines are split on ``\\n`` and words on ASCII whitespace. Characters are counted as code points.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthline.llm.arrays import (
    IDENTITY_TABLE,
    to_code_points,
    offsets_to_row_indices,
    row_sums,
    split_words,
)

_CHARACTER_CLASSES = {
    "symbols": "#*$%&|<>".__contains__,
    "letters": str.isalpha,
    "capitals": str.isupper,
    "digits": str.isdigit,
}
_SENTENCE_TERMINATORS = [ord(char) for char in ".!?…。！？\"'”’»)"]


class LineCounts(NamedTuple):
    """Ragged arrays with one element per line of each text.

    ``counts`` has the following keys:

    - ``words``, ``chars``: the number of words and of characters in those words
    - ``symbols``, ``letters``, ``capitals``, ``digits``: those characters counted by class
    - ``repeat_words``: words in a word trigram that occurs more than once in the text
    - ``new_words``: words that occur for the first time in the text
    - ``stutters``: words equal to the preceding word
    - ``duplicate``: 1 if the line has at least one word and equals an earlier line of the text
    - ``sentence``: 1 if the line ends with a sentence terminator
    """

    lines: pa.Array
    offsets: np.ndarray
    counts: dict[str, np.ndarray]

    def per_text(self) -> dict[str, np.ndarray]:
        """Sum the counts over each text's lines."""
        return {
            name: row_sums(values, self.offsets) for name, values in self.counts.items()
        }


def compute_line_counts(texts: pa.Array) -> LineCounts:
    """Compute the counts for every line of each text. A null text is treated as one empty line."""
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_text.values
    line_offsets = lines_by_text.offsets.to_numpy()
    words = split_words(lines, IDENTITY_TABLE)
    words_per_line = np.diff(words.offsets)

    code_points, vocab_offsets = to_code_points(words.vocabulary)
    encoded_chars = pa.array(code_points).dictionary_encode()
    unique_chars = [
        chr(code_point) for code_point in encoded_chars.dictionary.to_pylist()
    ]
    vocab_stats = {"chars": np.diff(vocab_offsets)} | {
        name: row_sums(
            np.fromiter(map(predicate, unique_chars), bool)[
                encoded_chars.indices.to_numpy()
            ],
            vocab_offsets,
        )
        for name, predicate in _CHARACTER_CLASSES.items()
    }
    word_stats = {name: values[words.ids] for name, values in vocab_stats.items()}

    # Assign word ids per text so that trigrams never match across texts.
    text_word_ids = _factorize_pairs(
        offsets_to_row_indices(words.offsets[line_offsets]), words.ids
    )
    trigram_ids = _factorize_pairs(
        _factorize_pairs(text_word_ids[:-2], text_word_ids[1:-1]), text_word_ids[2:]
    )
    repeat_starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    word_stats["repeat_words"] = np.zeros(len(text_word_ids), bool)
    word_stats["repeat_words"][repeat_starts[:, None] + np.arange(3)] = True
    word_stats["new_words"] = _is_first_occurrence(text_word_ids)
    word_stats["stutters"] = np.diff(text_word_ids, prepend=-1) == 0

    counts = {
        name: row_sums(values, words.offsets) for name, values in word_stats.items()
    }
    line_ids = _factorize_pairs(
        offsets_to_row_indices(line_offsets),
        lines.dictionary_encode().indices.to_numpy(),
    )
    last_code_points = code_points[
        vocab_offsets[words.ids[words.offsets[1:][words_per_line > 0] - 1] + 1] - 1
    ]
    ends_sentence = np.zeros(len(lines), bool)
    ends_sentence[words_per_line > 0] = np.isin(last_code_points, _SENTENCE_TERMINATORS)
    is_duplicate = (words_per_line > 0) & ~_is_first_occurrence(line_ids)
    counts |= {
        "words": words_per_line,
        "duplicate": is_duplicate,
        "sentence": ends_sentence,
    }
    return LineCounts(lines, line_offsets, counts)


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign an id to each distinct pair of 31-bit integers, in order of first appearance."""
    pair_keys = pa.array(left.astype(np.int64) * (right.max(initial=0) + 1) + right)
    return pair_keys.dictionary_encode().indices.to_numpy()


def _is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0
