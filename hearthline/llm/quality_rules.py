"""Quality filters: word count, repetition, and a content ratio based on sequence labelling.

A conditional random field (CRF) labels each line that contains a word as content or boilerplate.
It is weakly supervised on the corpus itself: seed rules label the unambiguous lines, and the CRF
learns from them the defect weights and neighboring-line transitions used to label the rest.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, get, lit, split, xxhash64

from hearthline.functions.names import quoted
from hearthline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    ranges,
    row_sums,
    safe_ratios,
)
from hearthline.llm.chain_crf import UNLABELLED, ChainCrf, fit_chain_crf
from hearthline.llm.frames import (
    add_computed_columns,
    limit_arrow_batch_size,
    chunks,
    to_valid_utf8,
)
from hearthline.llm.line_counts import LineCounts, compute_line_counts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT_RATIO = 0.5
MAX_TRAINING_CHAINS = 3000
TRAINING_CHAIN_LINES = 24

# Each defect is a ratio, scaled so that its feature saturates at 1 at the threshold given here.
_DEFECT_THRESHOLDS = {
    "symbols": 0.4,
    "capitals": 0.7,
    "non_letters": 0.5,
    "repeats": 0.8,
    "stutters": 0.4,
    "duplicate": 1.0,
    "notice": 1.0,
}
FEATURES = ("bias", "fragment", *_DEFECT_THRESHOLDS, "worst_defect")
# The prior penalizes a defect type even if it never occurs in isolation in the training sample.
_PRIOR_WEIGHTS = {"bias": 3.0, "worst_defect": -7.0}

_BOILERPLATE_PATTERN = (
    "(?i)all rights reserved|copyright|©|licensed under|privacy policy|terms of (use|service)"
    "|cookie (policy|settings)|uses cookies|enable javascript|click here|subscribe to|lorem ipsum"
)
_MAX_BOILERPLATE_WORDS = 30
_MIN_SENTENCE_WORDS = 8
_MIN_WORDS_FOR_RATIOS = 4

_OUTPUT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, base_failed boolean, kept boolean, content_share double,"
    " line_is_content array<boolean>"
)


def train_line_model(
    docs: DataFrame,
    max_chains: int = MAX_TRAINING_CHAINS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ChainCrf:
    """Fit the CRF to seed labels on a bounded, deterministic sample.

    The documents with the ``max_chains`` lowest id hashes are split into chains of up to
    ``TRAINING_CHAIN_LINES`` lines, and at most ``max_chains`` chains are used. Empty input yields
    a model that classifies each line by its worst defect only.
    """
    limit_arrow_batch_size(docs.sparkSession)
    id_hash = xxhash64(quoted(id_column))
    sampled_hashes_df = (
        docs.select(id_hash.alias("draw")).orderBy("draw").limit(max_chains)
    )
    max_sampled_hash = sampled_hashes_df.agg(F.max("draw")).first()[0]
    chains = (
        docs.filter(id_hash <= lit(max_sampled_hash))
        .select(to_valid_utf8(text_column).alias("text"))
        .mapInArrow(
            _build_training_chains, "features array<double>, labels array<bigint>"
        )
        .orderBy(xxhash64("features"))
        .limit(max_chains)
        .toArrow()
    )
    return fit_chain_crf(
        pc.list_flatten(chains["features"]).to_numpy().reshape(-1, len(FEATURES)),
        pc.list_flatten(chains["labels"]).to_numpy(),
        lengths_to_offsets(pc.list_value_length(chains["labels"]).to_numpy()),
        np.array([_PRIOR_WEIGHTS.get(name, 0.0) for name in FEATURES]),
    )


def apply_quality_rules(
    docs: DataFrame,
    model: ChainCrf,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    min_content_ratio: float = MIN_CONTENT_RATIO,
    text_column: str = "text",
) -> DataFrame:
    """Add counts, line labels and the filter result for each document, without a shuffle.

    Adds the totals from ``line_counts`` as ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``, plus:

    - ``base_failed``: the text has too few words, or too many words in repeated windows
    - ``line_is_content``: one label per line, false for lines with no words
    - ``content_text``: the text with only its content lines
    - ``content_share``: the fraction of word characters that are in content lines
    - ``kept``: not ``base_failed``, and ``content_share`` is at least ``min_content_ratio``

    A null or empty text has all-zero counts and is rejected. Ties between labellings resolve to
    content. Each row is evaluated independently and without truncation, and empty input produces
    empty output.
    """

    def label_lines(texts: pa.Array) -> dict:
        line_counts = compute_line_counts(texts)
        totals = line_counts.per_text()
        labels = line_counts.counts["words"] > 0
        features, chain_offsets = _extract_line_features(line_counts)
        labels[labels.copy()] = model.decode(features, chain_offsets)
        content_chars = row_sums(
            line_counts.counts["chars"] * labels, line_counts.offsets
        )
        content_ratio = safe_ratios(content_chars, totals["chars"])
        base_failed = (totals["words"] < min_words) | (
            100 * totals["repeat_words"] > max_repeat_percent * totals["words"]
        )
        return {
            "n_words": totals["words"],
            "word_chars": totals["chars"],
            "n_symbols": totals["symbols"],
            "n_dup_lines": totals["duplicate"],
            "n_repeat_words": totals["repeat_words"],
            "base_failed": base_failed,
            "kept": ~base_failed & (content_ratio >= min_content_ratio),
            "content_share": content_ratio,
            "line_is_content": to_list_array(labels, line_counts.offsets),
        }

    content_lines = F.filter(
        split(to_valid_utf8(text_column), "\n"), lambda _, i: get("line_is_content", i)
    )
    labelled_df = add_computed_columns(
        docs, to_valid_utf8(text_column), label_lines, _OUTPUT_SCHEMA
    )
    return labelled_df.withColumn("content_text", array_join(content_lines, "\n"))


def _extract_line_features(line_counts: LineCounts) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``FEATURES`` matrix for lines that contain a word, and each text's chain offsets."""
    counts = line_counts.counts
    words = counts["words"]
    # Ratios over only one or two words are noisy, so they are down-weighted.
    damping = safe_ratios(words, _MIN_WORDS_FOR_RATIOS)
    has_notice = pc.match_substring_regex(
        line_counts.lines, _BOILERPLATE_PATTERN
    ).to_numpy(False)
    features = {
        "bias": np.ones(len(words)),
        "fragment": ~counts["sentence"] * (1 - safe_ratios(words, _MIN_SENTENCE_WORDS)),
        "symbols": damping * safe_ratios(counts["symbols"], words),
        "capitals": damping * safe_ratios(counts["capitals"], counts["letters"]),
        "non_letters": damping
        * safe_ratios(counts["chars"] - counts["letters"], counts["chars"]),
        "repeats": safe_ratios(counts["repeat_words"], words),
        "stutters": damping * safe_ratios(counts["stutters"], words),
        "duplicate": counts["duplicate"],
        "notice": has_notice & (words <= _MAX_BOILERPLATE_WORDS),
    }
    defects = {
        name: np.minimum(features[name] / threshold, 1)
        for name, threshold in _DEFECT_THRESHOLDS.items()
    }
    features |= {**defects, "worst_defect": np.max(list(defects.values()), axis=0)}
    matrix = np.stack([features[name] for name in FEATURES], axis=1)
    return matrix[words > 0], lengths_to_offsets(words > 0)[line_counts.offsets]


def _assign_seed_labels(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Label unambiguous lines with heuristics and leave the rest ``UNLABELLED``.

    A line with a saturated defect, or a fragment between two fragments, is boilerplate (0). A
    non-fragment line with no significant defect is content (1).
    """
    worst_defect = features[:, -1]
    is_fragment = features[:, 1] > 0.5
    is_boundary = np.zeros(len(features) + 1, bool)
    is_boundary[offsets] = True
    in_fragment_run = (
        is_fragment
        & np.roll(is_fragment, 1)
        & np.roll(is_fragment, -1)
        & ~is_boundary[:-1]
        & ~is_boundary[1:]
    )
    return np.select(
        [
            (worst_defect >= 1) | in_fragment_run,
            (worst_defect < 0.5) & (features[:, 1] == 0),
        ],
        [0, 1],
        UNLABELLED,
    )


def _build_training_chains(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch["text"]):
            features, offsets = _extract_line_features(
                compute_line_counts(batch["text"][chunk])
            )
            line_indices = ranges(np.zeros_like(offsets[1:]), np.diff(offsets))
            chain_offsets = np.append(
                np.flatnonzero(line_indices % TRAINING_CHAIN_LINES == 0),
                len(line_indices),
            )
            chains = {
                "features": to_list_array(
                    features.ravel(), chain_offsets * len(FEATURES)
                ),
                "labels": to_list_array(
                    _assign_seed_labels(features, offsets), chain_offsets
                ),
            }
            yield pa.record_batch(chains)
