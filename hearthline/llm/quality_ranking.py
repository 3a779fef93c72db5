"""A quality classifier trained on pairwise document preferences (Bradley and Terry, 1952).

A document's strength is a weighted sum of its text features. The probability that one document is
preferred to another is the logistic function of their strength difference, so the weights are fit
by logistic regression on feature differences. Preferences determine a ranking but no intercept, so
the acceptance threshold is a quantile of the strengths across the whole corpus.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from hearthline.llm.arrays import lengths_to_offsets, row_sums, safe_ratios
from hearthline.llm.frames import add_computed_columns, to_valid_utf8
from hearthline.llm.line_counts import compute_line_counts
from hearthline.workspace import materialize_to_parquet

SCORE_AT_THRESHOLD = 0.7
SAMPLING_ROUNDS = 3
QUANTILE_STEPS = 200

# The (numerator, denominator) counts of each ratio feature.
_RATIO_FEATURES = (
    ("symbols", "words"),
    ("capitals", "letters"),
    ("digits", "chars"),
    ("punctuation", "chars"),
    ("repeat_words", "words"),
    ("new_words", "words"),
    ("stutters", "words"),
    ("words", "chars"),
    ("duplicate", "lines"),
    ("sentence", "lines"),
    ("lines", "words"),
)
FEATURE_COUNT = 2 * len(_RATIO_FEATURES) + 1

_LONG_TEXT_WORDS = 10_000
_L2_PENALTY = 1e-3
_MAX_ITERATIONS = 30
_STRENGTH_STEPS_PER_UNIT = 256
_MAX_STRENGTH = 256


class QualityThreshold(NamedTuple):
    """The minimum ``strength`` to keep a document, and the corresponding corpus ``quantile``."""

    quantile: float
    strength: float


def add_features(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add document-level ``features``: count ratios, their square roots, and scaled log length.

    Features are null if the text is null or has no words. Does not shuffle.
    """

    def quality_features(texts: pa.Array) -> dict[str, pa.Array]:
        line_counts = compute_line_counts(texts)
        totals = line_counts.per_text()
        totals["lines"] = row_sums(line_counts.counts["words"] > 0, line_counts.offsets)
        totals["punctuation"] = totals["chars"] - totals["letters"] - totals["digits"]
        ratios = [
            safe_ratios(totals[numer], totals[denom])
            for numer, denom in _RATIO_FEATURES
        ]
        log_length = safe_ratios(np.log1p(totals["words"]), math.log(_LONG_TEXT_WORDS))
        features = np.stack([*ratios, *np.sqrt(ratios), log_length], axis=1).ravel()
        null_mask = pa.array(totals["words"] == 0)
        return {
            "features": pa.FixedSizeListArray.from_arrays(
                features, FEATURE_COUNT, mask=null_mask
            )
        }

    return add_computed_columns(
        docs, to_valid_utf8(text_column), quality_features, "features array<double>"
    )


def sample_preference_pairs(
    examples: DataFrame, draws: int = SAMPLING_ROUNDS
) -> DataFrame:
    """Sample ``winner`` and ``loser`` pairs from rows with ``features`` and a ``label`` of 1 or 0.

    Each draw hashes the examples into as many buckets as the minority class has examples, then
    pairs one positive with one negative per bucket. This avoids a cross join and balances the
    classes. Rows with a null in either column, or with any other label, are ignored. Bucketing
    depends only on the features, so duplicate texts share a bucket and count once.
    """
    valid_df = examples.filter("features IS NOT NULL AND label IN (0, 1)")
    num_buckets = max(
        1,
        min(valid_df.selectExpr("count_if(label = 1)", "count_if(label = 0)").first()),
    )
    exploded_df = valid_df.select(
        "features", "label", explode(lit(list(range(draws)))).alias("draw")
    )
    sample_hash = xxhash64("draw", "features")
    return (
        exploded_df.groupBy("draw", pmod(sample_hash, lit(num_buckets)))
        .agg(
            min_by("features", when(col("label") == 1, sample_hash)).alias("winner"),
            min_by("features", when(col("label") == 0, sample_hash)).alias("loser"),
        )
        .select("winner", "loser")
        .dropna()
    )


def fit_weights(pairs: DataFrame) -> list[float]:
    """Fit weights that minimize logistic loss on ``winner - loser``. Empty input returns zeros."""
    # Also emit each pair reversed, because the regression needs both classes. The loss is unchanged.
    differences_df = pairs.selectExpr(
        "stack(2, 1, zip_with(winner, loser, (won, lost) -> won - lost),"
        " 0, zip_with(winner, loser, (won, lost) -> lost - won)) AS (label, difference)"
    )
    with materialize_to_parquet(differences_df, "preferences") as materialized:
        if not materialized.rows:
            return [0.0] * FEATURE_COUNT
        regression = LogisticRegression(
            fitIntercept=False, regParam=_L2_PENALTY, maxIter=_MAX_ITERATIONS
        )
        model = regression.fit(
            materialized.frame.withColumn("features", array_to_vector("difference"))
        )
        return model.coefficients.toArray().round(6).tolist()


def add_strength(features_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``strength``, the weighted sum of the features, or null if the features are null.

    Values are clamped to [-256, 256], well past where the logistic function saturates, and
    quantized to steps of 1/256. This bounds the size of the histogram needed for exact quantiles,
    regardless of the number of documents.
    """
    weighted_sum = sum(col("features")[i] * weight for i, weight in enumerate(weights))
    clamped = greatest(least(weighted_sum, lit(_MAX_STRENGTH)), lit(-_MAX_STRENGTH))
    quantized = floor(clamped * _STRENGTH_STEPS_PER_UNIT) / _STRENGTH_STEPS_PER_UNIT
    return features_df.withColumn(
        "strength", when(col("features").isNotNull(), quantized)
    )


def compute_threshold(
    ranked_df: DataFrame, quantile: float | None = None
) -> QualityThreshold:
    """Compute the threshold at a quantile of ``strength``. Rows equal to the threshold are kept.

    Args:
        ranked_df: The whole corpus. Null strengths are ignored, and duplicate rows are counted.
        quantile: The fraction to reject. By default it is tuned in steps of 0.5% to minimize
            classification errors against the non-null values of ``label``; ties resolve to the
            middle candidate. Without labels, nothing is rejected.
    """
    label = col("label") if quantile is None else lit(None)
    histogram = (
        ranked_df.filter("strength IS NOT NULL")
        .groupBy("strength")
        .agg(count("*"), count_if(label == 1), count_if(label == 0))
        .toArrow()
        .sort_by("strength")
    )
    strengths, row_counts, positives, negatives = (
        column.to_numpy() for column in histogram.columns
    )
    quantiles = (
        np.linspace(0, 1, QUANTILE_STEPS + 1)
        if quantile is None
        else np.array([quantile])
    )
    cutoff_bins = np.searchsorted(
        np.cumsum(row_counts), np.round(quantiles * row_counts.sum()), "right"
    )
    errors = (
        lengths_to_offsets(positives)[cutoff_bins]
        + negatives.sum()
        - lengths_to_offsets(negatives)[cutoff_bins]
    )
    best_indices = np.flatnonzero(errors == errors.min())
    selected_idx = best_indices[len(best_indices) // 2] if negatives.any() else 0
    thresholds = np.append(strengths, strengths.max(initial=0) + 1)
    return QualityThreshold(
        float(quantiles[selected_idx]), float(thresholds[cutoff_bins[selected_idx]])
    )


def apply_threshold(ranked_df: DataFrame, threshold: QualityThreshold) -> DataFrame:
    """Add a ``score`` in [0, 1] that increases with strength, and ``predicted`` (1 if kept).

    The score equals ``SCORE_AT_THRESHOLD`` at the threshold. A text with no words scores 0 and is
    rejected. Identical texts get identical scores, and empty input produces empty output.
    """
    reject_weight = (1 - SCORE_AT_THRESHOLD) * exp(
        lit(threshold.strength) - col("strength")
    )
    score = coalesce(
        SCORE_AT_THRESHOLD / (SCORE_AT_THRESHOLD + reject_weight), lit(0.0)
    )
    return ranked_df.withColumns(
        {"score": score, "predicted": (score >= SCORE_AT_THRESHOLD).cast("int")}
    )
