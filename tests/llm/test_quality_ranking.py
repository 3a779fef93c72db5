import numpy as np
import pytest
from pyspark.sql.functions import col, get, lit, when

from hearthline.llm.quality_ranking import (
    QualityThreshold,
    add_features,
    add_strength,
    apply_threshold,
    compute_threshold,
    fit_weights,
    sample_preference_pairs,
)
from hearthline.sources.literals import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_prose,
)
from tests.support import collect_sorted_rows


def classify(examples_df):
    ranked_df = add_strength(
        examples_df, fit_weights(sample_preference_pairs(examples_df))
    )
    return apply_threshold(ranked_df, compute_threshold(ranked_df))


def test_recovers_true_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    first, second = rng.random((2, 20_000, 3))
    first_wins = rng.random(20_000) < 1 / (1 + np.exp((second - first) @ true_weights))
    rows = (
        (a, b) if a_wins else (b, a) for a, b, a_wins in zip(first, second, first_wins)
    )
    pairs_df = create_literal_df(
        spark, rows, "winner array<double>, loser array<double>"
    )
    assert fit_weights(pairs_df) == pytest.approx(true_weights, abs=0.12)


def test_pairs_scale_with_minority_class_and_have_opposite_labels(spark):
    examples_df = spark.range(3000).selectExpr(
        "array(double(id)) AS features", "int(id >= 100) AS label"
    )
    pairs = collect_sorted_rows(sample_preference_pairs(examples_df, draws=2))
    assert 100 < len(pairs) <= 200 and all(
        winner >= 100 > loser for [winner], [loser] in pairs
    )


@pytest.mark.parametrize("shouting", [0, 1])
def test_predictions_follow_training_labels(spark, shouting):
    texts = [
        generate_prose(n, 60 + n).upper() if n % 4 == 0 else generate_prose(n, 60 + n)
        for n in range(80)
    ]
    true_labels = [shouting if n % 4 == 0 else 1 - shouting for n in range(80)]
    label = when(
        col("doc_id") % 7 > 0, get(lit(true_labels), col("doc_id").cast("int"))
    )
    predicted = collect_by_doc_id(
        classify(add_features(documents(spark, texts)).withColumn("label", label)),
        "predicted",
    )
    assert np.mean(np.equal(predicted, true_labels)) >= 0.95


def test_explicit_quantile_threshold_is_exact_and_keeps_ties(spark):
    strengths = [None, 1.0, 2.0, 3.0, 3.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0]
    ranked_df = create_literal_df(
        spark, enumerate(strengths), "doc_id bigint, strength double"
    )
    assert [
        compute_threshold(ranked_df, quantile).strength
        for quantile in (0, 0.1, 0.3, 0.5, 1)
    ] == [1, 2, 3, 4, 9]
    scored_df = apply_threshold(ranked_df, QualityThreshold(0.3, 3.0))
    assert collect_by_doc_id(scored_df, "predicted") == [0] * 3 + [1] * 8
    scores = collect_by_doc_id(scored_df, "score")
    assert (
        scores == sorted(scores)
        and (scores[0], scores[3]) == (0, 0.7)
        and scores[-1] < 1
    )


@pytest.mark.parametrize("label", [None, 0, 1])
def test_handles_edge_case_rows_without_preference_pairs(spark, label):
    texts = [*EDGE_CASE_TEXTS, "same", "same", generate_prose(0, 200_000)]
    docs = documents(spark, texts).withColumns(
        {"features": lit("old"), "score": lit("old")}
    )
    scored_df = classify(add_features(docs).withColumn("label", lit(label).cast("int")))
    assert collect_by_doc_id(scored_df, "predicted") == [0] * 3 + [int(label != 0)] * 8


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(
            classify(add_features(documents(spark, [])).withColumn("label", lit(1)))
        )
        == []
    )
