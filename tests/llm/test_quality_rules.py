import itertools
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from hearthline.llm.chain_crf import UNLABELLED, ChainCrf
from hearthline.llm.corpus import read_documents
from hearthline.llm.line_counts import compute_line_counts
from hearthline.llm.quality_rules import apply_quality_rules, train_line_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_words,
    generate_prose,
)

OFFSETS = np.array([0, 0, 1, 6, 9, 9])


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return train_line_model(read_documents(spark, data_dir))


def make_random_crf(seed):
    rng = np.random.default_rng(seed)
    return rng.normal(size=7), rng.normal(size=(OFFSETS[-1], 3))


def compute_path_scores(parameters, features):
    weights = parameters[:3]
    transitions = parameters[3:].reshape(2, 2)
    return {
        path: features @ weights @ path
        + sum(transitions[step] for step in itertools.pairwise(path))
        for path in itertools.product((0, 1), repeat=len(features))
    }


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_matches_brute_force(seed):
    parameters, features = make_random_crf(seed)
    scores = [
        compute_path_scores(parameters, features[a:b])
        for a, b in itertools.pairwise(OFFSETS)
    ]
    decoded = ChainCrf(parameters[:3], parameters[3:].reshape(2, 2)).decode(
        features, OFFSETS
    )
    assert decoded.tolist() == [
        label for paths in scores for label in max(paths, key=paths.get)
    ]


def test_gradient_matches_finite_differences():
    parameters, features = make_random_crf(0)
    labels = np.array([1, 0, UNLABELLED, 1, 1, UNLABELLED, 0, 0, 1])

    def log_likelihood(theta):
        total = 0
        for a, b in itertools.pairwise(OFFSETS):
            scores = compute_path_scores(theta, features[a:b])
            allowed_scores = [
                s for path, s in scores.items() if not (labels[a:b] + path == 1).any()
            ]
            total += np.logaddexp.reduce(allowed_scores) - np.logaddexp.reduce(
                list(scores.values())
            )
        return total

    numerical_gradient = [
        (log_likelihood(parameters + d) - log_likelihood(parameters - d)) / 2e-6
        for d in 1e-6 * np.eye(7)
    ]
    crf = ChainCrf(parameters[:3], parameters[3:].reshape(2, 2))
    assert crf.gradient(features, labels, OFFSETS) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("ab é#😀  \n\n\t\r ", max_size=60), min_size=1, max_size=4
    )
)
def test_line_counts_match_reference_implementation(texts):
    totals = compute_line_counts(pa.array(texts, pa.string())).per_text()
    for row_index, text in enumerate(text or "" for text in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        lines = [line for line in text.split("\n") if line.strip(" \t\r")]
        expected = {
            "words": len(words),
            "chars": sum(map(len, words)),
            "symbols": text.count("#"),
            "duplicate": len(lines) - len(set(lines)),
            "repeat_words": len(
                {
                    i + offset
                    for i, trigram in enumerate(trigrams)
                    if trigram_counts[trigram] > 1
                    for offset in range(3)
                }
            ),
        }
        assert {name: totals[name][row_index] for name in expected} == expected


def test_filters_documents_by_content_ratio(spark, model):
    # Synthetic boilerplate lines, deliberately low quality.
    menu = " | ".join(generate_words(2, 20))
    long_menu = " | ".join(generate_words(3, 200))
    texts = [
        f"{menu}\n\n{generate_prose(1, 96)}",
        f"{long_menu}\n{generate_prose(1, 96)}",
        generate_prose(1, 96).upper(),
        " ".join(generate_words(4, 80)),
        generate_prose(5, 96, line_words=3),
        generate_prose(6, 200_000),
    ]
    result = (
        apply_quality_rules(documents(spark, texts), model).toArrow().sort_by("doc_id")
    )
    assert result["kept"].to_pylist() == [True, False, False, True, True, True]
    assert not any(result["base_failed"].to_pylist())
    assert result["line_is_content"][0].as_py() == [False, False] + [True] * 8
    assert result["content_text"][0].as_py() == generate_prose(1, 96)


def test_word_count_and_repetition_rules_at_boundary_values(spark, model):
    repeated_words = generate_words(1, 15) * 2
    texts = [
        generate_words(0, 49),
        generate_words(0, 50),
        repeated_words + generate_words(2, 29),
        repeated_words + generate_words(2, 30),
    ]
    result_df = apply_quality_rules(
        documents(spark, [" ".join(words) for words in texts]), model
    )
    assert collect_by_doc_id(result_df, "base_failed") == [True, False, True, False]


@pytest.mark.parametrize("texts", [[], [None], EDGE_CASE_TEXTS * 2])
def test_training_and_rules_handle_edge_case_and_empty_input(spark, texts):
    docs = documents(spark, texts, [None] * len(texts)).withColumn("kept", lit("old"))
    assert collect_by_doc_id(
        apply_quality_rules(docs, train_line_model(docs)), "kept"
    ) == [False] * len(texts)
