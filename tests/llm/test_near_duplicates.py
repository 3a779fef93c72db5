import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from hearthline.llm.minhash import (
    MAX_FALSE_NEGATIVE_RATE,
    MultiIndex,
    hash_shingles,
    compute_signatures,
)
from hearthline.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.support import documents, generate_words, generate_prose
from tests.support import collect_sorted_rows


def brute_force_clusters(texts, shingle_size):
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in (text.split() for text in texts)
    ]
    labels = list(range(len(shingles)))
    for a, b in combinations(range(len(shingles)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


@pytest.mark.parametrize(
    "index", [MultiIndex(20, 5), MultiIndex(6, 4, 0), MultiIndex(5, 6, 2)]
)
def test_signatures_within_hamming_radius_always_share_a_key(index):
    rng = np.random.default_rng(0)
    signatures = rng.integers(-1000, 1000, (500, index.symbols), np.int16)
    # Worst case: all chunks but one exceed the per-chunk error limit by one.
    errors = np.full((500, index.chunks), index.chunk_errors + 1)
    permutations = rng.random((500, index.chunks, index.chunk_symbols)).argsort(axis=2)

    def has_shared_key():
        perturbed = signatures + (permutations < errors[:, :, None]).reshape(500, -1)
        return (index.keys(signatures) == index.keys(perturbed)).any(axis=1)

    assert not has_shared_key().any()
    errors[np.arange(500), rng.integers(0, index.chunks, 500)] -= 1
    assert errors[0].sum() == index.radius and has_shared_key().all()


def test_signature_distances_are_binomial():
    index = MultiIndex.for_similarity(80)
    assert index.miss_chance(80) <= MAX_FALSE_NEGATIVE_RATE
    texts = [
        " ".join(f"{n}:{i}" for i in range(start, start + 45))
        for n in range(3000)
        for start in (0, 5)
    ]
    signatures = compute_signatures(*hash_shingles(pa.array(texts), 1), index.symbols)
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * index.symbols, rel=0.02)
    assert distances.var() == pytest.approx(0.16 * index.symbols, rel=0.1)


@pytest.mark.parametrize("tile_shingles", [4000, 500_000])
def test_clusters_near_threshold_match_brute_force(spark, tile_shingles):
    rng, texts = random.Random(tile_shingles), []
    for seed in range(3):
        # Variants substitute words at a small shared set of positions, so no shingle is unique to one.
        base_words, substitutes = generate_words(seed, 130), generate_words(
            100 + seed, 130
        )
        for _ in range(90):
            changed_positions = rng.sample(range(5, 125, 6), rng.randint(3, 8))
            texts.append(
                [
                    substitutes[i] if i in changed_positions else word
                    for i, word in enumerate(base_words)
                ]
            )
    chain_words = generate_words(7, 400)
    shared_prefix = generate_words(8, 60)
    texts += [chain_words[start : start + 100] for start in range(0, 300, 9)]
    texts += [shared_prefix + generate_words(200 + n, 4 + n) for n in range(40)]
    texts = [" ".join(words) for words in rng.sample(texts, len(texts))]

    expected = brute_force_clusters(texts, 4)
    assert 30 < sum(is_representative for *_, is_representative in expected) < 300
    groups_df = group_near_duplicates(
        documents(spark, texts), 4, tile_shingles=tile_shingles
    )
    assert collect_sorted_rows(groups_df.drop("row_key")) == expected


def test_threshold_is_inclusive_and_edge_case_texts_are_handled(spark):
    words = generate_words(1, 104)
    other_words = generate_words(2, 104)
    long_text = generate_prose(3, 200_000)
    boundary_texts = [
        " ".join(part) for part in (words, words[:84], other_words, other_words[:83])
    ]
    texts = [
        *boundary_texts,
        None,
        "",
        " \n",
        "A  b",
        "a\tB",
        "É",
        "é",
        long_text,
        f"{long_text} more",
    ]
    rows = collect_sorted_rows(
        group_near_duplicates(documents(spark, texts)),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert [row[1] for row in rows] == [
        100,
        80,
        100,
        79,
        0,
        0,
        0,
        1,
        1,
        1,
        1,
        199_996,
        199_997,
    ]
    assert [row[2] for row in rows] == [0, 0, 2, 3, 4, 5, 6, 7, 7, 9, 10, 11, 11]


def test_keeps_one_row_per_cluster_regardless_of_ids_and_column_names(spark):
    texts = ["copy", "copy", "copy", "copy", "alone", "twice", "twice", None, None]
    docs = documents(spark, texts, [5, 2, 2, None, None, 5, 5, 7, 8])
    deduplicated_df = drop_near_duplicates(
        docs.withColumns({"kept": lit("old"), "_row": lit(1)})
    )
    assert deduplicated_df.columns == ["doc_id", "text", "kept", "_row"]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "alone"),
        (2, "copy"),
        (5, "twice"),
        (7, None),
        (8, None),
    ]


def test_handles_empty_input(spark):
    assert collect_sorted_rows(drop_near_duplicates(documents(spark, []))) == []
