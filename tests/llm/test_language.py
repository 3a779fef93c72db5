from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from hearthline.llm.language import (
    identify_language,
    filter_by_language,
    fit_language_profiles,
)
from hearthline.sources.literals import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_by_doc_id
from tests.support import assert_same_rows, collect_sorted_rows

PROFILE_SIZE = 60


@pytest.fixture(scope="module")
def examples(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["lang", "text"])
    return [(row["lang"], row["text"]) for row in table.slice(0, 60).to_pylist()]


def make_labelled_df(spark, rows):
    return create_literal_df(spark, rows, "lang string, text string")


def rank_ngrams(texts):
    letters = "".join(
        char.lower()[0] if char.isalpha() else " " for char in " ".join(texts)
    )
    padded_words = [f" {word} " for word in letters.split()]
    ngram_counts = Counter(
        w[i : i + n]
        for w in padded_words
        for n in (1, 2, 3)
        for i in range(len(w) - n + 1)
    )
    del ngram_counts[" "]
    return sorted(
        ngram_counts, key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram)
    )[:PROFILE_SIZE]


def test_languages_and_scores_match_brute_force(spark, examples):
    profiles = {
        lang: rank_ngrams(text for label, text in examples if label == lang)
        for lang, _ in examples[::5]
    }
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + 3",
        examples[0][1] * 200,
        *(text for _, text in examples[:20]),
    ]
    expected = []
    for doc_id, doc_ngrams in enumerate(rank_ngrams([text or ""]) for text in texts):
        distance, lang = min(
            (
                sum(
                    abs(profile.index(g) - rank) if g in profile else PROFILE_SIZE
                    for rank, g in enumerate(doc_ngrams)
                ),
                lang,
            )
            for lang, profile in profiles.items()
        )
        expected.append(
            (doc_id, lang, 1 - distance / PROFILE_SIZE / len(doc_ngrams))
            if doc_ngrams
            else (doc_id, "und", 0.0)
        )

    rows = [
        *(row for row in examples if row[0] in profiles),
        (None, "unlabelled"),
        ("xx", None),
    ]
    fitted_profiles = fit_language_profiles(make_labelled_df(spark, rows), PROFILE_SIZE)
    result_df = identify_language(
        documents(spark, texts).withColumn("score", lit("old")), fitted_profiles
    )
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", "lang_pred", "score"), expected
    )


def test_breaks_language_ties_alphabetically(spark):
    profiles = fit_language_profiles(
        make_labelled_df(spark, [("b", "same words"), ("a", "same words")])
    )
    result_df = identify_language(
        documents(spark, ["same words"] * 2, [1, 1]), profiles
    )
    assert collect_sorted_rows(result_df, "lang_pred", "score") == [("a", 1.0)] * 2


def test_filter_drops_other_scripts_and_preserves_columns(spark, examples):
    profiles = fit_language_profiles(make_labelled_df(spark, examples))
    lang, text = examples[0]
    docs = documents(spark, [text, "Съешь ещё этих булок", "123", None]).withColumn(
        "_score", lit(5)
    )
    assert collect_sorted_rows(filter_by_language(docs, profiles)) == [(0, text, 5)]
    assert (
        collect_sorted_rows(
            filter_by_language(docs, profiles, set(profiles.grams) - {lang})
        )
        == []
    )


def test_handles_empty_training_set(spark):
    profiles = fit_language_profiles(make_labelled_df(spark, []))
    docs = documents(spark, ["words", "1"])
    assert collect_by_doc_id(identify_language(docs, profiles), "lang_pred") == [
        "und",
        "und",
    ]
    assert collect_sorted_rows(filter_by_language(docs, profiles)) == [(0, "words")]
    assert collect_sorted_rows(identify_language(documents(spark, []), profiles)) == []
