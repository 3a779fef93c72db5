import random

import pytest
from pyspark.sql.functions import lit

from hearthline.llm.decontamination import drop_contaminated, find_contamination
from hearthline.llm.phrase_index import build_index, open_index, search
from hearthline.sources.literals import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words, generate_prose
from tests.support import collect_sorted_rows


def make_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id bigint, text string")


def reference_matched_words(words, item, window, slop):
    width, matched = min(window, len(item)), set()
    for phrase in (item[i : i + width] for i in range(len(item) - width + 1) if item):
        for start in (i for i, word in enumerate(words) if word == phrase[0]):
            remaining = iter(enumerate(words[start : start + width + slop], start))
            positions = [
                next((i for i, word in remaining if word == term), None)
                for term in phrase
            ]
            if None not in positions:
                matched.update(range(start, positions[-1] + 1))
    return matched


@pytest.mark.parametrize("slop", [0, 2])
def test_hits_match_brute_force(spark, slop):
    rng = random.Random(slop)
    texts = [
        rng.choices("abcde", [5, 4, 3, 2, 1], k=rng.randint(0, 40)) for _ in range(150)
    ]
    items = [
        rng.choices("abcdef", k=length) for length in [0, 2, 3, 4, 4, 7, 9, 12, 20]
    ]
    index = build_index(
        documents(spark, [" ".join(t) for t in texts]), segment_bytes=2000
    )
    result_df = find_contamination(
        index, make_benchmark_df(spark, enumerate(map(" ".join, items))), 4, slop
    )
    expected = []
    for doc_id, words in enumerate(texts):
        hits = [reference_matched_words(words, item, 4, slop) for item in items]
        item_ids = [item_id for item_id, hit in enumerate(hits) if hit]
        expected.append((doc_id, len(words), len(set().union(*hits)), item_ids))
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_words", "n_hit", "item_ids")
        == expected
    )


def test_persisted_index_supports_block_search_and_respects_document_boundaries(
    spark, tmp_path
):
    texts = ["Red, GREEN blue! red green", "blue red", "green É é", "red pale green"]
    build_index(documents(spark, texts).coalesce(1), str(tmp_path / "index"))
    index = open_index(spark, str(tmp_path / "index"))
    benchmark_df = make_benchmark_df(spark, [(1, "red green"), (2, "É"), (3, "black")])
    columns = "doc_id", "item_id", "first_word", "last_word"
    exact_matches = [(0, 1, 0, 1), (0, 1, 3, 4), (2, 2, 1, 1)]
    assert collect_sorted_rows(search(index, benchmark_df), *columns) == exact_matches
    assert collect_sorted_rows(
        search(index, benchmark_df, slop=1, max_block_bytes=50), *columns
    ) == [*exact_matches, (3, 1, 0, 2)]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = " ".join(generate_words(1, 15))
    contaminated_texts = [item, item, f"{generate_prose(2, 200_000)} {item}"]
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, *contaminated_texts],
        [None, 20, *range(6), 20, 20, None],
    )
    benchmark_df = make_benchmark_df(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, "?!")]
    )
    result_df = find_contamination(build_index(docs), benchmark_df)
    assert result_df.count() == 11
    assert collect_sorted_rows(
        result_df.filter("contaminated"), "doc_id", "n_hit", "item_ids"
    ) == [
        (None, 15, [1]),
        (20, 15, [1]),
        (20, 15, [1]),
    ]
    name_collision_df = docs.withColumns({"_row": lit(1), "segment": lit(2)})
    assert collect_sorted_rows(drop_contaminated(name_collision_df, benchmark_df)) == [
        row
        for row in collect_sorted_rows(name_collision_df)
        if row[1] not in contaminated_texts
    ]


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "a")]), (["a"], []), ([None], [(1, "a")])]
)
def test_empty_corpus_or_benchmark_has_no_hits(spark, texts, items):
    result_df = find_contamination(
        build_index(documents(spark, texts)), make_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(result_df, "contaminated") == [(False,)] * len(texts)
