"""Integration tests for the corpus queries and pipeline, run on the sample tables."""

import re
import zlib

import pandas as pd
import pytest

import corpus_pipeline
from hearthline.llm import queries
from hearthline.llm.corpus import load_tokenizer
from hearthline.workspace import materialize_to_parquet
from tests.support import assert_matches_sql

NON_SQL_QUERY_COLUMNS = {
    "quality_verdicts": ["kept", "content_share"],
    "benchmark_overlap": [],
    "archived_pages": [],
    "document_licenses": ["labels", "score"],
    "duplicate_groups": [],
}


@pytest.fixture(scope="module")
def corpus(data_dir):
    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    return pd.read_parquet(f"{data_dir}/documents.parquet").merge(labels, how="left")


def pair_with_corpus(corpus, result_df):
    rows = corpus.merge(result_df.toPandas(), on="doc_id", validate="1:1")
    assert len(rows) == len(corpus)
    return rows


@pytest.mark.parametrize("name", NON_SQL_QUERY_COLUMNS)
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = getattr(queries, name)(spark, data_dir).drop(
        *NON_SQL_QUERY_COLUMNS[name]
    )
    assert_matches_sql(result_df, queries.get_reference_sql(name), data_dir)


def test_shards_contain_every_document(spark, data_dir, corpus):
    rows = pair_with_corpus(corpus, queries.document_shards(spark, data_dir))
    assert rows["size"].tolist() == [len(text.encode()) + 1 for text in rows.text]
    assert rows.text_crc32.tolist() == [zlib.crc32(text.encode()) for text in rows.text]
    assert set(rows.shard) == set(range(8))
    assert set(rows.grown_shard[rows.grown_shard != rows.shard]) == {8}


def test_token_ids_match_sentencepiece(spark, data_dir, corpus):
    rows = pair_with_corpus(corpus, queries.document_tokens(spark, data_dir))
    assert list(map(list, rows.token_ids)) == load_tokenizer().normalizer.encode(
        list(rows.text)
    )
    assert rows.round_trip.all()


def test_quality_rules_agree_with_unseen_labels(spark, data_dir, corpus):
    rows = pair_with_corpus(corpus, queries.quality_verdicts(spark, data_dir)).query(
        "not base_failed"
    )
    pass_rates = rows.groupby("quality").kept.mean()
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_identifies_language_of_held_out_documents(spark, data_dir, corpus):
    rows = pair_with_corpus(corpus, queries.document_languages(spark, data_dir))
    assert rows.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in rows.doc_id
    ]
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() > 0.97


def test_predicts_held_out_quality_without_label_leakage(
    spark, data_dir, corpus, tmp_path
):
    rows = pair_with_corpus(corpus, queries.quality_scores(spark, data_dir))
    positive_rates = rows[rows.held_out].groupby("quality").predicted.mean()
    assert positive_rates[1] > 0.95 and positive_rates[0] < 0.15

    flipped = rows.assign(quality=rows.quality.where(~rows.held_out, 1 - rows.quality))
    flipped[["doc_id", "quality"]].dropna().astype(int).to_parquet(
        tmp_path / "labels.parquet"
    )
    corpus[["doc_id", "text"]][::-1].to_parquet(tmp_path / "documents.parquet")
    rescored = pair_with_corpus(corpus, queries.quality_scores(spark, str(tmp_path)))
    assert rescored.score.tolist() == rows.score.tolist()


def test_pii_span_offsets_match_source_text(spark, data_dir, corpus):
    rows = pair_with_corpus(corpus, queries.personal_data(spark, data_dir))
    assert (rows[["n_email", "n_ip", "n_card", "n_phone"]].sum() > 0).all()
    for row in rows.itertuples():
        emails = [
            row.text[int(start) : int(end)]
            for start, end in re.findall(r"email:(\d+):(\d+)", row.spans)
        ]
        assert emails == re.findall(
            r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)+", row.text, re.ASCII
        )
        assert len(emails) == row.n_email


def test_each_pipeline_stage_handles_its_injected_document(
    spark, data_dir, corpus, tmp_path
):
    clean_docs = corpus.query("quality == 1 and n_chars > 1500").drop(
        columns=["quality", "toxic"]
    )
    benchmark = pd.read_parquet(f"{data_dir}/benchmark.parquet")
    unique_texts = [
        " ".join(text.split()[::-1]) for text in clean_docs.text.drop_duplicates()[-3:]
    ]
    # The email address is synthetic.
    injected_texts = {
        -1: "0123 4567 ???",
        10**6: f"{clean_docs.text.iloc[0]} and more",
        -3: f"{unique_texts[0]} {benchmark.text[0]}",
        -4: f"{unique_texts[1]} someone@example.com",
        -5: unique_texts[2],
    }
    injected_docs = pd.DataFrame(
        {"doc_id": injected_texts.keys(), "text": injected_texts.values(), "n_chars": 0}
    )
    pd.concat([clean_docs, injected_docs]).to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    benchmark.to_parquet(tmp_path / "benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    remaining_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_to_parquet(stage(spark, docs, str(tmp_path)), name).frame
        assert docs.columns == list(clean_docs.columns)
        remaining_ids.append(injected_texts.keys() & set(docs.toPandas().doc_id))
    assert remaining_ids == [{10**6, -3, -4, -5}, {-3, -4, -5}, {-4, -5}, {-4, -5}]

    result = corpus_pipeline.run(spark, str(tmp_path)).toPandas().set_index("doc_id")
    assert len(result) == docs.count() > 0.85 * len(clean_docs)
    assert result.text[-4].endswith(" [EMAIL]") and result.round_trip.all()
    assert (result.n_chars == result.text.str.len()).all()
