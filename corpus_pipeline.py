"""Corpus pipeline: language filtering, deduplication, decontamination, PII redaction, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the input table directory. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from hearthline.llm.corpus import is_held_out, load_tokenizer
from hearthline.llm.decontamination import drop_contaminated
from hearthline.llm.language import filter_by_language, fit_language_profiles
from hearthline.llm.near_duplicates import drop_near_duplicates
from hearthline.llm.pii import redact_pii
from hearthline.llm.tokenization import encode_with_round_trip_check
from hearthline.sources.tables import read_table, repartition_documents
from hearthline.workspace import materialize_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the language labels in ``docs``."""
    docs = repartition_documents(docs)
    return filter_by_language(docs, fit_language_profiles(docs.filter(~is_held_out())))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(repartition_documents(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from ``benchmark``, or a shorter item in full."""
    return drop_contaminated(
        repartition_documents(docs), read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholder tags and recompute ``n_chars``."""
    redacted_df = redact_pii(repartition_documents(docs))
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token ids and a flag for whether they decode to the original text."""
    return encode_with_round_trip_check(repartition_documents(docs), load_tokenizer())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        stage_output = materialize_to_parquet(stage(spark, docs, sf_dir), name)
        if previous_output:
            previous_output.release()
        docs = stage_output.frame
        previous_output = stage_output
    return docs
