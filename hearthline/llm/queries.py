"""Queries that run each corpus operator on its full table, as functions of ``(spark, data_dir)``.

Results have one row per document or page, with large outputs summarized as counts and digests.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    sort_array,
    transform,
)

from hearthline.llm import (
    language,
    pii,
    quality_ranking,
    quality_rules,
    sharding,
    tokenization,
)
from hearthline.llm.corpus import is_held_out, load_tokenizer, read_documents
from hearthline.llm.decontamination import find_contamination
from hearthline.llm.license_templates import BASIC_LICENSE_NAMES
from hearthline.llm.licenses import scan_licenses
from hearthline.llm.near_duplicates import group_near_duplicates
from hearthline.llm.phrase_index import build_index
from hearthline.llm.warc_archive import read_archive, write_archive
from hearthline.llm.warc_records import (
    RECORD_ID_PREFIX,
    header_field,
    build_warc_records,
)
from hearthline.sources.tables import read_table
from hearthline.workspace import ScratchFolder, materialize_to_parquet


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 8
) -> DataFrame:
    """Write the documents sharded by id, and report each one's shard before and after adding a shard."""
    shards_path = f"{output_dir or ScratchFolder(spark, 'shards').path}/shards"
    sharded_df = sharding.write_shards(
        read_table(spark, data_dir, "documents"), shards_path, shards
    )
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    return sharded_df.select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key("doc_id", shards + 1).alias("grown_shard"),
    )


def document_tokens(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return tokenization.encode_with_round_trip_check(
        documents, load_tokenizer(model_file)
    ).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts and whether it passes the quality rules."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    evaluated_df = quality_rules.apply_quality_rules(
        documents, quality_rules.train_line_model(documents)
    )
    return evaluated_df.drop("text", "line_is_content", "content_text")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matched items."""
    index = build_index(read_documents(spark, data_dir))
    return find_contamination(index, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(col("item_ids")).alias("n_items"),
        sha2(_concat_distinct(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive every page as a WARC record, then read the archive back and return record metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive_path = f"{output_dir or ScratchFolder(spark, 'archive').path}/archive"
    write_archive(build_warc_records(pages), archive_path)

    def extract_page_id(field: str) -> Column:
        raw_id = regexp_extract(header_field(field), f"^<{RECORD_ID_PREFIX}(.*)>$", 1)
        return raw_id.try_cast(pages.schema["page_id"].dataType)

    return read_archive(spark, archive_path).select(
        extract_page_id("WARC-Record-ID").alias("page_id"),
        length("full_payload").cast("bigint").alias("payload_bytes"),
        "payload_digest",
        header_field("WARC-Type").alias("record_type"),
        extract_page_id("WARC-Refers-To").alias("refers_to"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fit on the training split."""
    documents = read_documents(spark, data_dir)
    profiles = language.fit_language_profiles(documents.filter(~is_held_out()))
    return language.identify_language(
        documents.select("doc_id", "text"), profiles
    ).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's emails, IP addresses, card and phone numbers, and list all PII spans."""
    pii_df = pii.find_pii(read_documents(spark, data_dir).select("doc_id", "text"))
    basic_kinds = [recognizer.kind for recognizer in pii.BASIC_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return pii_df.select(
        "doc_id",
        *(_count(filter_spans(kind)).alias(f"n_{kind}") for kind in basic_kinds),
        sha2(format_spans(filter_spans(*basic_kinds)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
        array_max("pii_spans.score").alias("top_score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate MIT, Apache and GPL license mentions in each document, and list all detected licenses."""
    scanned_df = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    basic_spans = F.filter(
        "license_spans", lambda span: span.template_no < len(BASIC_LICENSE_NAMES)
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        _count(basic_spans).alias("n_base"),
        array_min(basic_spans.first_word).cast("bigint").alias("first_word"),
        array_max(basic_spans.first_word).cast("bigint").alias("last_word"),
        _concat_distinct(basic_spans.label).alias("base_labels"),
        _concat_distinct(col("license_spans.label")).alias("labels"),
        coalesce(array_max("license_spans.similarity"), lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model fit on the labels of the training split."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    features_df = quality_ranking.add_features(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    examples = materialize_to_parquet(
        features_df.drop("text").join(labels, "doc_id", "left"), "quality-features"
    ).frame
    weights = quality_ranking.fit_weights(
        quality_ranking.sample_preference_pairs(examples)
    )
    ranked_df = quality_ranking.add_strength(examples, weights)
    return quality_ranking.apply_threshold(
        ranked_df, quality_ranking.compute_threshold(ranked_df)
    ).select("doc_id", is_held_out().alias("held_out"), "score", "predicted")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles, and whether it is kept."""
    return group_near_duplicates(read_documents(spark, data_dir), shingle_words=4).drop(
        "row_key"
    )


def get_reference_sql(name: str) -> str:
    """Return the named query's DuckDB reference SQL, covering the columns expressible in plain SQL."""
    return (resources.files(__package__) / f"{name}.sql").read_text()


def _count(values: Column) -> Column:
    return size(values).cast("bigint")


def _concat_distinct(texts: Column) -> Column:
    return array_join(sort_array(array_distinct(texts)), ",")
