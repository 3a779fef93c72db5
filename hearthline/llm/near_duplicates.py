"""Near-duplicate detection using a multi-index Hamming join over b-bit MinHash signatures.

Documents with identical shingle sets are first deduplicated into one graph node, so exact copies
add no cost to the join. The input is scanned twice: once to compute every document's signature,
and once to compute the full shingle sets of the candidates.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, monotonically_increasing_id

from hearthline.functions.names import quoted, unique_column_name
from hearthline.llm.arrays import to_list_array
from hearthline.llm.frames import add_computed_columns, look_up, row_key, to_valid_utf8
from hearthline.llm.hamming_join import TILE_SHINGLES, HammingJoin
from hearthline.llm.minhash import MultiIndex, hash_shingles, compute_signatures
from hearthline.workspace import Materialized, materialize_to_parquet

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 80


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_jaccard_percent: int = MIN_JACCARD_PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Group documents into connected components of near-duplicates.

    Returns one row per input row, with columns ``doc_id``, ``n_shingles``, ``component_id``,
    ``kept`` and ``row_key``.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least
    ``min_jaccard_percent``. Every edge is verified against the full sets, and the false negative
    rate for a pair exactly at the threshold is below ``minhash.MAX_FALSE_NEGATIVE_RATE``.
    ``component_id`` is the smallest id in the component, and ``kept`` is true for rows with that id.

    A text shorter than one shingle yields a single shingle. A null or empty text has no shingles
    and matches nothing. Texts are never truncated. Duplicate rows get the same result, null ids
    sort last, and empty input produces empty output.

    Args:
        docs: Input documents. Must be deterministic across reads. Other columns are ignored.
        shingle_words: Number of words per shingle.
        min_jaccard_percent: Minimum Jaccard similarity for an edge, as a percentage.
        id_column: Document id column, of any orderable type.
        text_column: Text column to compare.
        tile_shingles: Roughly half the number of shingles a task compares at once. Does not affect
            the result.
    """
    hamming_join = HammingJoin(
        MultiIndex.for_similarity(min_jaccard_percent),
        min_jaccard_percent,
        tile_shingles,
    )
    texts = docs.select(
        col(quoted(id_column)).alias("doc_id"),
        row_key(id_column, text_column).alias("row_key"),
        to_valid_utf8(text_column).alias("text"),
    )
    sketches = materialize_to_parquet(
        _compute_sketches(texts, shingle_words, hamming_join.index.symbols), "sketches"
    ).frame
    # Materializing keeps the nondeterministic node ids stable. Their values do not affect results.
    nodes = materialize_to_parquet(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            any_value("row_key").alias("row_key"),
            any_value("signature").alias("signature"),
        )
        .withColumn("node", monotonically_increasing_id()),
        "distinct-sets",
    )

    with (
        hamming_join.bucket_members(nodes.frame) as bucket_members,
        _build_candidate_profiles(
            texts,
            nodes.frame,
            bucket_members.frame,
            shingle_words,
            hamming_join.index.symbols,
        ) as profiles,
    ):
        labels = hamming_join.components(bucket_members.frame, profiles)

    labeled_nodes = nodes.frame.join(labels, "node", "left").selectExpr(
        "digest", "first_id", "coalesce(label, node) AS label"
    )
    component_ids = labeled_nodes.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    with nodes:
        node_components = look_up(labeled_nodes, component_ids, "label")
        components = materialize_to_parquet(
            node_components.select("digest", "component_id"), "components"
        )
    return look_up(sketches.drop("signature"), components, "digest", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(component_id, doc_id) <=> doc_id AS kept",
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_jaccard_percent: int = MIN_JACCARD_PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the input rows that ``group_near_duplicates`` marks as ``kept``, unmodified.

    Rows with the same id and text are deduplicated to a single row.
    """
    key_column = unique_column_name("_row", docs)
    groups = group_near_duplicates(
        docs, shingle_words, min_jaccard_percent, id_column, text_column
    )
    key_counts = groups.groupBy(col("row_key").alias(key_column), "kept").count()
    duplicates = materialize_to_parquet(
        key_counts.filter("NOT kept OR count > 1"), "verdicts", repeated=F.max("kept")
    )
    keys_to_drop = duplicates.frame.filter("NOT kept").select(key_column)
    retained_docs = look_up(
        docs.withColumn(key_column, row_key(id_column, text_column)),
        keys_to_drop,
        key_column,
        "left_anti",
    )
    return (
        retained_docs.dropDuplicates([key_column])
        if duplicates.metrics["repeated"]
        else retained_docs
    ).drop(key_column)


def _compute_sketches(
    texts: DataFrame, shingle_words: int, num_symbols: int
) -> DataFrame:
    def compute_sketch_columns(batch: pa.Array) -> dict:
        hashes, offsets = hash_shingles(batch, shingle_words)
        return {
            "n_shingles": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(hashes[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            "signature": _signature_array(hashes, offsets, num_symbols),
        }

    schema = "n_shingles bigint, digest binary, signature array<smallint>"
    return add_computed_columns(
        texts, col("text"), compute_sketch_columns, schema
    ).drop("text")


def _build_candidate_profiles(
    texts: DataFrame,
    nodes: DataFrame,
    bucket_members: DataFrame,
    shingle_words: int,
    num_symbols: int,
) -> Materialized:
    """Materialize the signature and full shingle set of each node that shares a bucket."""

    def compute_profile_columns(batch: pa.Array) -> dict:
        hashes, offsets = hash_shingles(batch, shingle_words)
        return {
            "size": np.diff(offsets),
            "signature": _signature_array(hashes, offsets, num_symbols),
            "shingles": to_list_array(hashes, offsets),
        }

    centralities = bucket_members.groupBy("node").agg(
        F.sum("bucket_size").alias("centrality")
    )
    candidates = nodes.select("node", "row_key").join(centralities, "node")
    candidate_texts = (
        look_up(texts, candidates, "row_key")
        .select("node", "centrality", "text")
        .distinct()
    )
    schema = "size bigint, signature array<smallint>, shingles array<bigint>"
    return materialize_to_parquet(
        add_computed_columns(
            candidate_texts, col("text"), compute_profile_columns, schema
        ).drop("text"),
        "shingle-sets",
    )


def _signature_array(
    hashes: np.ndarray, offsets: np.ndarray, num_symbols: int
) -> pa.Array:
    return to_list_array(
        compute_signatures(hashes, offsets, num_symbols).ravel(),
        np.arange(len(offsets)) * num_symbols,
    )
