"""A positional inverted index with phrase and proximity search.

The index is partitioned by document into segments of a few megabytes of text. Each posting list
holds one term's positions within one segment, so list and task sizes stay bounded as the corpus
grows, even for very frequent terms. A search reads only the posting lists of its query terms.

A word is a run of ASCII letters, digits and non-ASCII characters. ASCII letters are lowercased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from hearthline.functions.names import quoted
from hearthline.llm.arrays import (
    LOWERCASE_NO_PUNCTUATION_TABLE,
    to_list_array,
    lengths_to_offsets,
    split_words,
)
from hearthline.llm.frames import limit_arrow_batch_size, chunks, to_valid_utf8
from hearthline.llm.posting_lists import PostingLists, match_windows
from hearthline.workspace import ScratchFolder, materialize_to_parquet

SEGMENT_BYTES = 9 << 20
MAX_BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class PhraseIndex:
    """An inverted index stored as one table, with a row per posting list and a row per document."""

    table: DataFrame

    @property
    def postings(self) -> DataFrame:
        """Posting lists: ``segment``, ``term`` and ascending word ``positions`` in the segment."""
        return self.table.filter("term IS NOT NULL").select(
            "segment", "term", "positions"
        )

    @property
    def documents(self) -> DataFrame:
        """Each document's ``doc_id`` and ``n_words``.

        ``segment`` and ``row_no`` form a unique key, even for duplicate input rows.
        """
        return self.table.filter("row_no IS NOT NULL").drop("term", "positions")


def build_index(
    docs: DataFrame,
    path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    segment_bytes: int = SEGMENT_BYTES,
) -> PhraseIndex:
    """Build an index of every word in ``docs``, in a single pass with no shuffle.

    A null or empty text is indexed as a document with no words. A text larger than
    ``segment_bytes`` gets its own segment. Null and duplicate ids are indexed as is.

    Args:
        docs: The corpus to index. May be empty.
        path: Output directory, which must not exist yet. Defaults to a scratch directory that
            lasts until the application ends.
        id_column: Document id column, stored as ``doc_id``.
        text_column: Text column to index.
        segment_bytes: Maximum bytes of text per segment. Segments never span Arrow batches.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    texts = docs.select(
        col(quoted(id_column)).alias("doc_id"), to_valid_utf8(text_column).alias("text")
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for row_slice in chunks(batch["text"], segment_bytes):
                yield from _build_segment(
                    next(segment_ids), batch[row_slice]
                ).to_batches()

    schema = (
        "segment bigint, term string, positions array<int>, row_no bigint,"
        f" doc_id {texts.dtypes[0][1]}, n_words bigint"
    )
    path = path or f"{ScratchFolder(spark, 'phrase-index').path}/table"
    texts.mapInArrow(index_partition, schema).write.option(
        "parquet.block.size", 32 << 20
    ).parquet(path, compression="zstd")
    return open_index(spark, path)


def open_index(spark: SparkSession, path: str) -> PhraseIndex:
    """Open an index written by ``build_index``."""
    return PhraseIndex(spark.read.parquet(path))


def search(
    index: PhraseIndex,
    queries: DataFrame,
    window_words: int | None = None,
    slop: int = 0,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Find all matches of the queries by intersecting posting lists, rarest term first.

    Returns the columns ``segment``, ``row_no``, ``doc_id``, ``item_id``, ``first_word`` and
    ``last_word``, with zero-based word positions. Overlapping matches of one query are merged into
    a single span, and matches never cross document boundaries. Queries that are null or have no
    words match nothing, and duplicate queries are searched once.

    Args:
        index: The index to search.
        queries: DataFrame with ``item_id`` and ``text`` columns.
        window_words: Search for every sliding window of this many words in a query. Shorter
            queries, and all queries by default, are searched as a single phrase.
        slop: Maximum total number of extra words between a phrase's words, which must still appear
            in order.
        max_block_bytes: Approximate size of the query blocks sent to tasks. Each block takes one
            pass over the index.
    """
    distinct_queries = queries.select(
        "item_id", to_valid_utf8("text").alias("text")
    ).distinct()
    with materialize_to_parquet(distinct_queries, "search-items") as materialized:
        num_blocks = max(1, math.ceil(materialized.memory_bytes / max_block_bytes))
        block_id_col = pmod(xxhash64("item_id", "text"), lit(num_blocks))
        block_results = []
        for block_id in range(num_blocks):
            matches = _search_block(
                index,
                materialized.frame.filter(block_id_col == block_id),
                window_words,
                slop,
            )
            block_results.append(
                materialize_to_parquet(matches, "matches").frame
                if num_blocks > 1
                else matches
            )
    return reduce(DataFrame.unionByName, block_results)


def _build_segment(segment_id: int, batch: pa.RecordBatch) -> pa.Table:
    words = split_words(batch["text"], LOWERCASE_NO_PUNCTUATION_TABLE)
    # Sort by a packed (term id, position) key; the int32 cast keeps only the position.
    positions = np.sort(words.ids << 32 | np.arange(len(words.ids))).astype(np.int32)
    postings = {
        "term": words.vocabulary.cast(pa.string()),
        "positions": to_list_array(
            positions, lengths_to_offsets(np.bincount(words.ids))
        ),
    }
    documents = {
        "row_no": np.arange(len(batch)),
        "doc_id": batch["doc_id"],
        "n_words": np.diff(words.offsets),
    }
    segment = pa.concat_tables(
        [pa.table(postings), pa.table(documents)], promote_options="default"
    )
    return segment.add_column(0, "segment", [np.full(len(segment), segment_id)])


def _search_block(
    index: PhraseIndex, query_block: DataFrame, window_words: int | None, slop: int
) -> DataFrame:
    queries = query_block.toArrow()
    item_ids = queries["item_id"].combine_chunks()
    phrases = split_words(
        queries["text"].combine_chunks(), LOWERCASE_NO_PUNCTUATION_TABLE
    )
    vocabulary = phrases.vocabulary.cast(pa.string())
    query_terms = query_block.sparkSession.createDataFrame(
        pa.table({"term": vocabulary, "term_no": np.arange(len(vocabulary))})
    )

    def search_segment(segment: pa.Table) -> pa.Table:
        posting_rows = segment.filter(segment["term_no"].is_valid()).sort_by("term_no")
        documents = segment.filter(segment["row_no"].is_valid()).sort_by("row_no")
        doc_offsets = lengths_to_offsets(documents["n_words"].to_numpy())
        posting_lengths = np.zeros(len(phrases.vocabulary), np.int64)
        posting_lengths[posting_rows["term_no"].to_numpy()] = pc.list_value_length(
            posting_rows["positions"]
        ).to_numpy()
        postings = PostingLists(
            posting_lengths,
            pc.list_flatten(posting_rows["positions"]).to_numpy(),
            doc_offsets,
        )

        query_indices, first_positions, last_positions = match_windows(
            postings, phrases, window_words, slop
        )
        doc_indices = postings.document_at(first_positions)
        return (
            documents.select(["segment", "row_no", "doc_id"])
            .take(doc_indices)
            .append_column("item_id", item_ids.take(query_indices))
            .append_column(
                "first_word", pa.array(first_positions - doc_offsets[doc_indices])
            )
            .append_column(
                "last_word", pa.array(last_positions - doc_offsets[doc_indices])
            )
        )

    schema = (
        f"segment bigint, row_no bigint, doc_id {dict(index.table.dtypes)['doc_id']},"
        f" item_id {query_block.dtypes[0][1]}, first_word bigint, last_word bigint"
    )
    # Safe to broadcast: the terms come from a single query block of bounded size.
    query_postings = index.postings.join(broadcast(query_terms), "term").drop("term")
    segments = query_postings.unionByName(index.documents, allowMissingColumns=True)
    return segments.groupBy("segment").applyInArrow(search_segment, schema)
