"""Benchmark decontamination: find training documents that contain passages from test items.

The corpus is indexed once (``phrase_index.build_index``) and can then be checked against any number
of benchmarks. A window is a word n-gram from an item; an item shorter than that is a single window.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hearthline.functions.names import unique_column_name
from hearthline.llm.frames import look_up, row_key
from hearthline.llm.phrase_index import PhraseIndex, build_index, search
from hearthline.workspace import ScratchFolder, materialize_to_parquet

WINDOW_WORDS = 10

_COVERED_WORDS_SQL = """
    aggregate(
        spans,
        named_struct('words', 0L, 'reached', -1L),
        (so_far, span) -> named_struct(
            'words',
            so_far.words + greatest(span.last_word - greatest(span.first_word - 1, so_far.reached), 0),
            'reached',
            greatest(so_far.reached, span.last_word)
        )
    ).words
"""


def find_contamination(
    index: PhraseIndex, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return one row per indexed row, describing its overlap with the benchmark.

    The output has ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by any window
    match), the sorted ``item_ids`` and ``spans`` (``first_word``, ``last_word``) of the matches,
    and ``contaminated``.

    Null or empty texts have no words and are clean, as is every row if the benchmark is empty.
    Texts are searched in full, and duplicate rows each get their own result. A word matched by
    several items counts once. Items with a null id still match but are omitted from ``item_ids``.

    Args:
        index: Phrase index of the training corpus.
        benchmark: DataFrame with ``item_id`` and ``text`` columns.
        window: Window size in words.
        slop: Maximum number of inserted words in a window match; they count toward ``n_hit``.
    """
    row_keys = ["segment", "row_no"]
    hits = (
        search(index, benchmark, window, slop)
        .groupBy(*row_keys)
        .agg(
            expr("sort_array(collect_set(item_id)) AS item_ids"),
            expr("sort_array(collect_set(struct(first_word, last_word))) AS spans"),
        )
    )
    return index.documents.join(hits, row_keys, "left").selectExpr(
        "doc_id",
        "n_words",
        f"coalesce({_COVERED_WORDS_SQL}, 0L) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(spans, array()) AS spans",
        "spans IS NOT NULL AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag. Ids may be null or duplicated."""
    key_column = unique_column_name("_row", docs)
    keyed_docs = docs.withColumn(key_column, row_key(id_column, text_column))
    scratch_folder = ScratchFolder(docs.sparkSession, "phrase-index")
    index = build_index(
        keyed_docs, f"{scratch_folder.path}/table", key_column, text_column
    )
    matches = search(index, benchmark, window, slop)
    contaminated_keys = materialize_to_parquet(
        matches.select(col("doc_id").alias(key_column)).distinct(), "contaminated"
    )
    scratch_folder.release()
    return look_up(keyed_docs, contaminated_keys, key_column, "left_anti").drop(
        key_column
    )
