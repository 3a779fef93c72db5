"""License detection by diagonal voting, implemented in pure Spark SQL.

Each word n-gram of a text that starts with words from the template vocabulary is hashed and joined
to the template positions with the same hash. Each match votes for a diagonal: its position in the
text minus its position in the template. An exact copy of a template puts all its votes on one
diagonal, and each inserted or deleted word shifts the remaining votes to an adjacent one. Nearby
diagonals are therefore merged, and the span they cover is verified against the template word by
word. Only the votes are shuffled, partitioned by document.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are case-folded.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    expr,
    get,
    greatest,
    lag,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from hearthline.functions.evaluation import expand_struct_once
from hearthline.functions.names import quoted, unique_column_name
from hearthline.llm.frames import look_up, row_key
from hearthline.llm.license_templates import TEMPLATES
from hearthline.sources.literals import create_literal_df

NGRAM_WORDS = 4
MIN_SIMILARITY = 0.7
MAX_NAME_WORDS = 8

# Java regexes test individually listed characters in a single step, but ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_MIN_VOTE_SHARE = 0.15
_MAX_DIAGONAL_GAP = 12


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    ngram_words: int = NGRAM_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan each text in full and add ``n_words`` and ``license_spans`` columns.

    Each span has ``first_word`` and ``last_word`` (zero-based), ``template_no``, ``label`` and
    ``similarity``, the Dice coefficient between its word bigrams and the template's. Spans are
    sorted by those fields. If several templates match the same words, all are reported.

    Null or empty texts have no words and no spans. Rows with null ids and duplicate rows are
    scanned normally, and empty input produces empty output.

    Args:
        docs: Input DataFrame. Must be deterministic because it is read twice.
        templates: (label, text) pairs. A template of up to ``MAX_NAME_WORDS`` words is treated as
            a license name and requires an exact word match, anywhere in the text.
        ngram_words: N-gram size in words. Templates shorter than this use the length of the
            shortest template.
        min_similarity: Similarity threshold for templates that are not license names.
        id_column: Id column, used to distribute duplicate texts across tasks.
        text_column: Column containing the text to scan.

    Raises:
        ValueError: If ``templates`` is empty or any template has no words.
    """
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    template_tokens = [
        re.findall(_WORD_PATTERN, text.translate(lowercase_table))
        for _, text in templates
    ]
    if not template_tokens or not all(template_tokens):
        raise ValueError("There must be templates, and each must have a word")

    key_column, words_column, spans_column = (
        unique_column_name(prefix, docs) for prefix in ("_row", "_words", "_spans")
    )
    keyed_docs = docs.withColumn(key_column, row_key(id_column, text_column))
    text = coalesce(col(quoted(text_column)).cast("string"), lit(""))
    texts = keyed_docs.select(
        col(key_column).alias("row"),
        _extract_words(_lowercase_for_search(text, template_tokens), "words"),
    )
    candidates = _merge_diagonals(
        _count_diagonal_votes(texts, template_tokens, ngram_words)
    ).toDF(key_column, spans_column)

    labels = lit([label for label, _ in templates])
    normalized_templates = lit([" ".join(tokens) for tokens in template_tokens])

    def score_span(span: Column) -> Column:
        raw_words = F.slice(
            words_column, span.first_word + 1, span.last_word - span.first_word + 1
        )
        span_words = transform(raw_words, _lower_ascii)
        expected_words = split(get(normalized_templates, span.template_no), " ")
        similarity = when(span_words == expected_words, 1.0).when(
            F.size(expected_words) > MAX_NAME_WORDS,
            _dice_coefficient(_word_bigrams(span_words), _word_bigrams(expected_words)),
        )
        labelled_span = span.withField("label", get(labels, span.template_no))
        return labelled_span.withField("similarity", similarity)

    scored_spans = transform(coalesce(spans_column, array()), score_span)
    matched_spans = F.filter(
        scored_spans, lambda span: span.similarity >= min_similarity
    )
    return (
        look_up(keyed_docs, candidates, key_column, "left")
        .select("*", _extract_words(text, words_column))
        .withColumns(
            {
                "n_words": F.size(words_column).cast("bigint"),
                "license_spans": matched_spans,
            }
        )
        .drop(key_column, words_column, spans_column)
    )


def _extract_words(text: Column, name: str) -> Column:
    return expand_struct_once(
        struct(regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias(name))
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _lowercase_for_search(text: Column, template_tokens: list[list[str]]) -> Column:
    """Lowercase text so that template words match at the same positions as with ``_lower_ascii``.

    ``lower`` is much faster, and its effect on non-ASCII letters is irrelevant to ASCII templates.
    The exceptions are the two letters it can map to ASCII, and I, which is locale-dependent.
    """
    if not all(word.isascii() for tokens in template_tokens for word in tokens):
        return _lower_ascii(text)
    for letter, replacement in {
        "\N{KELVIN SIGN}": "\ufffd",
        "İ": "\ufffd",
        "I": "i",
    }.items():
        text = replace(text, lit(letter), lit(replacement))
    return lower(text)


def _explode_ngrams(texts: DataFrame, size: int) -> DataFrame:
    """Explode ``words`` into one row per position (``place``), with the n-gram starting there.

    The n-gram's columns are ``word_0``, ``word_1`` and so on, and are null past the end of the text.
    """
    shifted_words = (
        F.slice("words", offset + 1, F.size("words")).alias(f"word_{offset}")
        for offset in range(size)
    )
    passthrough_columns = [name for name in texts.columns if name != "words"]
    ngrams = texts.select(
        *passthrough_columns,
        posexplode(arrays_zip(*shifted_words)).alias("place", "run"),
    )
    return ngrams.select(*passthrough_columns, "place", "run.*")


def _ngram_hash_sql(size: int) -> str:
    """Return SQL that hashes an n-gram's first ``size`` words, or fewer at the end of a text."""
    return f"xxhash64({size}, {', '.join(f'word_{offset}' for offset in range(size))})"


def _count_diagonal_votes(
    texts: DataFrame, template_tokens: list[list[str]], ngram_words: int
) -> DataFrame:
    """Count matching n-grams per text, template and diagonal, with the word range they cover."""
    ngram_sizes = sorted({min(ngram_words, *map(len, template_tokens)), ngram_words})
    templates = create_literal_df(
        texts.sparkSession,
        [
            (
                template_no,
                words,
                ngram_words if len(words) >= ngram_words else ngram_sizes[0],
            )
            for template_no, words in enumerate(template_tokens)
        ],
        "template_no int, words array<string>, gram_words int",
    )
    template_hash_sql = f"IF(gram_words = {ngram_sizes[0]}, {_ngram_hash_sql(ngram_sizes[0])}, {_ngram_hash_sql(ngram_sizes[-1])})"
    template_hashes = (
        _explode_ngrams(
            templates.withColumn("template_words", F.size("words")), ngram_words
        )
        .selectExpr(
            "template_no",
            "gram_words",
            "template_words",
            "place AS template_place",
            f"{template_hash_sql} AS gram",
        )
        .filter("template_place + gram_words <= template_words")
    )

    # An n-gram can only match a template if its leading words are in the template vocabulary.
    vocabulary = sorted({word for words in template_tokens for word in words})
    ngrams = _explode_ngrams(texts, ngram_words)
    for offset in range(ngram_sizes[0]):
        ngrams = ngrams.filter(col(f"word_{offset}").isin(vocabulary))
    text_hashes = ngrams.selectExpr(
        "row",
        "place",
        f"explode(array({', '.join(map(_ngram_hash_sql, ngram_sizes))})) AS gram",
    )
    return (
        look_up(text_hashes, template_hashes, "gram")
        .selectExpr("*", "place - template_place AS diagonal")
        .groupBy("row", "template_no", "template_words", "gram_words", "diagonal")
        .agg(
            count_distinct("place").alias("votes"),
            F.min("place").alias("first_word"),
            expr("max(place + gram_words - 1) AS last_word"),
        )
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands and return, per text, the spans with enough votes."""
    diagonal_window = Window.partitionBy("row", "template_no").orderBy("diagonal")
    # Two copies of a template are at least its length apart, so a third of that never merges them.
    max_gap = expr(
        f"IF(template_words > {MAX_NAME_WORDS},"
        f" least(template_words DIV 3, {_MAX_DIAGONAL_GAP}), 0)"
    )
    is_band_start = col("diagonal") - lag("diagonal").over(diagonal_window) > max_gap
    return (
        votes.repartition("row")
        .withColumn("opens_band", is_band_start)
        .withColumn("band", count_if("opens_band").over(diagonal_window))
        .groupBy("row", "template_no", "template_words", "gram_words", "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
        )
        .filter(f"votes >= {_MIN_VOTE_SHARE} * (template_words - gram_words + 1)")
        .groupBy("row")
        .agg(
            expr("sort_array(collect_list(struct(first_word, last_word, template_no)))")
        )
    )


def _word_bigrams(words: Column) -> Column:
    num_bigrams = greatest(F.size(words) - 1, lit(0))
    return array_distinct(
        zip_with(
            F.slice(words, 1, num_bigrams),
            F.slice(words, 2, num_bigrams),
            lambda a, b: concat_ws(" ", a, b),
        )
    )


def _dice_coefficient(left: Column, right: Column) -> Column:
    return 2 * F.size(array_intersect(left, right)) / (F.size(left) + F.size(right))
