"""Language identification using rank-order n-gram profiles.

Based on Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile ranks the most
frequent n-grams of one to three characters, taken from lowercased words padded with a space on each
side. A text is assigned the language whose profile has the smallest out-of-place distance to it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from hearthline.functions.names import quoted, unique_column_name
from hearthline.llm.arrays import (
    to_code_points,
    lengths_to_offsets,
    row_sums,
    run_start_mask,
)
from hearthline.llm.frames import (
    add_computed_columns,
    limit_arrow_batch_size,
    chunks,
    to_valid_utf8,
)

UNDETERMINED = "und"
PROFILE_SIZE = 400
MAX_LANGUAGES = 500
MIN_SCORE = 0.2

_CODE_POINT_BITS = 21
_SPACE = 1


@dataclass(frozen=True)
class LanguageProfiles:
    """The ``size`` most frequent n-grams per language, in rank order, as packed code points."""

    grams: dict[str, np.ndarray]
    size: int


def fit_language_profiles(
    docs: DataFrame,
    size: int = PROFILE_SIZE,
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageProfiles:
    """Count n-grams over the full texts and keep the most frequent ones for each language.

    Counts are pre-aggregated map-side, so a dominant language does not skew the shuffle. Rows with
    a null language or no letters are ignored, duplicate rows count each time, and frequency ties
    are broken by n-gram length, then code points. Empty input produces no profiles.

    Raises:
        ValueError: If there are more than ``MAX_LANGUAGES`` languages. The limit bounds the size
            of the profiles sent to each task.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled_docs = docs.select(
        col(quoted(lang_column)).cast("string").alias("lang"),
        to_valid_utf8(text_column).alias("text"),
    ).filter("lang IS NOT NULL")
    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "gram")
    profile_rows = (
        labelled_docs.mapInArrow(
            _count_ngrams_by_language, "lang string, gram bigint, count bigint"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= size)
        .groupBy("lang")
        .agg(expr("sort_array(collect_list(struct(rank, gram))).gram AS grams"))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profile_rows) > MAX_LANGUAGES:
        raise ValueError(f"{lang_column} holds more than {MAX_LANGUAGES} languages")
    return LanguageProfiles(
        {row.lang: np.array(row.grams) for row in profile_rows}, size
    )


def identify_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text_column: str = "text",
    output_columns: tuple[str, str] = ("lang_pred", "score"),
) -> DataFrame:
    """Add the predicted language and a score from 0 (no shared n-grams) to 1 (identical ranking).

    Texts are never truncated, and each row is classified independently. Texts that are null or have
    no letters get ``und`` with score 0, as do all texts if there are no profiles. Ties resolve to
    the first language by name. Empty input produces empty output.
    """
    language_names = np.array([*profiles.grams, UNDETERMINED], dtype=object)
    size = profiles.size

    def predict_language(texts: pa.Array) -> dict[str, np.ndarray]:
        offsets, ngrams, ranks = _build_text_profiles(texts, size)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        ngram_ids = encoded.indices.to_numpy()
        max_distance = size * np.diff(offsets)
        distances = []
        for profile in profiles.grams.values():
            sort_order = np.argsort(profile)
            positions = sort_order[
                np.searchsorted(profile, unique_ngrams, sorter=sort_order)
                % len(profile)
            ]
            profile_ranks = np.where(
                profile[positions] == unique_ngrams, positions, 2 * size
            )[ngram_ids]
            distances.append(
                row_sums(np.minimum(np.abs(profile_ranks - ranks), size), offsets)
            )
        distances = np.stack([*distances, max_distance])
        language = np.where(
            max_distance > 0, language_names[distances.argmin(axis=0)], UNDETERMINED
        )
        score = (max_distance - distances.min(axis=0)) / np.maximum(max_distance, 1)
        return dict(zip(output_columns, (language, score)))

    schema_ddl = "{} string, {} double".format(*map(quoted, output_columns))
    return add_computed_columns(
        docs, to_valid_utf8(text_column), predict_language, schema_ddl
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to every language with a profile. Texts with no letters are always
    dropped. If there are no profiles to compare against, all other rows are kept.
    """
    if not profiles.grams:
        return docs.filter(to_valid_utf8(text_column).rlike(r"\p{L}"))
    lang_column = unique_column_name("_language", docs)
    score_column = unique_column_name("_score", docs)
    allowed_languages = list(profiles.grams if languages is None else languages)
    return (
        identify_language(docs, profiles, text_column, (lang_column, score_column))
        .filter(
            col(lang_column).isin(allowed_languages) & (col(score_column) >= min_score)
        )
        .drop(lang_column, score_column)
    )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        if len(languages.dictionary) > MAX_LANGUAGES:
            raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
        for chunk in chunks(batch["text"]):
            language_ids, ngrams, counts = _count_ngrams(
                batch["text"][chunk], languages.indices[chunk].to_numpy()
            )
            yield pa.record_batch(
                [languages.dictionary.take(language_ids), ngrams, counts],
                ["lang", "gram", "count"],
            )


def _build_text_profiles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``size`` most frequent n-grams of each text as (offsets, n-grams, ranks)."""
    row_ids, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
    order = np.argsort((row_ids << 32) - counts, kind="stable")
    ngrams_per_text = np.bincount(row_ids, minlength=len(texts))
    ranks = np.arange(len(order)) - np.repeat(
        lengths_to_offsets(ngrams_per_text)[:-1], ngrams_per_text
    )
    in_profile = ranks < size
    return (
        lengths_to_offsets(np.minimum(ngrams_per_text, size)),
        ngrams[order[in_profile]],
        ranks[in_profile],
    )


def _count_ngrams(texts: pa.Array, group_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count n-grams per group, returning (group ids, n-grams, counts) sorted by group and n-gram."""
    code_points, offsets = to_code_points(texts)
    unique_points = np.flatnonzero(np.bincount(code_points, minlength=1))
    normalized_points = [
        ord(c.lower()[0]) if c.isalpha() else ord(" ") for c in map(chr, unique_points)
    ]
    alphabet = np.unique([0, ord(" "), *normalized_points])
    base = len(alphabet)
    key_type = np.int32 if (int(group_ids.max()) + 1) * base**3 < 2**31 else np.int64
    symbol_lookup = np.zeros(unique_points.max(initial=0) + 1, key_type)
    symbol_lookup[unique_points] = np.searchsorted(alphabet, normalized_points)

    symbols = np.insert(symbol_lookup[code_points], offsets, _SPACE)
    group_prefix = np.repeat(group_ids.astype(key_type) * base**3, np.diff(offsets) + 1)
    is_letter = symbols != _SPACE
    bigrams = symbols[:-1] * base + symbols[1:]
    keys = np.concatenate(
        [
            (group_prefix + symbols[:-1])[is_letter[:-1]],
            (group_prefix + bigrams)[is_letter[:-1] | is_letter[1:]],
            (group_prefix[:-1] + bigrams[:-1] * base + symbols[2:])[is_letter[1:-1]],
        ]
    )
    keys.sort()
    run_starts = np.flatnonzero(run_start_mask(keys))
    key_prefix = keys[run_starts]
    ngrams = np.zeros(len(run_starts), np.int64)
    for position in range(3):
        key_prefix, symbol = np.divmod(key_prefix, base)
        ngrams |= alphabet[symbol] << position * _CODE_POINT_BITS
    return key_prefix.astype(np.int64), ngrams, np.diff(run_starts, append=len(keys))
