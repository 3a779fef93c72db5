"""SentencePiece encoding and decoding, producing the same ids as the SentencePiece library.

Neither operation shuffles. To encode, a task splits a batch of texts into words, builds a suffix
array over the concatenated distinct words (see ``piece_lattice``), and copies each word's ids to
all of its occurrences.
"""

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, is_valid_utf8

from hearthline.functions.names import quoted
from hearthline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    ranges,
    slice_by_weight,
    to_string_array,
    to_utf8_bytes,
)
from hearthline.llm.frames import add_computed_columns, chunks, to_valid_utf8
from hearthline.llm.piece_lattice import PieceLattice
from hearthline.llm.piece_model import PieceModel

# Larger batches have a lower proportion of distinct words, so deduplication saves more work.
_BATCH_BYTES = 9 << 20
_INDEXED_BYTES = 256 << 10


def encode(
    docs: DataFrame,
    model: PieceModel,
    text_column: str = "text",
    output_column: str = "token_ids",
) -> DataFrame:
    """Add each text's piece ids, without BOS or EOS tokens.

    A null text yields null, and an empty text yields an empty list. Rows are encoded independently
    and without truncation, so duplicate rows get identical ids and empty input produces empty
    output. Text that matches a control piece, such as ``<s>``, is encoded as ordinary text. Ties
    are broken as in SentencePiece: by the leftmost merge, or by the longest last piece in a unigram
    model.
    """
    encoder = _make_encoder(model)

    def encode_pieces(texts: pa.Array) -> dict[str, pa.Array]:
        return {output_column: encoder(texts)}

    output_schema = f"{quoted(output_column)} array<int>"
    return add_computed_columns(
        docs, to_valid_utf8(text_column), encode_pieces, output_schema, _BATCH_BYTES
    )


def decode(
    docs: DataFrame,
    model: PieceModel,
    ids_column: str = "token_ids",
    output_column: str = "text",
) -> DataFrame:
    """Add the text decoded from each list of piece ids.

    The result is the original text after the model's normalization; a literal U+2581 decodes to a
    space. A null list yields null. Control pieces decode to an empty string, null or
    out-of-vocabulary ids to the unknown piece, and byte pieces that are invalid UTF-8 to U+FFFD.
    """
    decoder = _make_decoder(model)

    def decode_pieces(id_lists: pa.Array) -> dict[str, pa.Array]:
        return {output_column: decoder(id_lists)}

    output_schema = f"{quoted(output_column)} string"
    return add_computed_columns(
        docs, col(quoted(ids_column)), decode_pieces, output_schema
    )


def encode_with_round_trip_check(
    docs: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the exact input).

    A null text has null ids and 0 tokens, and passes the check. Encoding and decoding run in one
    Python worker, which uses much less memory than ``encode`` followed by ``decode``.
    """
    encoder = _make_encoder(model)
    decoder = _make_decoder(model)

    def encode_and_decode(texts: pa.Array) -> dict[str, pa.Array]:
        ids = encoder(texts)
        matches = [pc.equal(decoder(ids[chunk]), texts[chunk]) for chunk in chunks(ids)]
        return {
            "token_ids": ids,
            "n_tokens": pc.list_value_length(ids).fill_null(0).cast(pa.int64()),
            "round_trip": pa.concat_arrays(matches).fill_null(True),
        }

    output_schema = "token_ids array<int>, n_tokens bigint, round_trip boolean"
    encoded_df = add_computed_columns(
        docs, to_valid_utf8(text_column), encode_and_decode, output_schema, _BATCH_BYTES
    )
    is_invalid_utf8 = is_valid_utf8(col(quoted(text_column)).cast("string")).eqNullSafe(
        False
    )
    return encoded_df.withColumn("round_trip", col("round_trip") & ~is_invalid_utf8)


def _make_encoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    lattice = PieceLattice(model)
    pieces_span_words = any(re.search("[^ ] ", piece) for piece in model.piece_ids)

    def encode_batch(texts: pa.Array) -> pa.Array:
        data, text_offsets = to_utf8_bytes(model.normalize(texts))
        is_word_start = np.zeros(len(data) + 1, bool)
        if not pieces_span_words:
            is_space = np.frombuffer(data, np.uint8) == ord(" ")
            is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[text_offsets] = True
        word_starts = np.flatnonzero(is_word_start)
        words = to_string_array(data, word_starts).dictionary_encode()
        word_chunks = slice_by_weight(
            pc.binary_length(words.dictionary).to_numpy(), _INDEXED_BYTES
        )
        encoded_chunks = [
            lattice.encode(words.dictionary[chunk]) for chunk in word_chunks
        ]
        encoded_words = pa.chunked_array(
            encoded_chunks, pa.list_(pa.int32())
        ).combine_chunks()
        encoded_offsets = encoded_words.offsets.to_numpy()
        word_indices = words.indices.to_numpy()
        token_counts = np.diff(encoded_offsets)[word_indices]
        ids = encoded_words.values.to_numpy()[
            ranges(encoded_offsets[word_indices], token_counts)
        ]
        id_offsets = lengths_to_offsets(token_counts)[
            np.searchsorted(word_starts, text_offsets)
        ]
        return to_list_array(ids, id_offsets, texts.is_null())

    return encode_batch


def _make_decoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    surfaces = model.surfaces
    unknown_id = model.unknown_id
    has_prefix = pc.starts_with(surfaces, " ").to_numpy(False) & model.adds_dummy_prefix
    has_prefix[unknown_id] = False
    if model.byte_ids is not None:
        has_prefix[model.byte_ids] = False

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(surfaces)), ids, unknown_id)
        data, piece_offsets = to_utf8_bytes(surfaces.take(ids))
        text_offsets = piece_offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        first_nonempty_piece = (
            np.searchsorted(piece_offsets, text_offsets[:-1], "right") - 1
        )
        starts = (
            text_offsets[:-1]
            + has_prefix[np.append(ids, unknown_id)[first_nonempty_piece]]
        )
        texts = [
            data[start:end].decode(errors="replace")
            for start, end in zip(starts, text_offsets[1:])
        ]
        return pa.array(texts, pa.string(), mask=id_lists.is_null().to_numpy(False))

    return decode_batch
