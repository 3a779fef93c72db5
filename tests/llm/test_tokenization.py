import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from hearthline.llm.corpus import load_tokenizer
from hearthline.llm.piece_model import load_piece_model
from hearthline.llm.suffix_array import find_all_occurrences
from hearthline.llm.tokenization import decode, encode, encode_with_round_trip_check
from hearthline.sources.literals import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_prose,
)
from tests.support import physical_plan


@pytest.fixture(scope="module")
def model():
    return load_tokenizer()


def write_model(path, pieces):
    """Write a synthetic unigram model from (text, score, piece type) tuples and return its path."""
    entries = [
        b"\x0a%c%s\x15%s\x18%c"
        % (len(text.encode()), text.encode(), struct.pack("<f", score), piece_type)
        for text, score, piece_type in [("<unk>", 0, 2), *pieces]
    ]
    path.write_bytes(b"".join(b"\x0a%c%s" % (len(entry), entry) for entry in entries))
    return str(path)


@given(
    st.lists(st.integers(1, 3), max_size=60),
    st.lists(
        st.lists(st.integers(1, 4), min_size=1, max_size=5), min_size=1, max_size=8
    ),
)
@example(
    [1, 2] * 40 + [3] + [1, 2] * 15,
    [[1, 2] * 20, [2, 1] * 9, [1, 2] * 12 + [3], [1] * 17],
)
@example(
    [*range(1, 40_000), *[7] * 50, 8],
    [[7] * 33, [7] * 9 + [8], [5, 6, 7], [6, 7, 50_000]],
)
def test_suffix_array_finds_all_occurrences(text, patterns):
    padded = np.array(
        [pattern + [0] * (40 - len(pattern)) for pattern in patterns], np.uint32
    )
    assert sorted(zip(*find_all_occurrences(np.array(text, np.uint32), padded))) == [
        (pattern_index, start)
        for pattern_index, pattern in enumerate(patterns)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]


@given(texts=st.lists(st.none() | st.text() | st.text(" ▁\ta\x00")))
def test_normalization_matches_sentencepiece(model, texts):
    expected = [
        model.normalizer.normalize(text or "").replace("▁", " ") for text in texts
    ]
    assert model.normalize(pa.array(texts, pa.string())).to_pylist() == expected


def test_bpe_ids_match_sentencepiece(spark, model):
    rng = random.Random(0)
    pieces = list(model.piece_ids)
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> <0x41> <unk></s>",
        *(
            f"{' ' * run_length}a{' ' * run_length}b{char * run_length}"
            for run_length in range(1, 40)
            for char in "-=*a"
        ),
        *("".join(rng.choices(pieces, k=30)) for _ in range(1500)),
        *("".join(rng.choices("  \nethrinao._-é😀", k=80)) for _ in range(500)),
        "ab" * 5000,
        generate_prose(1, 300_000),
    ]
    result = (
        encode_with_round_trip_check(documents(spark, texts), model)
        .toArrow()
        .sort_by("doc_id")
    )
    expected = [
        None if text is None else model.normalizer.encode(text) for text in texts
    ]
    assert result["token_ids"].to_pylist() == expected
    assert result["n_tokens"].to_pylist() == [len(ids or []) for ids in expected]
    assert all(result["round_trip"].to_pylist())


def test_unigram_ids_match_sentencepiece_including_ties(spark, tmp_path):
    rng = random.Random(1)
    subwords = {"".join(rng.choices("abc▁", k=rng.randint(2, 4))) for _ in range(60)}
    pieces = [(text, -rng.randint(1, 6), 1) for text in [*"abc▁", *sorted(subwords)]]
    unigram_model = load_piece_model(write_model(tmp_path / "made_up.model", pieces))
    texts = ["".join(rng.choices("aabbcc x", k=rng.randint(0, 50))) for _ in range(400)]
    encoded_df = encode(documents(spark, texts), unigram_model)
    assert collect_by_doc_id(
        encoded_df, "token_ids"
    ) == unigram_model.normalizer.encode(texts)


def test_rejects_user_defined_pieces(tmp_path):
    with pytest.raises(ValueError, match="User-defined"):
        load_piece_model(
            write_model(tmp_path / "made_up.model", [("a", -1, 1), ("<tag>", 0, 4)])
        )


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    hello_ids = model.normalizer.encode("Hello there")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [model.byte_ids[0xFF].item()],
        [-1],
        [None],
        [10**6],
        [1],
    ]
    tokens_df = create_literal_df(
        spark, enumerate(id_lists), "doc_id bigint, token_ids array<int>"
    )
    expected = [None, "", "Hello there", "�", " ⁇ ", " ⁇ ", " ⁇ ", ""]
    assert collect_by_doc_id(decode(tokens_df, model), "text") == expected


def test_whitespace_marker_fails_round_trip_and_other_columns_are_preserved(
    spark, model
):
    docs = documents(spark, ["a▁b", "a b", "a b"], [1, 2, 2])
    result_df = encode_with_round_trip_check(
        docs.withColumns({"token_ids": lit(0), "_decoded": lit(7)}), model
    )
    assert collect_by_doc_id(result_df, "round_trip") == [False, True, True]
    assert collect_by_doc_id(result_df, "_decoded") == [7, 7, 7]
    assert "Exchange" not in physical_plan(result_df)


def test_invalid_utf8_fails_round_trip(spark, model):
    # The second row deliberately contains invalid UTF-8.
    docs = spark.sql("VALUES (1, 'a'), (2, string(X'61FF')) AS docs(doc_id, text)")
    assert collect_by_doc_id(
        encode_with_round_trip_check(docs, model), "round_trip"
    ) == [True, False]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_null_or_empty_text(spark, model, texts):
    assert collect_by_doc_id(
        encode_with_round_trip_check(documents(spark, texts), model), "n_tokens"
    ) == [0] * len(texts)
