import pytest
from pyspark.sql.functions import lit, size

from hearthline.llm import licenses
from hearthline.llm.frames import look_up
from hearthline.llm.license_templates import LICENSE_NOTICES
from hearthline.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_prose,
)
from tests.support import physical_plan, collect_sorted_rows


def collect_license_spans(scanned_df):
    return [
        [
            (span["label"], span["first_word"], span["last_word"], span["similarity"])
            for span in spans
        ]
        for spans in collect_by_doc_id(scanned_df, "license_spans")
    ]


def test_license_names_match_whole_words_at_every_position(spark):
    texts = [
        "MIT License, mit-LICENSE\nApache license",
        "the GNU Lesser General Public License",
        "submit license, MIT licenses, general public, MİT license, apache  x license",
        f"{generate_prose(0, 50_000)} CC BY-NC",
    ]
    assert collect_license_spans(scan_licenses(documents(spark, texts))) == [
        [("mit", 0, 1, 1.0), ("mit", 2, 3, 1.0), ("apache", 4, 5, 1.0)],
        [("lgpl", 2, 5, 1.0), ("gpl", 3, 5, 1.0)],
        [],
        [("cc-by-nc", 50_000, 50_002, 1.0)],
    ]


def test_matches_edited_notice_as_one_span_and_ignores_fragment(spark):
    notice = dict(LICENSE_NOTICES)["mit"]
    edited = notice.replace("any person", "any nice little person").replace(
        "modify, ", ""
    )
    texts = [f"See: {edited} end", f"{notice} {notice}", notice[:110]]
    [(label, first_word, last_word, similarity)], repeated_spans, fragment_spans = (
        collect_license_spans(scan_licenses(documents(spark, texts)))
    )
    assert (label, first_word, last_word) == ("mit", 1, 50) and 0.85 < similarity < 1
    assert repeated_spans == [("mit", 0, 48, 1.0), ("mit", 49, 97, 1.0)]
    assert fragment_spans == []


def test_handles_edge_cases_duplicates_and_empty_input_without_python_udfs(spark):
    texts = [*EDGE_CASE_TEXTS, "MIT License", "MIT License", "no such thing"]
    docs = documents(spark, texts, [*range(8), None, None, None])
    scanned_df = scan_licenses(
        docs.withColumns({"n_words": lit("old"), "_words": lit(1)})
    )
    assert collect_sorted_rows(
        scanned_df.filter("doc_id IS NULL"), "n_words", size("license_spans"), "_words"
    ) == [
        (2, 1, 1),
        (2, 1, 1),
        (3, 0, 1),
    ]
    assert collect_by_doc_id(scanned_df.filter("doc_id < 4"), "n_words") == [0, 0, 0, 1]
    assert "Python" not in physical_plan(scanned_df)
    assert collect_sorted_rows(scan_licenses(documents(spark, []))) == []


def test_case_folding_is_ascii_only(spark):
    texts = [
        "KEEP IT",
        "é KEEP IT",
        "\N{KELVIN SIGN}eep it",
        "keep İt",
        "ÉTÉ LIBRE",
        "été libre",
    ]
    docs = documents(spark, texts)
    ascii_template = ("keep", "keep it")
    ascii_spans = [[("keep", 0, 1, 1.0)], [("keep", 1, 2, 1.0)], [], []]
    assert collect_license_spans(scan_licenses(docs, [ascii_template])) == [
        *ascii_spans,
        [],
        [],
    ]
    accented_df = scan_licenses(docs, [ascii_template, ("free", "ÉtÉ libre")])
    assert collect_license_spans(accented_df) == [
        *ascii_spans,
        [("free", 0, 1, 1.0)],
        [],
    ]

    homoglyph_df = documents(spark, ["\N{KELVIN SIGN} a b c d e f g h i j"])
    scanned_df = scan_licenses(homoglyph_df, [("letters", "k a b c d e f g h i j")])
    assert collect_license_spans(scanned_df) == [[("letters", 1, 10, 18 / 19)]]


def test_splits_words_on_non_alphanumeric_ascii_but_not_invalid_utf8(spark):
    scanned_df = scan_licenses(
        documents(spark, [f"MIT{chr(code)}License" for code in range(256)])
    )
    delimiter_flags = [code < 128 and not chr(code).isalnum() for code in range(256)]
    assert collect_by_doc_id(scanned_df, "n_words") == [
        1 + is_delimiter for is_delimiter in delimiter_flags
    ]
    assert list(map(bool, collect_license_spans(scanned_df))) == delimiter_flags

    # Synthetic text containing invalid UTF-8 bytes.
    malformed_text = lit(b"a\xe2 \xff\xc3 MIT License \xf0\x9f").cast("string")
    scanned_df = scan_licenses(
        documents(spark, [""]).withColumn("text", malformed_text)
    )
    assert collect_license_spans(scanned_df) == [[("mit", 2, 3, 1.0)]]
    assert collect_by_doc_id(scanned_df, "n_words") == [5]


def capture_scan_plans(spark, monkeypatch):
    """Return the physical plans of the n-grams passed to the template lookup and of the result."""
    plans = []

    def look_up_spy(df, *args):
        plans.append(physical_plan(df))
        return look_up(df, *args)

    monkeypatch.setattr(licenses, "look_up", look_up_spy)
    scanned_df = scan_licenses(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    )
    return plans[0], physical_plan(scanned_df)


def test_plan_avoids_translate_on_full_text(spark, monkeypatch):
    for plan in capture_scan_plans(spark, monkeypatch):
        assert (
            "regexp_extract_all(" in plan
            and "regexp_extract_all(translate(" not in plan
        )


def test_ngrams_are_filtered_and_hashed_without_interpreted_lambdas(spark, monkeypatch):
    ngram_plan, _ = capture_scan_plans(spark, monkeypatch)
    assert "INSET" in ngram_plan and "lambdafunction" not in ngram_plan


@pytest.mark.parametrize("gram_words", [1, 3, 6])
def test_ngrams_cover_text_boundaries_for_any_length(spark, gram_words):
    templates = [("short", "a b"), ("long", "c d e f")]
    texts = [None, "", "a", "a b", "c d e", "c d e f", "a b x c d e f", "c d e f a b"]
    assert collect_license_spans(
        scan_licenses(documents(spark, texts), templates, gram_words)
    ) == [
        [],
        [],
        [],
        [("short", 0, 1, 1.0)],
        [],
        [("long", 0, 3, 1.0)],
        [("short", 0, 1, 1.0), ("long", 3, 6, 1.0)],
        [("long", 0, 3, 1.0), ("short", 4, 5, 1.0)],
    ]


def test_custom_templates(spark):
    scanned_df = scan_licenses(documents(spark, ["a WTFPL b"]), [("own", "wtfpl")])
    assert collect_license_spans(scanned_df) == [[("own", 1, 1, 1.0)]]
    with pytest.raises(ValueError, match="must have a word"):
        scan_licenses(documents(spark, []), [("own", "?")])
