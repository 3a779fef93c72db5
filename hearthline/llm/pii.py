"""Detect and redact PII and secrets using regex matching, validation and context scoring.

Each batch is first prefiltered in Arrow with the recognizer's cheap trigger pattern, so Python only
scans texts that may contain a match. No shuffle is required. Offsets are zero-based code point
indices, and end offsets are exclusive.
"""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from hearthline.functions.names import quoted
from hearthline.llm.frames import add_computed_columns, to_valid_utf8

MIN_SCORE = 0.5

_CONTEXT_CHARS = 40
_CONTEXT_BONUS = 0.3
_CONTEXT_PENALTY = 0.2
_WORD_PATTERN = regex.compile(r"\p{L}+")
_NON_DIGIT_PATTERN = regex.compile("[^0-9]+")


def passes_luhn(text: str) -> bool:
    """Return whether the text has 12 to 19 digits and passes the payment card Luhn check."""
    digits = _NON_DIGIT_PATTERN.sub("", text)
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(text: str) -> bool:
    """Return whether an IBAN has valid mod-97 check digits."""
    iban = text.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _passes_routing_checksum(text: str) -> bool:
    return (
        sum(int(digit) * weight for digit, weight in zip(text, (3, 7, 1) * 3)) % 10 == 0
    )


def _is_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True


def _has_phone_length(text: str) -> bool:
    return 9 <= len(_NON_DIGIT_PATTERN.sub("", text)) <= 15


def _is_valid_ssn(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_random(text: str) -> bool:
    return len(set(text)) >= 8 and any(map(str.isdigit, text))


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII or secret.

    Attributes:
        kind: Entity type assigned to matching spans.
        pattern: Pattern in ``regex`` package syntax. Its leftmost, non-overlapping matches are the
            candidate spans.
        trigger: RE2 prefilter pattern. Must match every text that ``pattern`` matches.
        confirm: Validator for a candidate span. Invalid spans are dropped without retrying a
            shorter match.
        score: Base score of a valid span with no context words nearby.
        support: Space-separated lowercase context words that raise the score.
        doubt: Context words, in the same format, that lower the score.
        fills_gaps: Whether to drop spans that overlap a span from an earlier recognizer.
    """

    kind: str
    pattern: str
    trigger: str
    confirm: Callable[[str], bool] = bool
    score: float = 0.7
    support: str = ""
    doubt: str = ""
    fills_gaps: bool = False


_CARD_CONTEXT_WORDS = "card credit debit visa mastercard amex karte carte tarjeta"
_PHONE_CONTEXT_WORDS = "phone tel call mobile fax telefon téléphone teléfono"
_REFERENCE_NUMBER_CONTEXT_WORDS = "order invoice serial tracking isbn sku"
_HOST_CONTEXT_WORDS = "ip host server client address"

# (*SKIP) does not change the matches; it stops the search from restarting inside a long run of
# letters or digits. These four recognizers score at least MIN_SCORE even with the context penalty,
# so all of their spans are kept by default.
BASIC_RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        score=0.8,
        support="email mail contact courriel correo",
    ),
    Recognizer(
        "ip",
        r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
        trigger=r"[0-9]\.[0-9]+\.[0-9]",
        confirm=_is_ipv4,
        support=_HOST_CONTEXT_WORDS,
        doubt="version release section",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        trigger=r"[0-9]([ -]?[0-9]){11}",
        confirm=passes_luhn,
        support=_CARD_CONTEXT_WORDS,
        doubt=_REFERENCE_NUMBER_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        trigger=r"\+[0-9]",
        confirm=_has_phone_length,
        support=_PHONE_CONTEXT_WORDS,
        doubt=_REFERENCE_NUMBER_CONTEXT_WORDS,
    ),
)

# Maps each IBAN length to the codes of the countries that use it.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "AD CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_LENGTHS.items()
)
_PRIVATE_KEY_LABEL_PATTERN = "(?:[A-Z]+ )?PRIVATE KEY"

# The last two recognizers also detect card and phone numbers that are adjacent to other digits.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        rf"\b(?:{_IBAN_PATTERN})\b",
        trigger="[A-Z]{2}[0-9]{2}",
        confirm=passes_mod97,
        score=0.8,
        support="iban account bank konto compte cuenta",
    ),
    Recognizer(
        "secret",
        r"""(?i)(?:token|secret|password|api[_-]?key)["']? ?[:=] ?["']?\K[A-Z0-9/+_-]{16,}+""",
        trigger=r"""[:=] ?["']?[A-Za-z0-9/+_-]{16}""",
        confirm=_looks_random,
        score=0.6,
        support="bearer auth access private",
        doubt="placeholder dummy",
    ),
    Recognizer(
        "access_key",
        r"\b(?:A[KS]IA[A-Z2-7]{16}|gh[oprsu]_[A-Za-z0-9]{36})\b",
        trigger="A[KS]IA|gh[oprsu]_",
        confirm=_looks_random,
        support="key token auth access",
        doubt="placeholder dummy",
        fills_gaps=True,
    ),
    Recognizer(
        "private_key",
        rf"-----BEGIN {_PRIVATE_KEY_LABEL_PATTERN}-----[A-Za-z0-9+/=\s]++-----END {_PRIVATE_KEY_LABEL_PATTERN}-----",
        trigger="PRIVATE KEY-----",
        score=1.0,
    ),
    Recognizer(
        "url_login",
        r"://\K[^\s/:@]++:[^\s/@]++(?=@)",
        trigger="://[^/]*@",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}(?![\w:])",
        trigger="[0-9A-Fa-f]{4}:[0-9A-Fa-f]*:",
        confirm=_is_ipv6,
        score=0.6,
        support=_HOST_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        trigger="[0-9]-[0-9]{2}-[0-9]",
        confirm=_is_valid_ssn,
        score=0.5,
        support="ssn social security taxpayer",
        doubt=_REFERENCE_NUMBER_CONTEXT_WORDS,
        fills_gaps=True,
    ),
    Recognizer(
        "routing_number",
        r"\b[0-9]{9}\b",
        trigger="[0-9]{9}",
        confirm=_passes_routing_checksum,
        score=0.3,
        support="routing aba bank",
        doubt=_REFERENCE_NUMBER_CONTEXT_WORDS,
        fills_gaps=True,
    ),
    Recognizer(
        "formatted_card",
        r"\b[3-6][0-9]{3}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})\b",
        trigger=r"[0-9]([ -]?[0-9]){14}",
        confirm=passes_luhn,
        score=0.6,
        support=_CARD_CONTEXT_WORDS,
        doubt=_REFERENCE_NUMBER_CONTEXT_WORDS,
        fills_gaps=True,
    ),
    Recognizer(
        "formatted_phone",
        r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|\b[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b",
        trigger="[0-9]{3}[.-][0-9]{4}",
        score=0.5,
        support=_PHONE_CONTEXT_WORDS,
        doubt=_REFERENCE_NUMBER_CONTEXT_WORDS,
        fills_gaps=True,
    ),
)
RECOGNIZERS = BASIC_RECOGNIZERS + EXTENDED_RECOGNIZERS


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``pii_spans`` column with the kind, start, end and score of each detected span.

    Only spans scoring at least ``min_score`` are included. They are sorted by start offset, then by
    recognizer order, and spans of different kinds may overlap. A null or empty text has no spans.
    Each row is scanned independently, in linear time and without truncation. Empty input produces
    empty output.
    """

    def detect_spans(texts: pa.Array) -> dict[str, list]:
        return {"pii_spans": _find_spans(texts, recognizers, min_score)}

    schema = (
        "pii_spans array<struct<kind: string, start: int, end: int, score: double>>"
    )
    return add_computed_columns(docs, to_valid_utf8(text_column), detect_spans, schema)


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Replace the spans that ``find_pii`` detects with placeholders such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans are merged and use the first span's
    placeholder. Null texts and texts with no detected spans are unchanged.
    """

    def redact(texts: pa.Array) -> dict[str, list]:
        spans_by_row = _find_spans(texts, recognizers, min_score)
        return {text_column: list(map(_redact_spans, texts.to_pylist(), spans_by_row))}

    redacted = add_computed_columns(
        docs, to_valid_utf8(text_column), redact, f"{quoted(text_column)} string"
    )
    return redacted.select(*map(quoted, docs.columns))


def _find_spans(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[_Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        is_candidate = pc.match_substring_regex(texts, recognizer.trigger)
        for row_index in pc.indices_nonzero(is_candidate).to_pylist():
            text = texts[row_index].as_py()
            spans = [
                span
                for span in _iter_validated_spans(text, recognizer)
                if span.score >= min_score
            ]
            if spans and recognizer.fills_gaps:
                covered_mask = bytearray(len(text))
                for span in spans_by_row[row_index]:
                    covered_mask[span.start : span.end] = b"\1" * (
                        span.end - span.start
                    )
                spans = [
                    span
                    for span in spans
                    if not any(covered_mask[span.start : span.end])
                ]
            spans_by_row[row_index] += spans
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def _iter_validated_spans(text: str, recognizer: Recognizer) -> Iterator[_Span]:
    for match in regex.finditer(recognizer.pattern, text):
        if not recognizer.confirm(match[0]):
            continue
        start, end = match.span()
        left_context = text[max(0, start - _CONTEXT_CHARS) : start]
        right_context = text[end : end + _CONTEXT_CHARS]
        context_words = set(
            _WORD_PATTERN.findall(f"{left_context} {right_context}".lower())
        )
        score = (
            recognizer.score
            + _CONTEXT_BONUS
            * bool(context_words.intersection(recognizer.support.split()))
            - _CONTEXT_PENALTY
            * bool(context_words.intersection(recognizer.doubt.split()))
        )
        yield _Span(recognizer.kind, start, end, round(min(max(score, 0.0), 1.0), 6))


def _redact_spans(text: str | None, spans: list[_Span]) -> str | None:
    if not spans:
        return text
    parts, last_end = [], 0
    for span in spans:
        if span.start >= last_end:
            parts += [text[last_end : span.start], f"[{span.kind.upper()}]"]
        last_end = max(last_end, span.end)
    return "".join([*parts, text[last_end:]])
