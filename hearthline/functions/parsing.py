"""Lenient parsers for numbers, dates and booleans stored as strings.

Each parser takes a SQL string expression and returns a SQL expression for the parsed value, which
is null if the input is unparseable. They never raise, regardless of ANSI mode, and do not depend
on the session time zone. They build SQL rather than Columns because they are applied to about
eighty fields at a time, where a JVM call per operator would take seconds.

Regexes guard the casts because Spark's own casting is too permissive for feed data: it accepts
``12d`` as 12.0, ``2026`` as a date and ``y`` as true.
"""

# Strings that represent a missing value in a CSV file.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_NUMBER_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
_DIGITS_PATTERN = r"^ *\d+ *\z"
_YEAR_FIRST_DATE_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d(?:[T ]|\z)"
_MONTH_FIRST_DATE_PATTERN = r"^ *(\d\d?)/(\d\d?)/(?!0000)(\d{4}) *\z"


def regex_literal(pattern: str) -> str:
    """Format a regex as a raw SQL string literal. The pattern must not contain single quotes."""
    return f"r'{pattern}'"


def is_missing(text: str) -> str:
    """Check whether the text is in ``MISSING_TOKENS`` (case-sensitive, without trimming)."""
    return f"{text} IN {MISSING_TOKENS}"


def null_if_missing(text: str) -> str:
    """Replace missing-value tokens with null."""
    return f"IF({is_missing(text)}, NULL, {text})"


def parse_number(text: str) -> str:
    """Parse a finite double from formats such as ``3``, ``3.``, ``.5`` and ``7.5E+05``."""
    # Modulo infinity leaves finite numbers unchanged and turns an overflow into NaN.
    finite_value = f"nanvl(double({text}) % double('inf'), NULL)"
    return (
        f"IF({text} != '' AND {_matches(text, _NUMBER_PATTERN)}, {finite_value}, NULL)"
    )


def parse_key(text: str) -> str:
    """Parse a string of digits as a bigint, returning null on overflow."""
    return f"IF({_matches(text, _DIGITS_PATTERN)}, try_cast({text} AS BIGINT), NULL)"


def parse_date(text: str) -> str:
    """Parse a valid ``M/d/yyyy`` or ``yyyy-MM-dd`` date, ignoring any time after the latter."""
    return f"""try_cast(CASE
        WHEN {_matches(text, _YEAR_FIRST_DATE_PATTERN)} THEN substring(ltrim({text}), 1, 10)
        WHEN {_matches(text, _MONTH_FIRST_DATE_PATTERN)}
        THEN regexp_replace({text}, {regex_literal(_MONTH_FIRST_DATE_PATTERN)}, '$3-$1-$2')
    END AS DATE)"""


def parse_boolean(text: str) -> str:
    """Parse ``true`` or ``false``, case-insensitively."""
    return f"CASE lower(trim({text})) WHEN 'true' THEN true WHEN 'false' THEN false END"


def parse_text(text: str) -> str:
    """Return the text unchanged, or null if it is empty."""
    return f"IF({text} = '', NULL, {text})"


_PARSERS = {
    "double": parse_number,
    "bigint": parse_key,
    "date": parse_date,
    "boolean": parse_boolean,
    "string": parse_text,
}


def parse_as(text: str, data_type: str) -> str:
    """Parse the text as the given Spark data type."""
    return _PARSERS[data_type](text)


def infer_cell_type(text: str, fits: str = "true") -> str:
    """Infer ``integer``, ``double``, ``boolean`` or ``string`` (including dates); null if missing.

    A whole number is classified as an integer only if the SQL predicate ``fits`` is true.
    """
    return f"""CASE WHEN {text} IS NULL OR {is_missing(text)} THEN NULL
                    WHEN {_matches(text, _INTEGER_PATTERN)} AND {fits} THEN 'integer'
                    WHEN {parse_number(text)} IS NOT NULL THEN 'double'
                    WHEN {parse_boolean(text)} IS NOT NULL THEN 'boolean'
                    ELSE 'string' END"""


def infer_column_type(cell_types: str) -> str:
    """Aggregate ``infer_cell_type`` results to the narrowest common type; ``empty`` if none."""
    return f"""CASE WHEN count({cell_types}) = 0 THEN 'empty'
                    WHEN bool_and({cell_types} = 'boolean') THEN 'boolean'
                    WHEN bool_and({cell_types} = 'integer') THEN 'integer'
                    WHEN bool_and({cell_types} IN ('integer', 'double')) THEN 'double'
                    ELSE 'string' END"""


def _matches(text: str, pattern: str) -> str:
    return f"{text} RLIKE {regex_literal(pattern)}"
