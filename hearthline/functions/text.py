"""Normalization of names and addresses for use as join keys."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    substring,
    translate,
    trim,
    when,
)

WITHHELD_ADDRESS = "0 undisclosed"


def normalize_name(name: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters, returning null if the result is empty.

    Non-ASCII letters keep their case, so the key is stable across locales and Unicode versions.
    """
    ascii_lowercased = translate(name, string.ascii_uppercase, string.ascii_lowercase)
    is_ascii = length(name) == octet_length(name)
    lowercased = when(is_ascii, lower(name)).otherwise(ascii_lowercased)
    return nullif(trim(lowercased), lit(""))


def normalize_address(address: Column | str) -> Column:
    """Apply ``normalize_name`` and collapse repeated spaces; null if the address is withheld."""
    return nullif(
        regexp_replace(normalize_name(address), "  +", " "), lit(WITHHELD_ADDRESS)
    )


def normalize_postal_code(postal_code: Column | str) -> Column:
    """Truncate a postal code to five characters, returning null if it is empty."""
    return nullif(substring(postal_code, 1, 5), lit(""))
