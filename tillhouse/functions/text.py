"""String helpers for names, default values and alphanumeric identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``. Unlike ``$``, this does not allow a trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def is_blank(text: Column | str) -> Column:
    """Check whether ``text`` is empty or contains only spaces."""
    return F.ltrim(text) == ""


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase ``text``, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def full_name(
    first_name: Column | str, last_name: Column | str, separator: str
) -> Column:
    """Concatenate the first and last name with ``separator``, returning null if either is null."""
    return F.concat(first_name, F.lit(separator), last_name)


def fill_default(value: Column | str, default: object) -> Column:
    """Replace nulls with ``default``. Empty strings are preserved."""
    return F.coalesce(value, F.lit(default))


def extract_digits(text: Column | str) -> Column:
    """Extract all digits from ``text`` as a single ``bigint``, e.g. ``4B2A`` becomes 42.

    Return null if there are no digits or the number overflows 64 bits.
    """
    return F.regexp_replace(text, "[^0-9]+", "").try_cast("bigint")


def extract_letters(text: Column | str, default: str) -> Column:
    """Return the letters a-z in lowercased ``text`` (``4B2A`` becomes ``ba``), or ``default`` if there are none."""
    return fill_default(
        F.nullif(F.regexp_replace(F.lower(text), "[^a-z]+", ""), F.lit("")), default
    )
