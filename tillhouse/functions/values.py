"""Typed value parsing and type inference for string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.dates import is_time_of_day, parse_iso_date
from tillhouse.functions.numbers import is_finite
from tillhouse.functions.text import matches

# Accepted formats for numeric types.
INTEGER = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?[0-9]{1,29}(?:\.[0-9]{1,9})?"
FLOAT_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?"

STORED_TYPES = ("bigint", "double", "date")
INFERRED_TYPES = (*STORED_TYPES, "time")


def parse_value(text: Column, type_name: str) -> Column:
    """Parse ``text`` as ``type_name``, returning null if it is invalid.

    Types used by the feeds are parsed strictly, with no spaces allowed. Other types fall back to ``try_cast``.
    """
    match type_name:
        case "string":
            return text
        case "bigint":
            return F.when(matches(text, INTEGER), text).try_cast(type_name)
        case "decimal(38,9)":
            return F.when(matches(text, DECIMAL_PATTERN), text).try_cast(type_name)
        case "double":
            number = F.when(matches(text, FLOAT_PATTERN), text).try_cast(type_name)
            return F.when(is_finite(number), number)
        case "date":
            return parse_iso_date(text)
        case "time":
            return F.when(is_time_of_day(text), text)
    return text.try_cast(type_name)


def compatible_type_mask(text: Column, types: Sequence[str]) -> Column:
    """Return a bitmask of the ``types`` that ``text`` parses as. Null or empty text implies no type and yields null."""
    bits = (
        parse_value(text, name).isNotNull().cast("int") * 2**i
        for i, name in enumerate(types)
    )
    return F.when(text != "", sum(bits))


def first_compatible_type(type_mask: Column, types: Sequence[str]) -> Column:
    """Return the first of ``types`` whose bit is set in ``type_mask``, defaulting to ``string``."""
    candidates = (
        F.when(type_mask.bitwiseAND(2**i) > 0, name) for i, name in enumerate(types)
    )
    return F.coalesce(*candidates, F.lit("string"))


def inferred_type(text: Column, types: Sequence[str] = INFERRED_TYPES) -> Column:
    """Infer the first of ``types`` that is compatible with all non-empty values in a group.

    Fall back to ``string`` if no type matches or there are no non-empty values.
    """
    return first_compatible_type(F.bit_and(compatible_type_mask(text, types)), types)
