"""Column casts that behave the same regardless of the session's ANSI mode."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import parse_value


def cast_columns(
    df: DataFrame, types: Mapping[str, str], strict: bool = True
) -> DataFrame:
    """Cast the columns in ``types``, converting empty strings to null.

    An invalid value fails the job if ``strict`` is set, and becomes null otherwise.
    """
    casts = {}
    for name, type_name in types.items():
        value, cast_failed = _cast(df, name, type_name)
        message = F.concat(
            F.lit(f"{name} cannot be cast to {type_name}: "), F.col(name).cast("string")
        )
        casts[name] = (
            F.when(cast_failed, F.raise_error(message)).otherwise(value)
            if strict
            else value
        )
    return df.withColumns(casts)


def uncastable_columns(df: DataFrame, types: Mapping[str, str]) -> Column:
    """Return the comma-separated names of a row's columns that ``cast_columns`` cannot cast, or null if there are none."""
    names = (
        F.when(_cast(df, name, types[name])[1], name)
        for name in df.columns
        if name in types
    )
    return F.nullif(F.concat_ws(",", *names), F.lit(""))


def _cast(df: DataFrame, name: str, type_name: str) -> tuple[Column, Column]:
    source = F.col(name)
    if dict(df.dtypes)[name] == "string":
        value = parse_value(source, type_name)
        is_present = source != ""
    else:
        value = source.try_cast(type_name)
        is_present = source.isNotNull()
    return value, is_present & value.isNull()
