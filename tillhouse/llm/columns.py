"""Column helpers for sanitizing text, building array literals and avoiding name collisions with input columns."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: Column | str) -> Column:
    """Convert text to valid UTF-8 and replace nulls with an empty string."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array that is a single node in the query plan, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def wrap(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack all columns of ``df`` into a ``row`` struct and add ``temp_columns`` alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_columns.items()),
    )


def unwrap(wrapped_df: DataFrame, **results: Column) -> DataFrame:
    """Unpack the ``row`` struct built by ``wrap`` and append ``results``, replacing columns of the same name."""
    passthrough = [
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return wrapped_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough),
        *(value.alias(name) for name, value in results.items()),
    )
