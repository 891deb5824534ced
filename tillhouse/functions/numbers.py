"""Sum aggregations that guard against overflow and NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Check that ``value`` is neither NaN nor infinite (Spark orders NaN above infinity). Nulls propagate."""
    return F.abs(value) < float("inf")


def finite_sum(column: str) -> Column:
    """Sum the finite values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(F.when(is_finite(column), F.col(column))), F.lit(0.0))


def exact_sum(value: Column) -> Column:
    """Sum the integers in a group as ``decimal(38,0)``, returning 0 if there are none."""
    return F.coalesce(F.sum(value.cast("decimal(38,0)")), F.lit(0))
