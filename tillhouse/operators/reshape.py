"""Unnesting, repeating and combining rows."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import get_shuffle_partitions

COPIES_PER_TASK = 50_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unnest_records(
    df: DataFrame, array_col: str, fields: Sequence[str] = ("*",)
) -> DataFrame:
    """Explode an array of structs into one row per element, with the parent columns and the element's ``fields``.

    A null or empty array produces no rows, and a null element produces null fields.
    """
    parent_cols = [name for name in df.columns if name != array_col]
    exploded = df.select(*parent_cols, F.explode(array_col).alias("_element"))
    return exploded.select(*parent_cols, *(f"_element.{field}" for field in fields))


def select_except(
    df: DataFrame, leading: Sequence[Column | str], excluded: Collection[str]
) -> DataFrame:
    """Select the ``leading`` columns, followed by all columns not in ``excluded`` in their original order."""
    return df.select(*leading, *(name for name in df.columns if name not in excluded))


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    With a plain ``withColumn``, the optimizer inlines the expression into every filter that references it.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str, block: int = COPIES_PER_TASK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, numbering the copies from 1 in ``index_col``.

    A row with more than ``block`` copies is first split into blocks, which are exploded by different tasks.
    """
    count = F.col(count_col).cast("bigint")
    one = F.lit(1).cast("bigint")
    single_block = df.filter(count.between(1, block)).withColumn("_first", one)
    multi_block = (
        df.filter(count > block)
        .withColumn(
            "_first", F.explode(F.sequence(one, count, F.lit(block).cast("bigint")))
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_first")
    )
    copy_indices = F.sequence("_first", F.least(F.col("_first") + (block - 1), count))
    return (
        single_block.unionByName(multi_block)
        .withColumn(index_col, F.explode(copy_indices))
        .drop("_first", count_col)
    )


def number_duplicates(df: DataFrame, index_col: str) -> DataFrame:
    """Number identical rows from 1. Only a count per distinct row is shuffled, however many duplicates it has."""
    return repeat_rows(
        df.groupBy(*df.columns).agg(F.count("*").alias("_copies")), "_copies", index_col
    )


def distinct_dates(df: DataFrame, date_col: Column | str) -> list[date]:
    """Collect the distinct non-null dates in ascending order. The result is bounded by the date range, not the row count."""
    return sorted(
        row[0] for row in df.select(date_col).distinct().collect() if row[0] is not None
    )


def partition_counts(df: DataFrame, date_col: str) -> DataFrame:
    """Return the ``row_count`` for each date."""
    return df.groupBy(date_col).agg(F.count("*").alias("row_count"))


def require_unique(df: DataFrame, key: str) -> None:
    """Raise ``ValueError`` if ``key`` has duplicate non-null values."""
    duplicate_value = (
        df.groupBy(key).count().filter("count > 1").agg(F.min(key)).first()[0]
    )
    if duplicate_value is not None:
        raise ValueError(f"{key} {duplicate_value} occurs more than once.")
