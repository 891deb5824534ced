"""SQL ``MERGE`` semantics for tables with duplicate or null keys.

Source rows with a null or new key are inserted, including duplicates. A single source row for an existing
key overwrites all target rows with that key, even with null values. Multiple source rows for an existing key
are ambiguous and are not applied. Target keys missing from the source are left unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup, bloom_prefilter
from tillhouse.operators.reshape import repeat_rows
from tillhouse.operators.skew import find_hot_keys


def plan_upsert(
    target: DataFrame, source: DataFrame, key: str, sequence_col: str
) -> DataFrame:
    """Plan the merge of the batches in ``source`` into ``target``, ordered by ``sequence_col``.

    All batches are handled in one pass: each key keeps its initial row count and takes the values from the
    last batch that has exactly one row for it. Returns the relevant source rows with a ``copies`` column:
    the number of times to write the row, or 0 for an ambiguous update. Target keys missing from the source
    are not shuffled.
    """
    target_keys = bloom_prefilter(target, source, [key]).select(
        key, F.lit(None).alias(sequence_col)
    )
    counts = (
        source.select(key, sequence_col)
        .unionByName(target_keys)
        .dropna(subset=[key])
        .groupBy(key, sequence_col)
        .count()
    )

    window = Window.partitionBy(key).orderBy(F.asc_nulls_first(sequence_col))
    is_first = F.row_number().over(window) == 1
    is_unique = F.col("count") == 1
    last_unique_batch = F.max(F.when(is_unique, F.col(sequence_col))).over(
        Window.partitionBy(key)
    )
    copies = (
        F.when(F.col(sequence_col) == last_unique_batch, F.first("count").over(window))
        .when(is_first & last_unique_batch.isNull(), 1)
        .when(~is_first & ~is_unique, 0)
    )
    decisions = counts.select(key, sequence_col, copies.alias("copies")).dropna()

    null_key_df = source.filter(F.isnull(key)).withColumn(
        "copies", F.lit(1).cast("bigint")
    )
    return lookup(
        source, decisions, [key, sequence_col], "inner", hot=find_hot_keys(source, key)
    ).unionByName(null_key_df)


def ambiguous_rows(plan: DataFrame) -> DataFrame:
    """Return the source rows that were skipped because their batch had multiple rows for an existing key."""
    return plan.filter("copies = 0").drop("copies")


def upserted_keys(plan: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys that the plan inserts or updates."""
    return plan.filter("copies > 0").select(key).distinct()


def apply_upsert(target: DataFrame, plan: DataFrame, key: str) -> DataFrame:
    """Return ``target`` with the merge plan applied."""
    unchanged_df = lookup(target, upserted_keys(plan, key), [key], "left_anti")
    return unchanged_df.unionByName(repeat_rows(plan, "copies", "_copy").drop("_copy"))
