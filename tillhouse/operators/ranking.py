"""Ranking, deduplicating and sampling rows within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import null_safe_join
from tillhouse.scratch import stage

SAMPLE_BUCKET_BITS = 12


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``. Null keys form one group.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles at most ``n`` rows per task.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= n)


def dedup_top_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``."""
    return top_n_per_key(rows, keys, order, 1, "_place").drop("_place")


def most_frequent(value: Column, count_col: str) -> Column:
    """Return an aggregate that selects the non-null value with the highest ``count_col``.

    Expects one row per value. Ties go to the lowest value.
    """
    return F.min(
        F.when(value.isNotNull(), F.struct(-F.col(count_col), value.alias("value")))
    )["value"]


def bucket_offsets(rows: DataFrame, group_col: str, bucket_col: str) -> DataFrame:
    """For each group and bucket, count the rows in lower buckets (``rows_before``) and in the group (``group_rows``)."""
    group_window = Window.partitionBy(group_col)
    bucket_sizes = rows.groupBy(group_col, bucket_col).count()
    return bucket_sizes.select(
        group_col,
        bucket_col,
        (F.sum("count").over(group_window.orderBy(bucket_col)) - F.col("count")).alias(
            "rows_before"
        ),
        F.sum("count").over(group_window).alias("group_rows"),
    )


def number_by_bucket(
    rows: DataFrame,
    offsets: DataFrame,
    group_col: str,
    bucket_col: str,
    order: Sequence[str],
    rank_col: str,
) -> DataFrame:
    """Number each group's rows from 1, by ``bucket_col`` and then ``order``, sorting only within each bucket.

    ``offsets`` comes from ``bucket_offsets``. Rows whose bucket is missing from it are dropped.
    """
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(group_col, bucket_col).orderBy(*order)
    )
    joined = null_safe_join(rows, offsets, [group_col, bucket_col])
    return joined.withColumn(rank_col, F.col("rows_before") + rank_in_bucket).drop(
        "rows_before"
    )


def stratified_sample(
    rows: DataFrame,
    stratum_col: str,
    downsample_factor: int,
    row_id: Sequence[Column],
    seed: int,
) -> DataFrame:
    """Sample exactly one in ``downsample_factor`` rows of each stratum, rounded up, without replacement.

    The rows with the lowest hash of ``seed`` and ``row_id`` are selected, so the sample is deterministic. A
    histogram of the hashes locates each stratum's cutoff, and only rows up to that bucket are shuffled.
    Adds ``stratum_rows``, and ``weight``, the number of rows that each sampled row represents.
    """
    hashed = rows.withColumn("_ticket", F.xxhash64(F.lit(seed), *row_id))
    hashed = hashed.withColumn(
        "_bucket", F.shiftright("_ticket", 64 - SAMPLE_BUCKET_BITS)
    )
    sample_size = F.ceil(F.col("group_rows") / downsample_factor)
    offsets = stage(
        bucket_offsets(hashed, stratum_col, "_bucket").filter(
            F.col("rows_before") < sample_size
        )
    )
    ranked = number_by_bucket(
        hashed, offsets, stratum_col, "_bucket", ["_ticket"], "_place"
    )
    return ranked.filter(F.col("_place") <= sample_size).select(
        *rows.columns,
        F.col("group_rows").alias("stratum_rows"),
        (F.col("group_rows") / sample_size).alias("weight"),
    )
