"""Size estimation and data skew utilities for joins and clustered writes."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from tillhouse.scratch import ScratchDir
from tillhouse.session import get_shuffle_partitions

HOT_KEY_MIN_ROWS = 10_000
SAMPLE_FRACTION = 0.01
MIN_SALTS = 64
SUMMARY_BROADCAST_FACTOR = 10

# Approximate maximum rows sorted per range partition, and the minimum rows a key needs before it can be split.
RANGE_ROWS, MIN_SPLIT_ROWS = 1_000_000, 1_000

# An in-memory row takes one word per column plus one extra word. Variable-width values need additional space.
WORD_BYTES = 8
FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits within the session's broadcast threshold. Triggers a Spark job to measure it."""
    threshold = _broadcast_threshold(df.sparkSession)
    if threshold < 0:
        return False
    variable_width_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, FIXED_WIDTH_TYPES)
    ]
    byte_lengths = (
        F.zeroifnull(F.octet_length(F.col(name).cast("string")))
        for name in variable_width_cols
    )
    row_size = sum(byte_lengths, F.lit(WORD_BYTES * (len(df.columns) + 1)))
    return (df.select(F.sum(row_size)).first()[0] or 0) <= threshold


def stage_summary(summary_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Stage a summary with one row per file or split, adding a broadcast hint if its stored size allows.

    The summary may exceed the auto-broadcast threshold, because the alternative is to shuffle every line of a feed.
    """
    staged_df, size = scratch.stage_with_size(summary_df)
    threshold = _broadcast_threshold(summary_df.sparkSession)
    return (
        F.broadcast(staged_df)
        if threshold < size <= SUMMARY_BROADCAST_FACTOR * threshold
        else staged_df
    )


def salt_count(spark: SparkSession) -> int:
    """Return the number of salt buckets per hot key."""
    return max(MIN_SALTS, get_shuffle_partitions(spark))


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the values of ``key`` that are worth salting. Sampling is enough, as this only affects partitioning.

    The result is capped at twice the salt count: any less frequent key has under half of an average task's rows.
    """
    sample_counts = (
        df.select(key).dropna().sample(SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    hot_df = sample_counts.filter(F.col("count") >= HOT_KEY_MIN_ROWS * SAMPLE_FRACTION)
    return [
        row[key]
        for row in hot_df.orderBy(F.desc("count"))
        .limit(2 * salt_count(df.sparkSession))
        .collect()
    ]


def with_row_hash(df: DataFrame, output_col: str) -> DataFrame:
    """Add a row ID that is unique even for duplicate rows and deterministic across task retries.

    After a shuffle, a retried task can read its rows in a different order, so they are sorted by hash first.
    """
    return df.sortWithinPartitions(_row_digest(df)).withColumn(
        output_col, F.monotonically_increasing_id()
    )


def partition_by_range(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` by ``order``, scaling the partition count with its size. Triggers a job to sample keys.

    Rows enter the shuffle unsorted unless one key would fill half a partition. Splitting that key requires row IDs
    and therefore a sort, so the rows are rebalanced first: a scan task may hold far more than one range partition.
    """
    key_counts = (
        df.select(F.xxhash64(*order).alias("key"))
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    total_rows, max_key_rows = (
        (n or 0) / SAMPLE_FRACTION
        for n in key_counts.agg(F.sum("count"), F.max("count")).first()
    )
    default_partitions = get_shuffle_partitions(df.sparkSession)
    num_partitions = max(default_partitions, int(total_rows // RANGE_ROWS) + 1)
    # Spark can only coalesce small partitions when no explicit partition count is given.
    partition_args = [num_partitions] if num_partitions > default_partitions else []
    if max_key_rows < max(MIN_SPLIT_ROWS, total_rows / num_partitions / 2):
        return df.repartitionByRange(*partition_args, *order)
    balanced_df = df.repartition(
        num_partitions, _row_digest(df), F.spark_partition_id()
    )
    return (
        with_row_hash(balanced_df, "_scatter")
        .repartitionByRange(*partition_args, *order, "_scatter")
        .drop("_scatter")
    )


def with_salt(
    df: DataFrame, key: str, hot_keys: Sequence, spread_nulls: bool
) -> DataFrame:
    """Add ``_salt`` for a join on ``key``: a bucket number for ``hot_keys`` (and nulls if ``spread_nulls``), else zero.

    Including the salt in the join key forces an aggregated side to be reshuffled, which adaptive query execution
    needs in order to split any partition that is still skewed.
    """
    key_col = F.col(key)
    needs_salt = key_col.isin(*hot_keys) | (key_col.isNull() & F.lit(spread_nulls))
    numbered_df = (
        with_row_hash(df, "_salt")
        if hot_keys or spread_nulls
        else df.withColumn("_salt", F.lit(0))
    )
    salt = F.when(
        needs_salt, F.pmod("_salt", F.lit(salt_count(df.sparkSession)))
    ).otherwise(0)
    return numbered_df.withColumn("_salt", F.explode(F.array(salt.cast("int"))))


def replicate_for_salts(df: DataFrame, key: str, hot_keys: Sequence) -> DataFrame:
    """Replicate the rows of ``hot_keys`` once per salt value, for joining with the output of ``with_salt``."""
    max_salt = F.when(
        F.col(key).isin(*hot_keys), salt_count(df.sparkSession) - 1
    ).otherwise(0)
    return df.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))


def _row_digest(df: DataFrame) -> Column:
    unhashable_cols = {
        column for column, dtype in df.dtypes if re.search("map<|variant", dtype)
    }
    return F.xxhash64(
        *(
            F.col(column).cast("string") if column in unhashable_cols else column
            for column in df.columns
        )
    )


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
