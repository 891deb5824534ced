"""Joins that handle key skew and avoid shuffling large history tables.

A side whose measured size is within the broadcast threshold is broadcast. Otherwise, hot keys are detected on
the first join key column and salted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.skew import (
    HOT_KEY_MIN_ROWS,
    fits_broadcast,
    find_hot_keys,
    salt_count,
    replicate_for_salts,
    with_salt,
    with_row_hash,
)
from tillhouse.scratch import ScratchDir
from tillhouse.session import get_shuffle_partitions

# The Bloom filter has up to 2^22 64-bit words, and each key sets four bits in one word.
FILTER_WORD_BITS, FILTER_PROBES = 22, 4


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    hot: Sequence | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` with few rows per key. Supports inner, left, semi and anti joins.

    Pass the known ``hot`` values of the first join key to skip both the broadcast size check and hot key detection.
    """
    if hot is None and fits_broadcast(dimension):
        dimension = F.broadcast(dimension)
    else:
        hot = find_hot_keys(facts, on[0]) if hot is None else hot
        facts = with_salt(facts, on[0], hot, spread_nulls=how in ("left", "left_anti"))
        dimension = replicate_for_salts(dimension, on[0], hot)
        on = [*on, "_salt"]
    extra_conditions = [] if condition is None else [condition]
    return _join(
        facts, dimension, on, how, lambda left, right: left == right, extra_conditions
    ).drop("_salt")


def bloom_prefilter(
    history: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the ``history`` rows whose ``on`` keys occur in ``batch`` (null-safe), plus some false positives.

    A Bloom filter of the batch's keys is applied as the history is scanned, so the shuffle in a subsequent exact
    join scales with the batch size. The filter's size is bounded: beyond roughly thirty million keys the false
    positive rate keeps rising, but there are never false negatives.
    """
    key_hash = F.xxhash64(
        *(F.col(name).cast(history.schema[name].dataType) for name in on)
    )
    word_index = F.shiftrightunsigned(key_hash, 64 - FILTER_WORD_BITS)
    bit_positions = (
        F.shiftright(key_hash, 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(FILTER_PROBES)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.bitwise_not("_bits").bitwiseAND(key_mask) == 0
    )
    return history.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on either or both sides.

    Each hot key's cross product is split across tasks by a two-dimensional grid of salts. This applies even to small
    inputs, since it is the output that would overload a task. The result is readable for the lifetime of ``scratch``.
    """
    keys = (
        left.select(*on, F.lit(True).alias("_left"))
        .union(right.select(*on, F.lit(False)))
        .dropna()
    )
    key_counts = keys.groupBy(*on).agg(
        F.count_if("_left").alias("_high"), F.count_if(~F.col("_left")).alias("_wide")
    )
    left_count, right_count = (
        F.greatest(name, F.lit(1.0)) for name in ("_high", "_wide")
    )
    num_salts = F.lit(salt_count(left.sparkSession))
    num_left_salts = F.least(
        F.ceil(F.sqrt(num_salts * left_count / right_count)), num_salts
    )
    hot_keys = key_counts.filter(left_count * right_count >= HOT_KEY_MIN_ROWS)
    scratch = scratch or ScratchDir(left.sparkSession)
    grid_sizes = scratch.stage(
        hot_keys.select(
            *on,
            num_left_salts.alias("_band"),
            F.ceil(num_salts / num_left_salts).alias("_stripe"),
        )
    )
    if grid_sizes.isEmpty():
        return left.join(right, list(on))

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_grid_size = lookup(with_row_hash(df, "_number"), grid_sizes, on).fillna(
            1, [salt_col, replica_col]
        )
        salted = with_grid_size.withColumn(salt_col, F.pmod("_number", salt_col)).drop(
            "_number"
        )
        replicated = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )
        return replicated.repartition(
            get_shuffle_partitions(df.sparkSession), *on, "_band", "_stripe"
        )

    joined = salt_and_replicate(left, "_band", "_stripe").join(
        salt_and_replicate(right, "_stripe", "_band"), [*on, "_band", "_stripe"]
    )
    return joined.drop("_band", "_stripe")


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    fact_date_col: str,
    version_date_col: str,
) -> DataFrame:
    """Join each fact to its key's latest version on or before the fact's date, or to nulls if there is none.

    ``versions`` must have at most one row per key and date, so the date range bounds each window partition.
    """
    valid_until = F.lead(version_date_col).over(
        Window.partitionBy(key).orderBy(version_date_col)
    )
    fact_date = F.col(fact_date_col)
    is_effective = (F.col(version_date_col) <= fact_date) & (
        F.isnull("_until") | (fact_date < F.col("_until"))
    )
    return lookup(
        facts, versions.withColumn("_until", valid_until), [key], "left", is_effective
    ).drop("_until")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on evenly distributed keys using null-safe equality. Supports inner, left, semi and anti joins."""
    return _join(left, right, on, how, F.equal_null)


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    keys_equal: Callable[[Column, Column], Column],
    extra_conditions: Sequence[Column] = (),
) -> DataFrame:
    """Join and keep only the left key columns. The right keys are renamed so that self-joins are unambiguous."""
    right_keys = {name: f"_right_{name}" for name in on}
    key_conditions = [
        keys_equal(F.col(left_key), F.col(right_key))
        for left_key, right_key in right_keys.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_keys), [*key_conditions, *extra_conditions], how
    ).drop(*right_keys.values())
