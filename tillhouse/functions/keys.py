"""Non-negative integer surrogate keys for rows without a natural key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_BITS = 63
ROW_BITS = 26
DAY_BITS = 17
BATCH_BITS = 22

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_SPARK_ROW_BITS = 33


def surrogate_key(load_id: Column, load_id_bits: int) -> Column:
    """Build a 63-bit key from the load id, the task's partition id and the row index within that partition.

    Random 63-bit keys start to collide at a few billion rows. These keys are unique as long as each load of
    a table has a distinct ``load_id``, and they require neither a shuffle nor a lookup of existing keys. Assign
    them in the stage that scans the input, where a retried task reads the same rows in the same order. If a
    component overflows its bit field, the load fails instead of producing duplicate keys.
    """
    task_bits = KEY_BITS - load_id_bits - ROW_BITS
    partition_id = F.spark_partition_id().cast("bigint")
    row_index = F.monotonically_increasing_id().bitwiseAND(2**_SPARK_ROW_BITS - 1)
    in_range = (
        load_id.between(0, 2**load_id_bits - 1)
        & (partition_id < 2**task_bits)
        & (row_index < 2**ROW_BITS)
    )
    key = (
        F.shiftleft(load_id.cast("bigint"), task_bits + ROW_BITS)
        + F.shiftleft(partition_id, ROW_BITS)
        + row_index
    )
    error_message = f"Surrogate keys allow 2^{load_id_bits} loads of 2^{task_bits} tasks with 2^{ROW_BITS} rows each."
    return F.when(in_range, key).otherwise(F.raise_error(error_message))


def key_within_day(day: Column | str) -> Column:
    """Generate surrogate keys for a table in which each date is loaded or reloaded in full."""
    return surrogate_key(F.pmod(F.unix_date(day), F.lit(2**DAY_BITS)), DAY_BITS)


def key_within_batch(batch_id: int) -> Column:
    """Generate surrogate keys for a streaming micro-batch appended to a table."""
    return surrogate_key(F.lit(batch_id), BATCH_BITS)


def surrogate_key_after(max_key: int) -> Column:
    """Generate positive surrogate keys for the next load of a table whose highest key is ``max_key``."""
    return key_within_batch((max_key >> (KEY_BITS - BATCH_BITS)) + 1)


def stable_key(*columns: str) -> Column:
    """Build a deterministic key from the first 96 bits of the SHA-256 hash of the values of ``columns``.

    The collision probability is below 10^-7 for 10^11 rows. Nulls and empty strings produce different keys.
    """
    values = F.struct(
        *(F.col(column).alias(str(i)) for i, column in enumerate(columns))
    )
    digest = F.sha2(F.to_json(values, {"timeZone": "UTC"}), 256)
    high, low = (
        F.conv(F.substring(digest, start, 12), 16, 10).cast("decimal(15,0)")
        for start in (1, 13)
    )
    return (high * 2**48 + low).cast("decimal(38,9)")
