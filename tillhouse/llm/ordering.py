"""Distributed ranking within a small number of groups, each of which may be too large for one task."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.scratch import ScratchDir
from tillhouse.session import create_local_df


def range_rank(
    df: DataFrame, group_column: str, order: Sequence[Column | str], scratch: ScratchDir
) -> tuple[DataFrame, Counter[int]]:
    """Return ``df`` with a zero-based ``rank`` by ``order`` within each group, and the row count of each group.

    ``group_column`` must be an integer column. A single range sort spreads each group over as many tasks as its
    size requires. The sorted rows are materialised with their positions, so ranks are stable across task retries.
    Only one row per (partition, group) pair is collected to the driver and broadcast, which is fewer than the
    number of groups plus the number of partitions.
    """
    sort_keys = [group_column, *order, "_origin"]
    sorted_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    position_columns = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    staged_df = scratch.stage(sorted_df.drop("_origin").withColumns(position_columns))
    group_sizes: Counter[int] = Counter()
    offsets = []
    partition_stats = (
        staged_df.groupBy("_range", group_column)
        .agg(F.min("_place"), F.count("*"))
        .collect()
    )
    for partition_id, group_id, first_position, count in sorted(partition_stats):
        offsets.append((partition_id, group_id, group_sizes[group_id] - first_position))
        group_sizes[group_id] += count
    offsets_df = create_local_df(
        df.sparkSession, offsets, f"_range int, {group_column} int, _shift long"
    )
    ranked_df = staged_df.join(F.broadcast(offsets_df), ["_range", group_column])
    return (
        ranked_df.select(
            *df.columns, (F.col("_place") + F.col("_shift")).alias("rank")
        ),
        group_sizes,
    )
