"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005)."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import array_literal, unwrap, wrap
from tillhouse.llm.ordering import range_rank
from tillhouse.scratch import ScratchDir


def uniform_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``num_shards - 1``."""
    return dict.fromkeys(range(num_shards), 1.0)


def rendezvous_shard(key: Column | str, weights: Mapping[int, float]) -> Column:
    """Return the shard with the lowest hash score for ``key``. Shards receive keys in proportion to their weights.

    Scores are exponentially distributed and depend only on the key, the shard id and that shard's weight. Adding,
    removing or reweighting one shard therefore moves keys only into or out of that shard. Null is treated as a
    regular key, ties go to the lower shard id, and a shard with zero weight receives no keys.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "Shard weights must be finite and not negative, and at least one must be positive."
        )
    candidates = [
        {"shard": shard, "weight": weight}
        for shard, weight in weights.items()
        if weight
    ]

    def score_shard(candidate: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key, candidate["shard"]), 12) + 0.5
        ) / 2**52
        return F.struct(
            (-F.log(uniform) / candidate["weight"]).alias("draw"),
            candidate["shard"].alias("shard"),
        )

    return F.array_min(
        F.transform(
            array_literal(candidates, "struct<shard: int, weight: double>"), score_shard
        )
    )["shard"]


def assign_shards(
    df: DataFrame, weights: Mapping[int, float], *, key_column: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's position within its shard, numbered consecutively from 0 in key order.

    Rows with equal keys, including duplicate rows and null keys, share a shard and get consecutive slots; null
    keys sort first. Slot numbering is distributed across tasks, even when there are few shards.
    """
    keyed_df = wrap(
        df, shard=rendezvous_shard(key_column, weights), key=F.col(key_column)
    )
    ranked_df, _ = range_rank(keyed_df, "shard", ["key"], ScratchDir(df.sparkSession))
    return unwrap(ranked_df, shard=F.col("shard"), slot=F.col("rank"))


def find_shard_reassignments(
    df: DataFrame,
    old_weights: Mapping[int, float],
    new_weights: Mapping[int, float],
    *,
    key_column: str = "doc_id",
) -> DataFrame:
    """Return the rows whose shard changes, with ``from_shard`` and ``to_shard``. Requires no shuffle."""
    shard_columns = {
        "from_shard": rendezvous_shard(key_column, old_weights),
        "to_shard": rendezvous_shard(key_column, new_weights),
    }
    return df.withColumns(shard_columns).filter(
        F.col("from_shard") != F.col("to_shard")
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard and sorted by slot."""
    assigned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
