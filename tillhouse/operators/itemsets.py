"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit, so a few copies of one large basket make it enumerate exponentially many
itemsets. This implementation adds one item per level and extends only frequent itemsets, as in Apriori.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.operators.reshape import union_all
from tillhouse.scratch import ScratchDir


def find_frequent_itemsets(
    baskets: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return all itemsets of up to ``max_size`` items that occur in at least ``min_baskets`` baskets.

    ``baskets`` must have ``items``, a sorted array without nulls or duplicates. The result has ``members`` and
    ``basket_count``. A basket generates a candidate only by combining two of its frequent itemsets that differ in
    their last item. Each level starts from the staged frequent itemsets of the previous one.
    """
    spark = baskets.sparkSession
    result_scratch, levels = ScratchDir(spark), []
    with ScratchDir(spark) as scratch:
        root_branches = baskets.select(
            F.slice("items", 1, 0).alias("stem"), "items", F.lit(1).alias("weight")
        )
        candidates = _extend_prefixes(_stored(root_branches, scratch))
        while True:
            support = candidates.groupBy(F.col("stem").alias("members")).agg(
                F.sum("weight").alias("basket_count")
            )
            levels.append(
                result_scratch.stage(
                    support.filter(F.col("basket_count") >= min_baskets)
                )
            )
            if len(levels) == max_size or levels[-1].isEmpty():
                return union_all(levels)
            candidates = _extend_prefixes(
                _extend_prefixes(
                    _stored(
                        _prune_candidates(candidates, levels[-1], len(levels)), scratch
                    )
                )
            )


def _stored(branches: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Merge identical branches, assign each an ID and stage the result.

    A branch is a prefix (``stem``), the ``items`` that may extend it, and its basket count (``weight``).
    """
    merged = branches.groupBy("stem", "items").agg(F.sum("weight").alias("weight"))
    return scratch.stage(merged.withColumn("branch", F.monotonically_increasing_id()))


def _extend_prefixes(branches: DataFrame) -> DataFrame:
    """Emit one row per item of a branch, appending the item to the prefix and keeping later items as the suffix."""
    return branches.select("*", F.posexplode("items")).select(
        F.concat("stem", F.array("col")).alias("stem"),
        F.slice("items", F.col("pos") + 2, F.size("items")).alias("items"),
        "weight",
        "branch",
    )


def _prune_candidates(
    candidates: DataFrame, frequent_itemsets: DataFrame, size: int
) -> DataFrame:
    """Drop infrequent candidates and regroup the rest into branches that have at least two items to pair."""
    digest = F.xxhash64("stem").alias("digest")
    frequent_keys = frequent_itemsets.select(F.col("members").alias("stem")).select(
        digest, "stem"
    )
    frequent_candidates = lookup(
        candidates.select(digest, "stem", "weight", "branch"),
        frequent_keys,
        ["digest", "stem"],
        "left_semi",
    )
    by_prefix = frequent_candidates.groupBy(
        "branch", "weight", F.slice("stem", 1, size - 1).alias("stem")
    )
    return by_prefix.agg(
        F.sort_array(F.collect_list(F.element_at("stem", -1))).alias("items")
    ).filter("size(items) > 1")
