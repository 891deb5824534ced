"""Approximate aggregations using bounded-size sketches, where exact results would shuffle every customer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import is_finite
from tillhouse.scratch import stage
from tillhouse.tables.table import TableSpec

REACH_SKETCHES = TableSpec(
    "customer_reach_sketches", "channel string, arrived date, sketch binary"
)

# 2^14 registers give a standard error of 0.8%, in at most 16 KB per sketch.
REACH_PRECISION = 14

# A percentile's rank error is at most 1 / QUANTILE_ACCURACY of its group's row count.
QUANTILE_ACCURACY = 5000

# Counters tracked and reported per sketch. Together they bound the count error at 0.04% of all rows.
TRACKED_CUSTOMERS = 20_000
REPORTED_CUSTOMERS = 4000
NUM_MERGE_TASKS = 64


def build_reach_sketches(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customer numbers for each channel and arrival date."""
    channel_customers = sales.select(
        F.lit("pos").alias("channel"), "arrived", "custno"
    ).union(orders.select(F.lit("online"), "arrived", "customerid"))
    sketch = F.hll_sketch_agg("custno", REACH_PRECISION).alias("sketch")
    return channel_customers.dropna().groupBy("channel", "arrived").agg(sketch)


def estimate_customer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per channel and arrival date. Channel ``all`` and null ``arrived`` mark totals."""
    customer_count = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers")
    return (
        sketches.cube("channel", "arrived")
        .agg(customer_count)
        .fillna("all", ["channel"])
    )


def estimate_amount_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles of the finite amounts in each category, and include their exact count ``n``."""
    estimates = F.percentile_approx(
        "amt", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    groups = (
        sales.filter(is_finite("amt"))
        .groupBy("category")
        .agg(F.count("*").alias("n"), estimates.alias("amounts"))
    )
    exploded = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "amounts")).alias(
        "percentile_no", "amount"
    )
    return groups.select("category", "n", exploded).select(
        "category", "percentile_no", "n", "amount"
    )


def find_heavy_hitters(sales: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return customers whose estimated share of sales rows is at least ``min_share``.

    Each task builds a frequent-items sketch. These are merged in ``NUM_MERGE_TASKS`` groups, not in a single task.
    """
    merge_group = (F.spark_partition_id() % NUM_MERGE_TASKS).alias("group")
    top_k = F.expr(f"approx_top_k(custno, {REPORTED_CUSTOMERS}, {TRACKED_CUSTOMERS})")
    customer_rows = sales.filter("custno IS NOT NULL").select("custno", merge_group)
    summaries = stage(
        customer_rows.groupBy("group").agg(
            top_k.alias("top"), F.count("*").alias("rows")
        )
    )
    total_rows = summaries.agg(F.sum("rows")).first()[0] or 0
    counters = summaries.select(F.inline("top")).groupBy(F.col("item").alias("custno"))
    estimates = counters.agg(
        F.sum("count").alias("estimated_rows"),
        F.lit(total_rows).cast("bigint").alias("total_rows"),
    )
    return estimates.filter(F.col("estimated_rows") >= min_share * total_rows)
