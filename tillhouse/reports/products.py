"""Product reports derived from online orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.cleansing.orders import build_curated_items, explode_order_items
from tillhouse.functions.numbers import exact_sum
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.ranking import most_frequent, top_n_per_key


def build_product_dimension(orders: DataFrame) -> DataFrame:
    """Return one row per parsed product id, with its most frequent name and category and its price range.

    Items are pre-aggregated by raw id, name and category, so each id is split into its numeric and letter
    parts once per variant rather than once per sale.
    """
    product_variants = (
        explode_order_items(orders, "arrived")
        .filter("productid IS NOT NULL")
        .groupBy("productid", "productname", "productcategory")
        .agg(
            F.min("productprice").alias("min_price"),
            F.max("productprice").alias("max_price"),
            F.count("*").alias("times_sold"),
            F.min("arrived").alias("first_arrived"),
            F.max("arrived").alias("last_arrived"),
        )
    )
    return (
        build_curated_items(product_variants)
        .selectExpr(
            "*",
            "stack(2, true, productname, false, productcategory) AS (is_name, text)",
        )
        .groupBy("productidint", "prodidstr", "is_name", "text")
        .agg(*_merge_measures())
        .groupBy("productidint", "prodidstr")
        .agg(
            most_frequent(F.when(F.col("is_name"), F.col("text")), "times_sold").alias(
                "productname"
            ),
            most_frequent(F.when(~F.col("is_name"), F.col("text")), "times_sold").alias(
                "productcategory"
            ),
            *_merge_measures(counted="is_name"),
        )
    )


def _merge_measures(counted: str = "true") -> list[Column]:
    return [
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.expr(f"sum(times_sold) FILTER (WHERE {counted})").alias("times_sold"),
        F.min("first_arrived").alias("first_arrived"),
        F.max("last_arrived").alias("last_arrived"),
    ]


def rank_top_products(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by revenue for each category and load year."""
    group_keys = ["load_year", "productcategory"]
    items = explode_order_items(orders, F.year("arrived").alias("load_year")).dropna(
        subset=["productname", "productprice"]
    )
    totals = items.groupBy(*group_keys, "productname").agg(
        exact_sum(F.col("productprice")).alias("revenue"),
        F.count("*").alias("times_sold"),
    )
    top_products = top_n_per_key(
        totals, group_keys, [F.desc("revenue"), F.asc("productname")], top_n, "place"
    )
    return top_products.select(
        *group_keys, "place", "productname", "revenue", "times_sold"
    )


def find_frequent_product_sets(
    orders: DataFrame,
    max_size: int = 4,
    min_baskets: int = 5,
    support_divisor: int = 500,
) -> DataFrame:
    """Find product itemsets in at least ``min_baskets`` orders and ``1 / support_divisor`` of non-empty orders."""
    product_ids = F.array_compact("products.productid")
    total_baskets = orders.filter(F.size(product_ids) > 0).count()
    baskets = orders.select(F.sort_array(F.array_distinct(product_ids)).alias("items"))
    itemsets = find_frequent_itemsets(
        baskets, max(min_baskets, -(-total_baskets // support_divisor)), max_size
    )
    return itemsets.select(
        *(F.get("members", i).alias(f"item_{i + 1}") for i in range(max_size)),
        F.size("members").alias("set_size"),
        "basket_count",
        F.try_divide("basket_count", F.lit(total_baskets)).alias("support"),
    )
