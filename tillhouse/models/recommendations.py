"""Product recommendations for web customers.

A product's score is the customer's affinity for its category times its share of that category's purchases. The
ranking within a category is the same for every customer, so the top products are found without scoring them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleansing.orders import explode_order_items
from tillhouse.functions.text import extract_digits, fill_default, normalize_text
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import (
    bucket_offsets,
    most_frequent,
    number_by_bucket,
    top_n_per_key,
)
from tillhouse.operators.reshape import repeat_rows
from tillhouse.scratch import ScratchDir

# Category affinity is smoothed with this many pseudo-purchases that follow the overall purchase distribution.
PRIOR_PURCHASES = 8

# Products are ranked in one group (``shelf``) per category, and in one global group.
# Categories are lower case, so they cannot collide with these sentinels.
ALL_PRODUCTS, NO_CATEGORY = "ALL", "NONE"

# Equally popular products are spread over this many buckets during ranking.
TIE_BUCKETS = 64


def recommend_products(orders: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` highest-scoring products that each customer in ``orders`` has not bought.

    If a customer has bought k products in a group, the best remaining ones are among its top k + ``top_n``.
    Searching to that depth in every group the customer has bought from, including the global group, gives
    exactly the top of the full ranking, at a cost proportional to the number of purchases.
    """
    scratch = ScratchDir(orders.sparkSession)
    items = explode_order_items(orders).filter(
        F.isnotnull("customerid") & extract_digits("productid").isNotNull()
    )
    purchases = scratch.stage(items.select("customerid", "productid").distinct())
    products = scratch.stage(_product_popularity(items, purchases))
    ranked_products = scratch.stage(_rank_products_by_group(products))

    group_purchases = _explode_product_groups(
        lookup(purchases, products.select("productid", "category"), ["productid"])
    )
    purchase_counts = group_purchases.groupBy("customerid", "shelf").agg(
        F.count("*").alias("owned")
    )
    candidate_ranks = repeat_rows(
        purchase_counts.withColumn("depth", F.col("owned") + top_n), "depth", "rank"
    )
    candidates = lookup(
        candidate_ranks,
        ranked_products,
        ["rank", "shelf"],
        "inner",
        hot=range(1, 2 * top_n),
    )
    unpurchased = candidates.join(purchases, ["customerid", "productid"], "left_anti")

    personal_weight = F.when(
        F.col("shelf") != ALL_PRODUCTS, F.col("owned") / F.col("shelf_buyers")
    ).otherwise(0)
    score = F.col("buyers") * (
        personal_weight + PRIOR_PURCHASES / max(purchases.count(), 1)
    )
    scored = unpurchased.groupBy("customerid", "productid").agg(
        F.max(score).alias("score")
    )
    recommendations = top_n_per_key(
        scored, ["customerid"], [F.desc("score"), F.asc("productid")], top_n, "place"
    )
    return recommendations.select("customerid", "place", "productid", "score")


def _product_popularity(items: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return each ``productid`` with its most frequent ``category`` and its number of distinct ``buyers``."""
    category_counts = items.groupBy("productid", "productcategory").count()
    top_category = fill_default(
        most_frequent(normalize_text("productcategory"), "count"), NO_CATEGORY
    )
    buyer_counts = purchases.groupBy("productid").agg(F.count("*").alias("buyers"))
    return (
        category_counts.groupBy("productid")
        .agg(top_category.alias("category"))
        .join(buyer_counts, "productid")
    )


def _explode_product_groups(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "shelf", F.explode(F.array("category", F.lit(ALL_PRODUCTS)))
    ).drop("category")


def _rank_products_by_group(products: DataFrame) -> DataFrame:
    """Rank products by buyer count, both per category and globally. ``shelf_buyers`` is the group's total."""
    bucket = (
        F.pmod(F.hash("productid"), F.lit(TIE_BUCKETS)) - F.col("buyers") * TIE_BUCKETS
    )
    bucketed = _explode_product_groups(products).withColumn("bucket", bucket)
    totals = bucketed.groupBy("shelf").agg(F.sum("buyers").alias("shelf_buyers"))
    offsets = bucket_offsets(bucketed, "shelf", "bucket").join(totals, "shelf")
    ranked = number_by_bucket(
        bucketed, offsets, "shelf", "bucket", ["productid"], "rank"
    )
    return ranked.select("shelf", "rank", "productid", "buyers", "shelf_buyers")
