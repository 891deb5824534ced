"""Product queries over web orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.common import sandbox
from tillhouse.reports import products
from tillhouse.sources.dataset import Dataset


def online_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the product dimension from web orders, keyed by the numeric and alphabetic parts of the product ID."""
    data, curated = sandbox(spark, data_dir)
    table = curated.table("products")
    table.replace(products.build_product_dimension(data.orders))
    return table.read()


def online_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each category and year."""
    return products.rank_top_products(Dataset(spark, data_dir).orders)


def online_frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of up to four products bought in the same order."""
    return products.find_frequent_product_sets(Dataset(spark, data_dir).orders)
