"""Cleansing rules for web orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import stable_key
from tillhouse.functions.text import extract_digits, extract_letters
from tillhouse.operators.reshape import (
    number_duplicates,
    unnest_records,
    with_column_once,
)

PRODUCT_FIELDS = ("productname", "productcategory", "productprice", "productid")

# Default for product ids with no letters, and the category that has a dedicated table.
DEFAULT_ID_LETTERS = "na"
FURNITURE = "Furniture"


def explode_order_items(orders: DataFrame, *carried: Column | str) -> DataFrame:
    """Explode orders into one row per item, with the ``carried`` columns, ``customerid`` and the product fields."""
    projected_df = orders.select(*carried, "customerid", "products")
    return unnest_records(projected_df, "products", PRODUCT_FIELDS)


def is_invalid_id(productid: Column) -> Column:
    """Check whether a product id is non-null but its digits are missing or overflow ``bigint``."""
    return productid.isNotNull() & extract_digits(productid).isNull()


def get_invalid_items(items: DataFrame) -> DataFrame:
    """Return the items to quarantine because of an invalid product id."""
    return items.filter(is_invalid_id(F.col("productid")))


def build_curated_items(items: DataFrame) -> DataFrame:
    """Return the valid items, with ``productid`` split into ``productidint`` and ``prodidstr``."""
    parsed_df = with_column_once(items, "productidint", extract_digits("productid"))
    valid_df = parsed_df.filter("productid IS NULL OR productidint IS NOT NULL")
    return valid_df.withColumn(
        "prodidstr", extract_letters("productid", DEFAULT_ID_LETTERS)
    ).drop("productid")


def with_stable_keys(items: DataFrame) -> DataFrame:
    """Add ``occurrence`` to distinguish duplicate items, and a ``transsk`` key that is stable across reruns."""
    return number_duplicates(items, "occurrence").withColumn(
        "transsk", stable_key(*items.columns, "occurrence")
    )
