"""Schema evolution for the flattened online items table: add columns for new source fields without reloading rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.cleansing.orders import PRODUCT_FIELDS
from tillhouse.operators.joins import lookup
from tillhouse.plans.landing import log_validation_results
from tillhouse.scratch import ScratchDir
from tillhouse.sources.feeds import ORDERS
from tillhouse.sources.files import Paths, read_files
from tillhouse.sources.json import EXTRA_FIELDS_COLUMN, extract_scalar
from tillhouse.tables.namespace import Namespace
from tillhouse.tables.table import Table, TableSpec

ITEMS = TableSpec(
    "online_items",
    "uri string, customerid bigint, productname string, productcategory string, productprice bigint, productid string",
)
NEW_COLUMNS = "qty bigint, gift boolean, coupon_code string, coupon_rate double"


def load_order_files(raw: Namespace, paths: Paths, clock: datetime) -> Table:
    """Append items from accepted files with the old schema, add the new columns, then append the remaining items.

    A new field whose value has the wrong type is stored as null.
    """
    table = raw.table(ITEMS).ensure()
    with ScratchDir(raw.spark) as scratch:
        validation = read_files(raw.spark, paths, ORDERS, scratch)
        orders = ORDERS.layout.unpacked(validation.records(), "uri")
        new_schema_files = scratch.stage(
            orders.filter(_has_new_fields()).select("uri").distinct()
        )
        _append_items(table, lookup(orders, new_schema_files, ["uri"], "left_anti"))
        table.add_columns(NEW_COLUMNS)
        _append_items(table, lookup(orders, new_schema_files, ["uri"], "left_semi"))
        log_validation_results(raw, validation, clock)
    return table


def _has_new_fields() -> Column:
    has_qty = F.exists(
        "products",
        lambda product: F.map_contains_key(product[EXTRA_FIELDS_COLUMN], "qty"),
    )
    return (
        F.map_contains_key(EXTRA_FIELDS_COLUMN, "gift")
        | F.map_contains_key(EXTRA_FIELDS_COLUMN, "coupon")
        | has_qty
    )


def _append_items(table: Table, orders: DataFrame) -> None:
    """Append one row per order item, projected to the table's current schema."""
    order_extra_fields = F.col(EXTRA_FIELDS_COLUMN)
    items = orders.withColumn("product", F.explode("products")).select(
        "uri",
        "customerid",
        *(f"product.{field}" for field in PRODUCT_FIELDS),
        extract_scalar(F.col("product")[EXTRA_FIELDS_COLUMN]["qty"], "bigint").alias(
            "qty"
        ),
        extract_scalar(order_extra_fields["gift"], "boolean").alias("gift"),
        extract_scalar(
            F.try_variant_get(order_extra_fields["coupon"], "$.code", "variant"),
            "string",
        ).alias("coupon_code"),
        extract_scalar(
            F.try_variant_get(order_extra_fields["coupon"], "$.rate", "variant"),
            "double",
        ).alias("coupon_rate"),
    )
    table.append(items.select(*table.read().columns))
