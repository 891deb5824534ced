"""A unified ledger of POS sales and online orders, where each channel inserts its own subset of columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleansing.orders import (
    build_curated_items,
    get_invalid_items,
    explode_order_items,
)
from tillhouse.cleansing.sales import build_curated_sales, has_invalid_date
from tillhouse.session import run_concurrently
from tillhouse.tables.namespace import Namespace
from tillhouse.tables.table import TableSpec

LEDGER = TableSpec(
    "sales_ledger",
    "channel string, txnno decimal(38,9), txndt date, custno bigint, category string, product string, "
    "productidint bigint, amount double, productprice bigint, spendby string, loaddt date",
    ("loaddt",),
    comment="Sales of all channels; a column that a channel does not know is null",
)
TILL_QUARANTINE = TableSpec("sales_ledger_till_quarantine", partition_by=("arrived",))
WEB_QUARANTINE = TableSpec("sales_ledger_web_quarantine", partition_by=("arrived",))

TILL_COLUMNS = (
    "custno",
    "txnno",
    "txndt",
    "amount",
    "product",
    "category",
    "spendby",
    "loaddt",
    "channel",
)
WEB_COLUMNS = (
    "custno",
    "product",
    "category",
    "productprice",
    "productidint",
    "loaddt",
    "channel",
)


def post_till_sales(curated: Namespace, sales: DataFrame) -> None:
    """Append sales partitioned by arrival date, and quarantine those with an invalid date."""
    source_cols = (
        "custno",
        "txnno",
        "txndt",
        "amount",
        "product",
        "category",
        "spendby",
        "arrived",
        F.lit("till"),
    )
    run_concurrently(
        curated.spark,
        lambda: curated.table(LEDGER).append_into(
            TILL_COLUMNS, build_curated_sales(sales).select(*source_cols)
        ),
        lambda: curated.table(TILL_QUARANTINE).append(sales.filter(has_invalid_date())),
    )


def post_web_orders(curated: Namespace, orders: DataFrame) -> None:
    """Append one row per order item, partitioned by arrival date, and quarantine those with an invalid product ID."""
    items = explode_order_items(orders, "arrived")
    source_cols = (
        "customerid",
        "productname",
        "productcategory",
        "productprice",
        "productidint",
        "arrived",
        F.lit("web"),
    )
    run_concurrently(
        curated.spark,
        lambda: curated.table(LEDGER).append_into(
            WEB_COLUMNS, build_curated_items(items).select(*source_cols)
        ),
        lambda: curated.table(WEB_QUARANTINE).append(get_invalid_items(items)),
    )
