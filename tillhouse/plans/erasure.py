"""Erase customers from every table that holds their data."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.scratch import ScratchDir
from tillhouse.session import run_concurrently
from tillhouse.sources import feeds
from tillhouse.sources.layout import Feed
from tillhouse.tables.table import Table


def lapsed_customers(extracts: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the ``custno`` of customers whose latest extract is dated before ``cutoff_date``."""
    last_seen = (
        extracts.filter("custno IS NOT NULL")
        .groupBy("custno")
        .agg(F.max("datadt").alias("datadt"))
    )
    return last_seen.filter(F.col("datadt") < cutoff_date).select("custno")


def erase_customers(tables: Mapping[Feed, Table], customers: DataFrame) -> None:
    """Delete the rows of ``customers`` from the five feed tables, rewriting the affected files.

    App events have no customer key and are matched through the customer's sales, and the customer list may
    itself be derived from the extracts. Events are therefore deleted before sales, and extracts last, so an
    interrupted erasure can be rerun without missing any rows.
    """
    spark = customers.sparkSession
    with ScratchDir(spark) as scratch:
        customer_keys = scratch.stage(customers.select("custno").distinct())

        def erase_events_then_sales() -> None:
            sales_table = tables[feeds.SALES]
            customer_sales = lookup(
                sales_table.read().select("custno", "txnno"),
                customer_keys,
                ["custno"],
                "left_semi",
            )
            tables[feeds.EVENTS].delete_keys(
                scratch.stage(customer_sales.select("txnno").distinct())
            )
            sales_table.delete_keys(customer_keys)

        run_concurrently(
            spark,
            erase_events_then_sales,
            lambda: tables[feeds.ORDERS].delete_keys(customer_keys.toDF("customerid")),
            lambda: tables[feeds.CONSUMERS].delete_keys(customer_keys),
        )
        tables[feeds.DAILY_CUSTOMERS].delete_keys(customer_keys)
