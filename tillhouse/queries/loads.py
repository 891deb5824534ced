"""Loads outside the main curation pipeline: table repairs, a ledger, a star schema, and a text export and import."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.cleansing.events import DETAIL_COLUMNS
from tillhouse.cleansing.sales import (
    FEED_COLUMNS,
    build_curated_sales,
    to_legacy_column_order,
    standardize_sales,
)
from tillhouse.functions.dates import combine_date_time
from tillhouse.operators.reshape import union_all
from tillhouse.plans import curation, ledger, repairs, star, transfer
from tillhouse.queries.common import CLOCK, TODAY, sandbox
from tillhouse.scratch import ScratchDir


def pos_quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release quarantined sales whose dates use another known format, then return curated and quarantined sales.

    The release runs twice to exercise idempotency.
    """
    data, curated = sandbox(spark, data_dir)
    curation.run_steps(curated, curation.sale_steps(data.sales, CLOCK))
    for hours_later in (24, 25):
        repairs.release_quarantined_sales(curated, CLOCK + timedelta(hours=hours_later))
    sinks = {
        "curated": curated.table(curation.SALES).read(),
        "quarantine": standardize_sales(
            curated.table(curation.SALES_QUARANTINE).read()
        ),
    }
    sales = union_all(df.withColumn("sink", F.lit(sink)) for sink, df in sinks.items())
    detail_cols = (
        "custno",
        "amount",
        "category",
        "product",
        "city",
        "state",
        "spendby",
    )
    return sales.select("sink", "txnno", "txndt", "bad_txndt", *detail_cols, "loaddt")


def mobile_quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release quarantined app events with swapped coordinates to their year tables, then return all events.

    The release runs twice to exercise idempotency. Loaded events have a ``table_year`` and curated coordinates;
    events still in quarantine have a ``reason`` and their raw values.
    """
    data, curated = sandbox(spark, data_dir)
    with ScratchDir(spark) as scratch:
        curation.run_steps(curated, curation.event_steps(data.events, CLOCK, scratch))
    for hours_later in (24, 25):
        repairs.release_swapped_events(curated, CLOCK + timedelta(hours=hours_later))
    unrouted = curated.table(curation.UNROUTED).read().withColumnRenamed("long", "lon")
    events = union_all([curation.read_year_tables(curated), unrouted])
    return events.select(
        "table_year", "reason", "txnno", "dt", "lon", "lat", *DETAIL_COLUMNS, "loaddt"
    )


def pos_legacy_layout_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert sales by position in the legacy column order, then migrate the table to fix the two swapped columns.

    The migration runs twice to exercise idempotency.
    """
    data, curated = sandbox(spark, data_dir)
    loadts = combine_date_time("arrived", F.lit(CLOCK.time().isoformat())).alias(
        "loadts"
    )
    sales_with_audit_cols = data.sales.select(
        *FEED_COLUMNS, loadts, F.col("arrived").alias("loaddt")
    )
    table = curated.table(curation.SALES)
    table.append(
        to_legacy_column_order(build_curated_sales(sales_with_audit_cols)),
        by_name=False,
    )
    for _ in range(2):
        repairs.migrate_legacy_sales(curated)
    return table.read()


def sales_ledger_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load POS sales and web orders into one ledger, each with its own insert column list."""
    data, curated = sandbox(spark, data_dir)
    ledger.post_till_sales(curated, data.sales)
    ledger.post_web_orders(curated, data.orders)
    return curated.table(ledger.LEDGER).read()


def pos_star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and return sales joined to the customer dimension by surrogate key.

    The load runs in two batches: prior months, then the current month.
    """
    data, curated = sandbox(spark, data_dir)
    month_start = TODAY.replace(day=1)
    is_prior_month = F.col("arrived") < month_start
    for batch_filter, load_date in (
        (is_prior_month, month_start),
        (~is_prior_month, TODAY),
    ):
        star.load_star_schema(
            curated,
            data.sales.filter(batch_filter),
            data.extracts.filter(batch_filter),
            load_date,
        )
    return star.sales_with_customers(curated)


def customer_archive_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the customer extracts through semicolon-delimited files and return each record with its raw line."""
    data, namespace = sandbox(spark, data_dir)
    export_dir = transfer.export_extracts(namespace, data.extracts, ";")
    return transfer.import_extracts(namespace, export_dir, ";", CLOCK).read()
