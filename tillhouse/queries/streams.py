"""Streaming queries that replay stored deliveries in several batches, restarting the job for each batch."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.cleansing.customers import curated_extract
from tillhouse.cleansing.sales import FEED_COLUMNS
from tillhouse.operators.reshape import union_all
from tillhouse.queries.common import TODAY, sandbox
from tillhouse.sources.feeds import DAILY_CUSTOMERS
from tillhouse.streaming import customers, events, orders, sales
from tillhouse.streaming.replay import replay_files, replay_tables


def stream_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snapshot history by streaming daily customer files from a watched directory."""
    data, curated = sandbox(spark, data_dir)
    replay_files(
        partial(customers.ingest_customer_files, curated), data.archive(DAILY_CUSTOMERS)
    )
    return curated.table(customers.HISTORY).read().drop("batch_id")


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of extract rows and return each customer's latest attributes and first business date."""
    data, curated = sandbox(spark, data_dir)
    replay_tables(partial(customers.upsert_customers, curated), data.extracts)
    return curated_extract(curated.table(customers.CURRENT).read(), "first_datadt")


def stream_pos_curation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate a sales stream and return the curated and quarantined rows, labeled by ``sink``."""
    data, curated = sandbox(spark, data_dir)
    replay_tables(partial(sales.curate_sales, curated), data.sales)
    sinks = {"curated": sales.CURATED, "quarantine": sales.QUARANTINE}
    df = union_all(
        curated.table(name).read().withColumn("sink", F.lit(sink))
        for sink, name in sinks.items()
    )
    detail_columns = (
        "custno",
        "amount",
        "category",
        "product",
        "city",
        "state",
        "spendby",
    )
    return df.select("sink", "txnno", "txndt", "bad_txndt", *detail_columns, "loaddt")


def stream_pos_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a sales stream that contains resent records."""
    data, curated = sandbox(spark, data_dir)
    replay_tables(partial(sales.deduplicate_sales, curated), data.sales)
    return curated.table(sales.DISTINCT_SALES_TABLE).read().select(*FEED_COLUMNS)


def stream_pos_mobile_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the sales and mobile event streams on transaction number."""
    data, curated = sandbox(spark, data_dir)
    replay_tables(
        partial(sales.match_sales_with_events, curated), data.sales, data.events
    )
    return curated.table(sales.MATCHES).read().drop("batch_id")


def stream_online_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten an online order stream into items and count each surrogate key's rows in the furniture table."""
    data, curated = sandbox(spark, data_dir)
    replay_tables(partial(orders.flatten_orders, curated), data.orders)
    furniture = curated.table(orders.ONLINE_FURNITURE).read()
    furniture_counts = furniture.groupBy("transsk").agg(
        F.count("*").alias("furniture_copies")
    )
    items = curated.table(orders.ONLINE).read().drop("batch_id")
    return items.join(furniture_counts, "transsk", "left").fillna(
        0, ["furniture_copies"]
    )


def stream_mobile_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route a mobile event stream into per-year tables and return their combined rows."""
    data, curated = sandbox(spark, data_dir)
    replay_tables(partial(events.route_events, curated, today=TODAY), data.events)
    table_year = F.col("table_suffix").cast("int").alias("table_year")
    routed = curated.wildcard_scan(events.YEAR_TABLE_PREFIX)
    return routed.select(
        table_year,
        "txnno",
        "dt",
        "ts",
        "geo_coordinate.*",
        "provider",
        "activity",
        "loaddt",
    )


def stream_mobile_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed mobile events per hour and provider, updating past windows when late events arrive."""
    data, curated = sandbox(spark, data_dir)
    replay_tables(
        partial(events.count_hourly_activity, curated, today=TODAY), data.events
    )
    return curated.table(events.HOURLY).read().drop("event_year")
