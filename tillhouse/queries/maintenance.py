"""Table maintenance queries: deletes, partition retention, compaction, reloads and customer erasure."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.cleansing.customers import build_curated_consumers
from tillhouse.cleansing.sales import build_curated_sales
from tillhouse.functions.numbers import exact_sum
from tillhouse.operators.reshape import partition_counts, union_all
from tillhouse.plans.erasure import erase_customers, lapsed_customers
from tillhouse.queries.common import TODAY, sandbox
from tillhouse.reports.sales import find_largest_and_smallest_customers
from tillhouse.reports.storage import summarize_file_layout
from tillhouse.session import create_local_df, run_concurrently
from tillhouse.sources import feeds
from tillhouse.tables.table import Table, TableSpec

BY_ARRIVAL = ("arrived",)
STORED_FEEDS = {
    feeds.CONSUMERS: TableSpec(feeds.CONSUMERS.name),
    feeds.ORDERS: TableSpec(feeds.ORDERS.name, partition_by=BY_ARRIVAL),
    feeds.SALES: TableSpec(feeds.SALES.name, partition_by=BY_ARRIVAL),
    feeds.EVENTS: TableSpec(feeds.EVENTS.name, partition_by=BY_ARRIVAL),
    feeds.DAILY_CUSTOMERS: TableSpec(
        feeds.DAILY_CUSTOMERS.name, partition_by=("datadt",)
    ),
}
CLUSTERED_SALES = TableSpec(
    feeds.SALES.name, partition_by=BY_ARRIVAL, cluster_by=("custno", "txnno")
)

RETENTION = timedelta(days=365)
LAPSED_CUTOFF_DATE = date(2023, 9, 1)


def pos_delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete this year's refunds, zero amounts and voucher payments, and return the remaining sales."""
    data, namespace = sandbox(spark, data_dir)
    table = namespace.table(STORED_FEEDS[feeds.SALES])
    table.append(data.sales)
    table.delete_where(
        F.expr("arrived >= DATE '2023-01-01' AND (amt <= 0 OR spendby = 'voucher')")
    )
    return table.read()


def pos_customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the clustered table for all sales of the customers with the most and fewest sales."""
    data, namespace = sandbox(spark, data_dir)
    table = namespace.table(CLUSTERED_SALES)
    customers, _ = run_concurrently(
        spark,
        partial(find_largest_and_smallest_customers, data.sales),
        partial(table.append, data.sales),
    )
    return union_all(
        table.read()
        .filter(F.col("custno") == F.lit(custno))
        .select(F.lit(label).alias("lookup"), "*")
        for label, custno in customers.items()
    )


def pos_compact_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact three unclustered appends and report control totals and file layout per date partition."""
    data, namespace = sandbox(spark, data_dir)
    is_credit, is_cash = (
        F.col("spendby").eqNullSafe(payment_method)
        for payment_method in ("credit", "cash")
    )
    for batch_filter in (is_credit, is_cash, ~is_credit & ~is_cash):
        namespace.table(STORED_FEEDS[feeds.SALES]).append(
            data.sales.filter(batch_filter)
        )
    table = namespace.table(CLUSTERED_SALES)
    before = create_local_df(
        spark, table.file_counts().items(), "arrived date, files_before bigint"
    )
    table.compact()

    totals = (
        table.read()
        .groupBy("arrived")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("custno").alias("customer_count"),
            exact_sum(F.col("txnno")).alias("txnno_sum"),
        )
    )
    after = summarize_file_layout(table, "custno").withColumnRenamed(
        "files", "files_after"
    )
    return totals.join(before, "arrived").join(after, "arrived")


def snapshot_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop partitions older than the retention period and report row counts per business date before and after.

    Expired partitions are dropped twice to exercise idempotency.
    """
    data, namespace = sandbox(spark, data_dir)
    table = namespace.table(STORED_FEEDS[feeds.DAILY_CUSTOMERS])
    table.append(data.extracts)
    rows_per_date = partition_counts(table.read(), "datadt").collect()
    expired_dates = table.expire_before(TODAY - RETENTION)
    table.drop_dates(expired_dates)

    partition_stats = [
        (day, row_count, day in expired_dates) for day, row_count in rows_per_date
    ]
    before = create_local_df(
        spark, partition_stats, "datadt date, rows_before bigint, expired boolean"
    )
    joined = before.join(partition_counts(table.read(), "datadt"), "datadt", "left")
    return joined.select(*before.columns, F.zeroifnull("row_count").alias("rows_after"))


def reset_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover from a duplicate load by dropping and reloading the raw and curated sales tables."""
    data, namespace = sandbox(spark, data_dir)
    sources = {
        "raw_pos": data.sales,
        "curated_pos": build_curated_sales(data.sales),
        "curated_consumer": build_curated_consumers(data.consumers, TODAY),
    }
    tables = {name: namespace.table(name) for name in sources}

    def load_tables(*names: str) -> None:
        run_concurrently(
            spark, *(partial(tables[name].append, sources[name]) for name in names)
        )

    load_tables(*sources)
    load_tables("curated_pos")
    rows_before = _row_counts(tables).collect()
    namespace.drop_tables(["raw_pos", "curated_pos", "raw_pos", "never_made"])
    table_stats = [
        (name, row_count, tables[name].exists()) for name, row_count in rows_before
    ]
    load_tables("raw_pos", "curated_pos")

    before = create_local_df(
        spark, table_stats, "table_name string, rows_before bigint, survived boolean"
    )
    return before.join(
        _row_counts(tables).toDF("table_name", "rows_after"), "table_name"
    )


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase lapsed customers from all five feed tables and report the number of rows deleted from each."""
    data, namespace = sandbox(spark, data_dir)
    tables = {feed: namespace.table(spec) for feed, spec in STORED_FEEDS.items()}
    tables_by_name = {feed.name: table for feed, table in tables.items()}
    run_concurrently(
        spark,
        *(partial(table.append, data.landed(feed)) for feed, table in tables.items()),
    )
    before = create_local_df(
        spark,
        _row_counts(tables_by_name).collect(),
        "table_name string, rows_before bigint",
    )

    erase_customers(
        tables,
        lapsed_customers(tables[feeds.DAILY_CUSTOMERS].read(), LAPSED_CUTOFF_DATE),
    )
    joined = before.join(
        _row_counts(tables_by_name).toDF("table_name", "rows_after"), "table_name"
    )
    return joined.selectExpr(
        "table_name",
        "rows_before",
        "rows_before - rows_after AS rows_deleted",
        "rows_after",
    )


def _row_counts(tables: Mapping[str, Table]) -> DataFrame:
    return union_all(
        table.read().select(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name, table in tables.items()
    )
