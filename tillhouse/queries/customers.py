"""Daily customer loads, customer history, and customer reports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.cleansing.customers import ATTRIBUTE_COLUMNS, curated_extract
from tillhouse.plans import customer_history as history
from tillhouse.plans import daily_customers as daily
from tillhouse.queries.common import CLOCK, TODAY, inbox, split_by_arrival, sandbox
from tillhouse.reports import customers as reports
from tillhouse.scratch import ScratchDir, stage
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.feeds import DAILY_CUSTOMERS
from tillhouse.tables.namespace import Namespace, Warehouse

ROLLBACK_DATE = date(2023, 9, 5)


def daily_customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all daily customer files into the history and current tables, and count their rows per date."""
    with ScratchDir(spark) as scratch:
        input_dir = inbox(Dataset(spark, data_dir), DAILY_CUSTOMERS, scratch)
        return daily.load_customer_files(Warehouse.sandbox(spark), input_dir, CLOCK)


def customer_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all daily customer files, reload the last date, and return the snapshot history."""
    data, namespace = sandbox(spark, data_dir)
    with _pending_extracts(data, namespace) as extracts:
        daily.store_snapshots(namespace, extracts)
        daily.store_snapshots(namespace, extracts.only(extracts.dates[-1:]))
    return namespace.table(daily.HISTORY).read()


def customer_current_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all but the last date in one batch, then merge the last date, and return the current customer table."""
    data, namespace = sandbox(spark, data_dir)
    with _pending_extracts(data, namespace) as extracts:
        daily.merge_current(namespace, extracts.only(extracts.dates[:-1]))
        daily.merge_current(namespace, extracts)
    return namespace.table(daily.CURRENT).read()


def daily_customer_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a load before it merges the last date, resume it twice, and return the current customer table."""
    data, curated = sandbox(spark, data_dir)
    extracts = daily.extracts_from_archive(data.extracts)
    daily.load_extracts(
        curated,
        extracts,
        merge_until=max(extracts.dates, default=TODAY) - timedelta(days=1),
    )
    for _ in range(2):
        daily.load_extracts(curated, extracts, resume=True)
    return curated.table(daily.CURRENT).read()


def snapshot_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delivery per business date, after today's late and corrected extracts overwrite their dates."""
    data, curated = sandbox(spark, data_dir)
    for extracts in split_by_arrival(data.extracts):
        history.store_deliveries(curated, extracts)
    return (
        curated.table(history.DELIVERIES)
        .read()
        .select("custno", *ATTRIBUTE_COLUMNS, "datadt", "arrived")
    )


def customer_merge_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per customer after upserting today's extracts, including late-arriving ones."""
    data, curated = sandbox(spark, data_dir)
    for extracts in split_by_arrival(data.extracts):
        history.upsert_latest(curated, extracts)
    return curated_extract(curated.table(history.LATEST_CUSTOMERS).read(), "arrived")


def customer_validity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer history, built from past extracts and updated with today's."""
    data, curated = sandbox(spark, data_dir)
    for extracts in split_by_arrival(data.extracts):
        history.update_versions(curated, extracts)
    versions = curated.table(history.VERSIONS).read()
    return versions.select(
        "custno",
        "version_no",
        *ATTRIBUTE_COLUMNS,
        "valid_from",
        "valid_to",
        "is_current",
    )


def customer_current_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the current table back to its state as of ``ROLLBACK_DATE``, flagging affected customers as ``changed``."""
    data, curated = sandbox(spark, data_dir)
    table = curated.table(history.LATEST_CUSTOMERS)
    history.upsert_latest(curated, data.extracts)
    before_df = stage(
        curated_extract(table.read()).select(
            "custno", F.struct(*ATTRIBUTE_COLUMNS).alias("before")
        )
    )
    history.restore_latest(curated, data.extracts, ROLLBACK_DATE)
    comparison_df = curated_extract(table.read()).join(before_df, "custno", "left")
    return comparison_df.withColumn(
        "changed", ~F.equal_null(F.struct(*ATTRIBUTE_COLUMNS), "before")
    ).drop("before")


def customer_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive customer extracts."""
    return reports.build_change_feed(Dataset(spark, data_dir).extracts)


def customer_master_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the customer master with the daily extracts and return the mismatches."""
    data = Dataset(spark, data_dir)
    return reports.compare_master_to_extracts(data.consumers, data.extracts)


def customer_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize POS, online and mobile activity in one row per customer."""
    data = Dataset(spark, data_dir)
    return reports.summarize_channel_activity(
        data.consumers, data.sales, data.orders, data.events
    )


def customer_similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of customer numbers that are possible duplicates, based on fuzzy name matching."""
    return reports.find_similar_names(Dataset(spark, data_dir).consumers)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one group ID to all customer numbers transitively linked by identical name and age."""
    return reports.resolve_identity_groups(Dataset(spark, data_dir).consumers)


@contextmanager
def _pending_extracts(data: Dataset, namespace: Namespace) -> Iterator[daily.Extracts]:
    with ScratchDir(data.spark) as scratch:
        with daily.extracts_from_files(
            namespace, inbox(data, DAILY_CUSTOMERS, scratch), CLOCK
        ) as extracts:
            yield extracts
