"""Data quality audits of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.common import TODAY
from tillhouse.reports import quality
from tillhouse.sources import feeds
from tillhouse.sources.dataset import Dataset


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, blank strings and length for every column of the four flat tables."""
    data = Dataset(spark, data_dir)
    flat_feeds = (feeds.SALES, feeds.EVENTS, feeds.CONSUMERS, feeds.DAILY_CUSTOMERS)
    return quality.profile_columns(
        {feed.name: data.landed(feed) for feed in flat_feeds}
    )


def raw_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that curation would reject, drop or correct, per delivery and rule."""
    data = Dataset(spark, data_dir)
    return quality.count_rule_violations(data.sales, data.orders, data.events, TODAY)


def orphan_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer keys in sales and online orders that are missing from the customer master."""
    data = Dataset(spark, data_dir)
    return quality.find_orphan_keys(data.sales, data.orders, data.consumers)


def mobile_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all mobile events by year-routing outcome."""
    return quality.audit_routing(Dataset(spark, data_dir).events, TODAY)


def pos_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each sales delivery into new, resent, corrected and invalid rows."""
    return quality.reconcile_loads(Dataset(spark, data_dir).sales)


def consumer_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the duplicates dropped from the customer master and flag ambiguous ties."""
    return quality.summarize_duplicates(Dataset(spark, data_dir).consumers)
