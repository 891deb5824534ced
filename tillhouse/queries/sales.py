"""POS sales queries: corrections, enrichment, and exact and approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import corrections
from tillhouse.queries.common import TODAY, split_by_arrival, sandbox
from tillhouse.reports import sales as reports
from tillhouse.reports import sketches
from tillhouse.scratch import stage
from tillhouse.sources.dataset import Dataset


def pos_merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge today's delivery into the earlier ones and return the latest version of each transaction."""
    data, curated = sandbox(spark, data_dir)
    for batch_df in split_by_arrival(data.sales):
        corrections.merge_corrections(curated, batch_df)
    return curated.table(corrections.CORRECTED_SALES).read()


def pos_daily_totals_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored totals per sale date before and after today's delivery, including late rows and corrections."""
    data, curated = sandbox(spark, data_dir)
    totals_table = curated.table(corrections.DAILY_TOTALS)
    history_df, today_df = split_by_arrival(data.sales)
    corrections.update_daily_totals(curated, history_df)
    previous_totals = stage(
        totals_table.read().toDF("txndt", "previous_count", "previous_amount")
    )
    corrections.update_daily_totals(curated, today_df)
    return previous_totals.join(totals_table.read(), "txndt", "full").fillna(0)


def pos_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sale with customer attributes from the extracts as of the sale date."""
    data = Dataset(spark, data_dir)
    return reports.with_customer_as_of(data.sales, data.extracts)


def pos_transaction_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sale with the earliest location from that transaction's mobile events."""
    data = Dataset(spark, data_dir)
    return reports.with_locations(data.sales, data.events, TODAY)


def spend_by_profession_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate POS spend by customer profession and age band."""
    data = Dataset(spark, data_dir)
    return reports.aggregate_spend_by_segment(data.sales, data.consumers)


def pos_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up POS sales by year, state and city, with subtotals and a grand total."""
    return reports.build_sales_rollup(Dataset(spark, data_dir).sales)


def pos_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted 1% sample of each sales delivery for manual review."""
    return reports.sample_for_audit(Dataset(spark, data_dir).sales)


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per delivery and channel, with totals, from stored sketches."""
    data, curated = sandbox(spark, data_dir)
    table = curated.table(sketches.REACH_SKETCHES)
    table.append(sketches.build_reach_sketches(data.sales, data.orders))
    return sketches.estimate_customer_reach(table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale amount percentiles per category, as thresholds for detecting data entry errors."""
    return sketches.estimate_amount_quantiles(Dataset(spark, data_dir).sales)


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with roughly 0.5% or more of all sales rows, such as shared walk-in accounts."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).sales)
