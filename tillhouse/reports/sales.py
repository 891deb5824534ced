"""Enrichment and aggregation of point-of-sale (POS) sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.cleansing.customers import (
    MASTER_NO_PROFESSION,
    curated_extract,
    deduplicate_daily_extracts,
    deduplicate_master,
    plausible_age,
)
from tillhouse.cleansing.sales import filter_valid_date_sales
from tillhouse.functions.dates import (
    clamp_future_date,
    combine_date_time,
    is_time_of_day,
)
from tillhouse.functions.geo import geo_point, is_valid_position
from tillhouse.functions.numbers import finite_sum
from tillhouse.functions.text import fill_default
from tillhouse.operators.joins import as_of_join, lookup
from tillhouse.operators.ranking import stratified_sample


def with_customer_as_of(sales: DataFrame, extracts: DataFrame) -> DataFrame:
    """As-of join each sale with a valid date to its customer's latest extract on or before that date."""
    facts = filter_valid_date_sales(sales).select("txnno", "txndt", "custno", "amt")
    joined = as_of_join(
        facts,
        curated_extract(deduplicate_daily_extracts(extracts)),
        "custno",
        "txndt",
        "datadt",
    )
    return joined.select(*facts.columns, "datadt", "name", "age", "profession")


def with_locations(sales: DataFrame, events: DataFrame, today: date) -> DataFrame:
    """Enrich each sale with its count of valid geolocated app events and the time and location of the earliest."""
    valid_events = events.filter(
        F.isnotnull("dt") & is_valid_position("long", "lat") & is_time_of_day("hour")
    )
    event_ts = combine_date_time(clamp_future_date(F.col("dt"), today), "hour").alias(
        "ts"
    )
    sort_key = F.struct(event_ts, "long", "lat", F.isnull("town_name"), "town_name")
    locations = valid_events.groupBy("txnno").agg(
        F.count("*").alias("sightings"), F.min(sort_key).alias("first")
    )
    return lookup(sales.select("txnno", "custno", "amt"), locations, ["txnno"]).select(
        "txnno",
        "custno",
        "amt",
        F.zeroifnull("sightings").alias("sightings"),
        "first.ts",
        geo_point(F.col("first.long"), F.col("first.lat"))["lon"].alias("lon"),
        "first.lat",
        "first.town_name",
    )


def aggregate_spend_by_segment(sales: DataFrame, consumers: DataFrame) -> DataFrame:
    """Aggregate sales by profession and ten-year age band, pre-aggregating per customer before the join."""
    customer_spend = sales.groupBy("custno").agg(
        F.count("*").alias("row_count"), finite_sum("amt").alias("amount")
    )
    age = plausible_age()
    customers = deduplicate_master(consumers).select(
        "custno",
        fill_default("profession", MASTER_NO_PROFESSION).alias("profession"),
        (age - age % 10).cast("int").alias("age_band"),
    )
    joined = customer_spend.join(customers, "custno", "left")
    return joined.groupBy(
        F.isnotnull("profession").alias("known"), "profession", "age_band"
    ).agg(*_customer_aggregates())


def build_sales_rollup(sales: DataFrame) -> DataFrame:
    """Roll up sales with valid dates by year, state and city. ``grain`` distinguishes subtotals from null values."""
    dimensions = ["sale_year", "state", "city"]
    base_totals = (
        filter_valid_date_sales(sales)
        .groupBy("custno", F.year("txndt").alias("sale_year"), "state", "city")
        .agg(F.count("*").alias("row_count"), finite_sum("amt").alias("amount"))
    )
    grains = ["city", "state", "year", "total"]
    grouping_sets = [["custno", *dimensions[:depth]] for depth in range(len(grains))]
    per_customer = base_totals.groupingSets(grouping_sets, "custno", *dimensions).agg(
        F.get(F.lit(grains), F.bit_count(F.grouping_id())).alias("grain"),
        F.sum("row_count").alias("row_count"),
        F.sum("amount").alias("amount"),
    )
    return per_customer.groupBy("grain", *dimensions).agg(*_customer_aggregates())


def _customer_aggregates() -> list[Column]:
    """Return aggregates for groups with one row per customer, where a plain count replaces a distinct count."""
    return [
        F.sum("row_count").alias("row_count"),
        F.count("custno").alias("customer_count"),
        F.sum("amount").alias("amount"),
    ]


def sample_for_audit(
    stored_sales: DataFrame, sample_divisor: int = 100, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample stratified by arrival date, with ``delivery_rows`` and each row's ``weight``.

    ``stored_sales`` must be a scan of Parquet files. Sales have no unique key, so rows are identified by file
    name and row index. This samples duplicate rows independently and does not depend on cluster size.
    """
    row_id = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    sampled = stratified_sample(stored_sales, "arrived", sample_divisor, row_id, seed)
    return sampled.withColumnRenamed("stratum_rows", "delivery_rows")


def find_largest_and_smallest_customers(sales: DataFrame) -> dict[str, int | None]:
    """Return the ``largest`` and ``smallest`` customers by row count, breaking ties by lowest customer number."""
    row_counts = sales.filter("custno IS NOT NULL").groupBy("custno").count()
    agg_exprs = [
        "min(struct(-count, custno)).custno AS largest",
        "min(struct(count, custno)).custno AS smallest",
    ]
    return row_counts.selectExpr(*agg_exprs).first().asDict()
