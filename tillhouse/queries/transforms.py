"""Individual curation transforms, each applied to a whole raw table and returned alongside its input values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.cleansing import customers as customer_rules
from tillhouse.cleansing import events as event_rules
from tillhouse.cleansing import orders as order_rules
from tillhouse.cleansing import sales as sale_rules
from tillhouse.functions import dates, geo, keys, text
from tillhouse.operators import casts, reshape
from tillhouse.queries.common import CLOCK, TODAY
from tillhouse.sources import feeds
from tillhouse.sources.archive import validate_archive
from tillhouse.sources.csv import NamedCsv
from tillhouse.sources.dataset import Dataset

REPORT_DATE_LIMIT = 10


def unnest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode online orders into one row per item, including items with invalid product IDs."""
    return order_rules.explode_order_items(Dataset(spark, data_dir).orders, "arrived")


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order items that exactly match the furniture category."""
    return unnest_records(spark, data_dir).filter(
        F.col("productcategory") == order_rules.FURNITURE
    )


def extract_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the numeric part of each order item's product ID."""
    return unnest_records(spark, data_dir).select(
        "productid", text.extract_digits("productid").alias("productidint")
    )


def extract_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the letters from each order item's product ID."""
    letters = text.extract_letters("productid", order_rules.DEFAULT_ID_LETTERS)
    return unnest_records(spark, data_dir).select(
        "productid", letters.alias("prodidstr")
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a unique surrogate key to each order item."""
    return unnest_records(spark, data_dir).withColumn(
        "transsk", keys.key_within_day("arrived")
    )


def dedup_top_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the customer master, keeping each customer's highest-age row unchanged."""
    return customer_rules.deduplicate_master(Dataset(spark, data_dir).consumers)


def full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each master row's full name in both the master and daily extract formats."""
    return Dataset(spark, data_dir).consumers.select(
        "custno",
        text.full_name(
            "firstname", "lastname", customer_rules.MASTER_NAME_SEPARATOR
        ).alias("fullname"),
        text.full_name(
            "firstname", "lastname", customer_rules.EXTRACT_NAME_SEPARATOR
        ).alias("name"),
    )


def year_of_birth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the year of birth from each master row's age."""
    birth_year = dates.year_of_birth("age", TODAY).alias("yearofbirth")
    return Dataset(spark, data_dir).consumers.select("custno", "age", birth_year)


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the run timestamp and date to the customer master as audit columns."""
    return Dataset(spark, data_dir).consumers.withColumns(dates.audit_columns(CLOCK))


def fill_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's product, filling missing values with the default."""
    product = text.fill_default("product", sale_rules.DEFAULT_PRODUCT).alias("product")
    return Dataset(spark, data_dir).sales.select("txnno", product)


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's raw and parsed date."""
    return Dataset(spark, data_dir).sales.select(
        "txnno", "txndt", sale_rules.sale_date().alias("sale_date")
    )


def select_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the parsed sale date, followed by the other feed columns in their original order."""
    parsed_date = sale_rules.sale_date().alias("txndt")
    return reshape.select_except(
        Dataset(spark, data_dir).sales, [parsed_date], excluded=["txndt", "arrived"]
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast string fields of pending mobile events to integers and dates; failed casts yield null."""
    types = {"txnno": "bigint", "dt": "date", "postal_code": "bigint"}
    string_layout = NamedCsv(", ".join(f"{name} string" for name in types))
    lines = validate_archive(
        Dataset(spark, data_dir).archive(feeds.EVENTS), string_layout
    ).filter("fault IS NULL")
    return casts.cast_columns(
        lines.select("record.*").select(*types), types, strict=False
    )


def filter_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mobile events from the previous calendar year."""
    return Dataset(spark, data_dir).events.filter(
        dates.in_year(F.col("dt"), TODAY.year - 1)
    )


def case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each mobile event with the outcome of the first matching routing rule."""
    return Dataset(spark, data_dir).events.select(
        "txnno", "dt", event_rules.routing_outcome(TODAY).alias("outcome")
    )


def clamp_future_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mobile event's raw and corrected date, clamping future dates to today."""
    corrected_date = dates.clamp_future_date(F.col("dt"), TODAY).alias("corrected_dt")
    return Dataset(spark, data_dir).events.select("txnno", "dt", corrected_date)


def combine_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each mobile event's date and time of day into a timestamp."""
    timestamp = dates.combine_date_time("dt", "hour").alias("ts")
    return Dataset(spark, data_dir).events.select("txnno", "dt", "hour", timestamp)


def geo_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mobile event's raw coordinates and those of the derived geo point."""
    point = geo.geo_point(F.col("long"), F.col("lat"))
    point_columns = point["lon"].alias("point_lon"), point["lat"].alias("point_lat")
    return Dataset(spark, data_dir).events.select(
        "txnno", "long", "lat", *point_columns
    )


def partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extract rows per business date."""
    return reshape.partition_counts(Dataset(spark, data_dir).extracts, "datadt")


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extract row counts for the ten earliest business dates, for manual review after a load."""
    return partition_counts(spark, data_dir).orderBy("datadt").limit(REPORT_DATE_LIMIT)
