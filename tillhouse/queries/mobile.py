"""App event queries: routing to year tables, unions across those tables, and geospatial reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.cleansing.events import DETAIL_COLUMNS
from tillhouse.plans.curation import (
    event_steps,
    read_year_tables,
    report_unrouted,
    run_steps,
)
from tillhouse.queries.common import CLOCK, sandbox
from tillhouse.reports import maps
from tillhouse.scratch import ScratchDir
from tillhouse.sources.dataset import Dataset
from tillhouse.tables.namespace import Namespace

EVENT_COLUMNS = ("txnno", "dt", "ts", "lon", "lat", *DETAIL_COLUMNS)


def curate_mobile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate app events into year tables, deriving a timestamp and a geographic point and correcting future dates."""
    curated = _load_year_tables(spark, data_dir, CLOCK)
    report_unrouted(curated, CLOCK)
    return read_year_tables(curated).select(
        "table_year", *EVENT_COLUMNS, "loadts", "loaddt"
    )


def mobile_years_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct transactions by month, provider and activity across all year tables."""
    events = read_year_tables(_load_year_tables(spark, data_dir, CLOCK))
    return events.groupBy(
        F.trunc("dt", "month").alias("month_start"), "provider", "activity"
    ).agg(F.count("*").alias("row_count"), F.count_distinct("txnno").alias("txn_count"))


def mobile_years_union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the same batch twice and return the deduplicated events from all year tables."""
    return (
        read_year_tables(_load_year_tables(spark, data_dir, CLOCK, CLOCK))
        .select(*EVENT_COLUMNS)
        .distinct()
    )


def mobile_wildcard_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events from 2022 onward, filtering on the table name suffix so earlier tables are not scanned."""
    events = read_year_tables(
        _load_year_tables(spark, data_dir, CLOCK), lambda suffix: suffix >= "2022"
    )
    return events.select(
        "table_suffix", "txnno", "dt", "ts", "provider", "activity", "town_name"
    )


def mobile_year_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and date range per year table and load date after a year rollover.

    A second load the following January creates the new year's table.
    """
    next_january = CLOCK.replace(year=CLOCK.year + 1, month=1, day=15)
    events = read_year_tables(_load_year_tables(spark, data_dir, CLOCK, next_january))
    return events.groupBy("table_year", "loaddt").agg(
        F.count("*").alias("row_count"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )


def mobile_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per grid cell at three zoom levels."""
    return maps.build_map_grid(Dataset(spark, data_dir).events)


def mobile_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of high event density, returning one row per grid cell."""
    return maps.find_hotspots(Dataset(spark, data_dir).events)


def mobile_nearest_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each app event without a town, return the town of the nearest event with one, by great-circle distance."""
    return maps.find_nearest_towns(Dataset(spark, data_dir).events)


def _load_year_tables(
    spark: SparkSession, data_dir: str, *load_timestamps: datetime
) -> Namespace:
    data, curated = sandbox(spark, data_dir)
    with ScratchDir(spark) as scratch:
        for load_ts in load_timestamps:
            run_steps(curated, event_steps(data.events, load_ts, scratch))
    return curated
