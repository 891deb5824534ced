"""Customer tables that handle late-arriving, duplicate and out-of-order extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.cleansing.customers import (
    ATTRIBUTE_COLUMNS,
    curated_extract,
    deduplicate_daily_extracts,
    get_latest_arrival_dates,
    get_latest_extracts,
    filter_by_arrival_date,
)
from tillhouse.functions.dates import date_literal
from tillhouse.operators.reshape import distinct_dates
from tillhouse.operators.skew import find_hot_keys
from tillhouse.scratch import ScratchDir
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import CUSTOMER_FIELDS
from tillhouse.tables.merge import merge_rows
from tillhouse.tables.namespace import Namespace
from tillhouse.tables.table import Table, TableSpec

# These two tables keep the raw field values, which are used as tiebreakers during deduplication.
EXTRACT_SCHEMA = f"{CUSTOMER_FIELDS}, arrived date, datadt date"
LATEST_CUSTOMERS = TableSpec(
    "customer_newest",
    EXTRACT_SCHEMA,
    ("datadt",),
    comment="Each customer's newest extract row",
)
DAILY = TableSpec(
    "customer_daily",
    EXTRACT_SCHEMA,
    ("datadt",),
    comment="One extract row per customer and business date",
)

DELIVERIES = TableSpec(
    "customer_deliveries",
    "custno bigint, name string, age bigint, profession string, arrived date, datadt date",
    ("datadt",),
    comment="The last delivery of each business date",
)
VERSIONS = TableSpec(
    "customer_versions",
    "custno bigint, version_no int, name string, age bigint, profession string, "
    "valid_to date, is_current boolean, valid_from date",
    ("valid_from",),
    comment="Customer details with the range of dates in which they held; valid_to is exclusive",
)

# Table property that holds the earliest potentially stale date while the versions table is being updated.
UNFINISHED_PROPERTY = "tillhouse.unfinished_since"


def store_deliveries(curated: Namespace, extracts: DataFrame) -> None:
    """Overwrite each business date partition with its latest delivery, unless the stored one arrived later."""
    table = curated.table(DELIVERIES).ensure()
    incoming = get_latest_arrival_dates(extracts)
    existing = get_latest_arrival_dates(table.read(incoming))
    arrivals_to_load = {
        day: arrived
        for day, arrived in incoming.items()
        if arrived >= existing.get(day, arrived)
    }
    table.replace_dates(
        curated_extract(filter_by_arrival_date(extracts, arrivals_to_load), "arrived")
    )


def upsert_latest(curated: Namespace, extracts: DataFrame) -> None:
    """Upsert extracts, keeping only the latest record for each customer."""
    merge_rows(
        curated.table(LATEST_CUSTOMERS), extracts, ["custno"], get_latest_extracts
    )


def restore_latest(curated: Namespace, history: DataFrame, as_of_date: date) -> None:
    """Restore the latest-customers table from the ``history`` rows that had arrived by ``as_of_date``."""
    table = curated.table(LATEST_CUSTOMERS)
    table.reload(
        table.gathered(
            get_latest_extracts(history.filter(F.col("arrived") <= as_of_date))
        )
    )


def build_versions(daily_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 history from one row per customer and date, starting a version whenever attributes change."""
    return _collapse_to_versions(curated_extract(daily_df), F.lit(1))


def update_versions(curated: Namespace, extracts: DataFrame) -> None:
    """Incrementally update the SCD Type 2 history with new extract rows, including late-arriving ones.

    A late row can split an existing version, and only the daily rows show where that version resumes. They are
    therefore retained and used to rebuild versions for just the customers in ``extracts``. Nothing changes before
    the earliest date in ``extracts``, so the version in effect until then is used in place of all older rows.
    """
    daily_table = curated.table(DAILY)
    versions_table = curated.table(VERSIONS).ensure()

    def merge_daily() -> None:
        merge_rows(
            daily_table,
            _partition_by_date_range(extracts),
            ["custno", "datadt"],
            deduplicate_daily_extracts,
            are_gathered=True,
        )

    if not versions_table.partitions():
        merge_daily()
        versions_table.replace_dates(
            versions_table.gathered(build_versions(daily_table.read()))
        )
        return
    with ScratchDir(curated.spark) as scratch:
        customers = scratch.stage(
            extracts.groupBy("custno").agg(F.min("datadt").alias("datadt"))
        )
        since = customers.agg(F.min("datadt")).first()[0]
        if since is None:
            return
        # An interrupted update may have written daily rows that are not yet reflected in the versions.
        if unfinished_since := versions_table.get_property(UNFINISHED_PROPERTY):
            since = min(since, date.fromisoformat(unfinished_since))
        versions_table.set_property(UNFINISHED_PROPERTY, since.isoformat())
        merge_daily()
        _rebuild_versions(
            versions_table,
            daily_table.read(),
            customers.select("custno"),
            date_literal(since),
            scratch,
        )
        versions_table.set_property(UNFINISHED_PROPERTY, "")


def _rebuild_versions(
    table: Table,
    daily_df: DataFrame,
    customers: DataFrame,
    since: Column,
    scratch: ScratchDir,
) -> None:
    """Rebuild versions from ``since`` onward for the distinct ``customers``. Older versions are not shuffled."""
    started_before = F.col("valid_from") < since
    ended_before = F.isnotnull("valid_to") & (F.col("valid_to") < since)
    recent_df = curated_extract(
        daily_df.filter(F.col("datadt") >= since), F.lit(1).alias("version_no")
    )
    baseline_df = (
        table.read()
        .filter(started_before & ~ended_before)
        .withColumnRenamed("valid_from", "datadt")
    )
    snapshots = recent_df.unionByName(baseline_df.select(*recent_df.columns)).join(
        customers, "custno"
    )
    rebuilt_df = scratch.stage(_collapse_to_versions(snapshots, F.col("version_no")))
    stale_df = (
        table.read().filter(~started_before).join(customers, "custno", "left_semi")
    )
    rebuilt_dates, stale_dates = run_concurrently(
        table.spark,
        lambda: distinct_dates(rebuilt_df, "valid_from"),
        lambda: distinct_dates(stale_df, "valid_from"),
    )
    existing_df = table.read({*rebuilt_dates, *stale_dates})
    unaffected_df = existing_df.filter(~ended_before).join(
        customers, "custno", "left_anti"
    )
    merged_df = existing_df.filter(ended_before).unionByName(
        table.gathered(unaffected_df.unionByName(rebuilt_df))
    )
    table.replace_dates(merged_df, set(stale_dates).difference(rebuilt_dates))


def _collapse_to_versions(snapshots: DataFrame, start_version: Column) -> DataFrame:
    """Collapse dated ``snapshots`` into versions, numbered from ``start_version`` on each customer's earliest row."""
    window = Window.partitionBy("custno").orderBy("datadt")
    # Lagging a struct would shuffle the attributes twice. The first row counts as changed, as profession is never null.
    previous_attributes = F.struct(
        *(F.lag(name).over(window).alias(name) for name in ATTRIBUTE_COLUMNS)
    )
    flagged_df = snapshots.withColumn(
        "changed", ~F.struct(*ATTRIBUTE_COLUMNS).eqNullSafe(previous_attributes)
    )
    valid_to = F.lead("datadt").over(window)
    return flagged_df.filter("changed").select(
        "custno",
        (F.first(start_version).over(window) + F.row_number().over(window) - 1).alias(
            "version_no"
        ),
        *ATTRIBUTE_COLUMNS,
        F.col("datadt").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def _partition_by_date_range(extracts: DataFrame) -> DataFrame:
    """Range-partition by date and customer, so one shuffle serves both deduplication and the output file layout.

    Range partitioning cannot split a key, so hot customer keys are first deduplicated to one row per date.
    """
    if hot_keys := find_hot_keys(extracts, "custno"):
        is_hot = F.col("custno").isin(hot_keys)
        extracts = extracts.filter(~is_hot).unionByName(
            deduplicate_daily_extracts(extracts.filter(is_hot))
        )
    return extracts.repartitionByRange("datadt", "custno")
