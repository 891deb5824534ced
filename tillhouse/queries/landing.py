"""Queries that load incoming files into the raw layer and inspect them before loading."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.casts import cast_columns
from tillhouse.operators.reshape import union_all
from tillhouse.plans import curation
from tillhouse.plans.conversion import TextToTypedLoad
from tillhouse.plans.discovery import profile_layouts, land_undeclared_feeds
from tillhouse.plans.evolution import load_order_files
from tillhouse.plans.landing import LANDED_FEEDS, land_feed, land_feeds, landing_report
from tillhouse.queries.common import CLOCK, inbox, sandbox
from tillhouse.reports import files
from tillhouse.scratch import ScratchDir
from tillhouse.session import run_concurrently
from tillhouse.sources import feeds
from tillhouse.sources.dataset import ARCHIVE_NAMES, Dataset
from tillhouse.sources.layout import Feed
from tillhouse.tables.namespace import Warehouse
from tillhouse.tables.table import TableSpec


def land_pos_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw sales table from headerless CSV files using its declared schema."""
    return _land(spark, data_dir, feeds.SALES)


def land_consumer_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw customer master from CSV files, skipping their headers."""
    return _land(spark, data_dir, feeds.CONSUMERS)


def land_mobile_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw app events from CSV, mapping columns by each file's header, and return the declared columns."""
    return _land(spark, data_dir, feeds.EVENTS).select(
        *feeds.EVENTS.layout.schema.names
    )


def land_online_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw web orders from JSON and explode them to one row per product; orders without products keep one row."""
    orders = _land(spark, data_dir, feeds.ORDERS)
    items = orders.select(
        "customerid",
        F.array_size("products").alias("product_count"),
        F.posexplode_outer("products"),
    )
    fields = (
        "col.productname",
        "col.productcategory",
        "col.productprice",
        "col.productid",
    )
    return items.select(
        "customerid", "product_count", (F.col("pos") + 1).alias("item_no"), *fields
    )


def land_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the four feeds, rerun the load into the same tables an hour later, and report on the second run."""
    data, raw = sandbox(spark, data_dir)
    rerun_ts = CLOCK + timedelta(hours=1)
    with ScratchDir(spark) as scratch:
        locations = _prepare_inboxes(data, scratch)
        for load_ts in (CLOCK, rerun_ts):
            land_feeds(raw, locations, load_ts)
    return landing_report(raw, LANDED_FEEDS, rerun_ts)


def files_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and curate the four feeds, and count the rows and distinct IDs of the seven curated tables."""
    warehouse = Warehouse.sandbox(spark)
    with ScratchDir(spark) as scratch:
        curation.land_and_curate(
            warehouse, _prepare_inboxes(Dataset(spark, data_dir), scratch), CLOCK
        )
    id_cols = {
        curation.CONSUMERS: "custno",
        curation.SALES: "custno",
        curation.ONLINE: "customerid",
        curation.ONLINE_FURNITURE: "customerid",
    }
    return curation.control_totals(
        warehouse.curated,
        CLOCK,
        lambda table: [
            F.count_distinct(id_cols.get(table, "txnno")).alias("distinct_ids")
        ],
    )


def land_unknown_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load app event and customer files with inferred schemas, and profile every column found."""
    data, raw = sandbox(spark, data_dir)
    with ScratchDir(spark) as scratch:
        locations = {
            ARCHIVE_NAMES[feed]: inbox(data, feed, scratch)
            for feed in (feeds.EVENTS, feeds.CONSUMERS)
        }
        land_undeclared_feeds(raw, locations, CLOCK)
    return union_all(
        profile_layouts(raw, name).select(F.lit(name).alias("feed"), "*")
        for name in locations
    )


def mobile_text_to_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage app events as strings, cast them, and return all rows with any failed casts listed in ``bad_columns``."""
    data, raw = sandbox(spark, data_dir)
    types = {
        field.name: field.dataType.simpleString()
        for field in feeds.EVENTS.layout.schema
    }
    load = TextToTypedLoad(raw, feeds.EVENTS.name)
    load.stage(data.archive(feeds.EVENTS), list(types))
    load.convert(types)
    events = union_all(
        [load.typed.read(), cast_columns(load.misfits.read(), types, strict=False)]
    )
    return events.select("uri", "line_no", "bad_columns", *types)


def online_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load web order items from older and newer files into one table, evolving its schema to add four columns."""
    data, raw = sandbox(spark, data_dir)
    with ScratchDir(spark) as scratch:
        return load_order_files(raw, inbox(data, feeds.ORDERS, scratch), CLOCK).read()


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid and malformed line counts and the validation status of each incoming file of the five feeds."""
    return _for_all_feeds(Dataset(spark, data_dir), files.audit_files)


def feed_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all malformed lines of the five feeds. Each run overwrites the table to avoid duplicates."""
    data, raw = sandbox(spark, data_dir)
    quarantine = raw.table(
        TableSpec(
            "waiting_bad_lines",
            comment="Malformed lines of the files that wait for loading",
        )
    )
    quarantine.replace(_for_all_feeds(data, files.bad_lines))
    return quarantine.read()


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names and inferred types of each app event file, to detect schema drift."""
    return files.profile_csv_columns(Dataset(spark, data_dir).archive(feeds.EVENTS))


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every nested field of the web order files with its observed JSON types."""
    return files.profile_json_fields(Dataset(spark, data_dir).archive(feeds.ORDERS))


def _land(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    data, raw = sandbox(spark, data_dir)
    with ScratchDir(spark) as scratch:
        return land_feed(raw, feed, inbox(data, feed, scratch), CLOCK).read()


def _prepare_inboxes(data: Dataset, scratch: ScratchDir) -> dict[Feed, str]:
    inbox_dirs = run_concurrently(
        data.spark, *(partial(inbox, data, feed, scratch) for feed in LANDED_FEEDS)
    )
    return dict(zip(LANDED_FEEDS, inbox_dirs, strict=True))


def _for_all_feeds(
    data: Dataset, report_fn: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    def build_feed_report(feed: Feed) -> DataFrame:
        return report_fn(data.archive(feed), feed).select(
            F.lit(ARCHIVE_NAMES[feed]).alias("feed"), "*"
        )

    return union_all(
        run_concurrently(
            data.spark, *(partial(build_feed_report, feed) for feed in ARCHIVE_NAMES)
        )
    )
