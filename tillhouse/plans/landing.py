"""Landing: ingest source files into raw tables.

Each raw table ``<name>`` has two audit tables: ``<name>_files`` records every file's validation status and
``<name>_bad_lines`` every malformed line. Both include the run timestamp.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import as_utc, audit_columns, load_date
from tillhouse.operators.reshape import union_all
from tillhouse.scratch import ScratchDir
from tillhouse.session import run_concurrently
from tillhouse.sources import feeds
from tillhouse.sources.files import FileValidationResult, Paths, read_files
from tillhouse.sources.layout import ACCEPTED, Feed
from tillhouse.tables.namespace import Namespace
from tillhouse.tables.table import Table, TableSpec

logger = logging.getLogger(__name__)

LANDED_FEEDS = (feeds.SALES, feeds.ORDERS, feeds.CONSUMERS, feeds.EVENTS)

# Raw tables with a predefined schema that is preserved across loads. The others take the schema of each load.
DECLARED_TABLES = {
    feeds.CONSUMERS: TableSpec(feeds.CONSUMERS.name, feeds.CUSTOMER_FIELDS)
}


def file_log(namespace: Namespace, feed: Feed) -> Table:
    """Return the audit table of a feed's accepted and rejected files."""
    return namespace.table(TableSpec(f"{feed.name}_files", partition_by=("loaddt",)))


def bad_line_log(namespace: Namespace, feed: Feed) -> Table:
    """Return the audit table of a feed's malformed lines."""
    return namespace.table(
        TableSpec(f"{feed.name}_bad_lines", partition_by=("loaddt",))
    )


def log_validation_results(
    namespace: Namespace, validation: FileValidationResult, clock: datetime
) -> None:
    """Append one run's file statuses and malformed lines to the feed's audit tables."""
    audit_cols = audit_columns(clock)
    run_concurrently(
        namespace.spark,
        lambda: file_log(namespace, validation.feed).append(
            validation.files().withColumns(audit_cols)
        ),
        lambda: bad_line_log(namespace, validation.feed).append(
            validation.bad_lines().withColumns(audit_cols)
        ),
    )


def land_feed(
    raw: Namespace, feed: Feed, paths: Paths, clock: datetime, strict: bool = False
) -> Table:
    """Overwrite a feed's raw table with the rows of its accepted files. A failed load leaves existing rows intact.

    A ``strict`` load fails if any file is rejected.
    """
    table = raw.table(DECLARED_TABLES.get(feed, feed.name))
    overwrite = table.reload if feed in DECLARED_TABLES else table.replace
    with ScratchDir(raw.spark) as scratch:
        validation = read_files(raw.spark, paths, feed, scratch)
        if strict:
            validation.require_accepted()
        run_concurrently(
            raw.spark,
            lambda: overwrite(validation.rows()),
            lambda: log_validation_results(raw, validation, clock),
        )
    logger.info("Landed %s", feed.name)
    return table


def land_feeds(
    raw: Namespace,
    locations: Mapping[Feed, Paths],
    clock: datetime,
    strict: bool = False,
) -> None:
    """Land several feeds concurrently, each from its own location."""
    loads = [
        partial(land_feed, raw, feed, paths, clock, strict)
        for feed, paths in locations.items()
    ]
    run_concurrently(raw.spark, *loads)


def landing_report(
    raw: Namespace, landed_feeds: Iterable[Feed], clock: datetime
) -> DataFrame:
    """Return each raw table's row count, with loaded file, rejected file and bad line counts for the run at ``clock``."""
    parts = []
    for feed in landed_feeds:
        table_name = F.lit(feed.name).alias("table_name")
        files = (
            file_log(raw, feed)
            .read([load_date(clock)])
            .filter(F.col("loadts") == as_utc(clock))
        )
        raw_df = raw.table(feed.name).read()
        parts += [
            files.select(table_name, "status", "bad_lines"),
            raw_df.select(table_name, F.count("*").alias("row_count")),
        ]
    is_accepted = F.col("status") == ACCEPTED
    return (
        union_all(parts)
        .groupBy("table_name")
        .agg(
            F.count_if(is_accepted).alias("files_loaded"),
            F.count_if(~is_accepted).alias("files_refused"),
            F.zeroifnull(F.sum("bad_lines")).alias("bad_lines"),
            F.sum("row_count").alias("row_count"),
        )
    )
