"""Streaming jobs for customer extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.cleansing.customers import get_latest_extracts
from tillhouse.plans.daily_customers import SCHEMA, curate_customer_rows
from tillhouse.scratch import ScratchDir
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import CUSTOMER_FIELDS, DAILY_CUSTOMERS
from tillhouse.sources.files import validate_lines
from tillhouse.streaming.sinks import append_batch
from tillhouse.tables.merge import merge_rows
from tillhouse.tables.namespace import Namespace
from tillhouse.tables.table import TableSpec

HISTORY = TableSpec(
    "stream_customer_history",
    f"uri string, {SCHEMA}, batch_id bigint",
    ("datadt", "batch_id"),
)
FILES = TableSpec("stream_customer_files", partition_by=("batch_id",))
BAD_LINES = TableSpec("stream_customer_bad_lines", partition_by=("batch_id",))
CURRENT = TableSpec(
    "stream_customer_current",
    f"{CUSTOMER_FIELDS}, arrived date, first_datadt date, datadt date",
    ("datadt",),
)


def ingest_customer_files(curated: Namespace, lines: DataFrame) -> DataStreamWriter:
    """Append accepted customer files to the history table exactly once, and log rejected files without failing.

    ``lines`` comes from ``stream_lines``. Files must arrive atomically, because validation runs per micro-batch.
    """
    history_table = curated.table(HISTORY).ensure()
    files_table = curated.table(FILES)
    bad_lines_table = curated.table(BAD_LINES)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(curated.spark) as scratch:
            validation = validate_lines(batch_df, DAILY_CUSTOMERS, scratch)
            run_concurrently(
                curated.spark,
                lambda: append_batch(
                    history_table, curate_customer_rows(validation, "uri"), batch_id
                ),
                lambda: append_batch(files_table, validation.files(), batch_id),
                lambda: append_batch(bad_lines_table, validation.bad_lines(), batch_id),
            )

    return lines.writeStream.foreachBatch(write_batch)


def upsert_customers(curated: Namespace, extracts: DataFrame) -> DataStreamWriter:
    """Upsert each customer's latest extract record and earliest business date, regardless of arrival order."""
    table = curated.table(CURRENT).ensure()

    def deduplicate_customers(df: DataFrame) -> DataFrame:
        first_seen_df = df.groupBy("custno").agg(
            F.min("first_datadt").alias("first_datadt")
        )
        return get_latest_extracts(df.drop("first_datadt")).join(
            first_seen_df, "custno"
        )

    updates_df = extracts.withColumn("first_datadt", F.col("datadt"))
    return updates_df.writeStream.foreachBatch(
        lambda batch_df, _: merge_rows(
            table, batch_df, ["custno"], deduplicate_customers
        )
    )
