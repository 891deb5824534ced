"""Streaming jobs for point-of-sale transactions.

Duplicate sales and matching events can arrive arbitrarily late, so a watermark could never safely expire state.
These jobs keep state in tables partitioned by month instead of a state store. Each micro-batch reads only the
affected months and shuffles only the stored rows that may share a key with it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.cleansing.sales import (
    FEED_COLUMNS,
    filter_valid_date_sales,
    sale_date,
    standardize_sales,
)
from tillhouse.functions.dates import combine_date_time, is_time_of_day, partition_month
from tillhouse.operators.joins import many_to_many_join, bloom_prefilter
from tillhouse.operators.reshape import distinct_dates, union_all
from tillhouse.scratch import ScratchDir
from tillhouse.session import run_concurrently
from tillhouse.streaming.sinks import append_batch, ensure_batch_table
from tillhouse.tables.namespace import Namespace

CURATED = "stream_pos"
QUARANTINE = "stream_pos_quarantine"
DISTINCT_SALES_TABLE = "stream_pos_distinct"
MATCH_SIDES = "stream_pos_mobile_sides"
MATCHES = "stream_pos_mobile_matches"


def curate_sales(curated: Namespace, sales: DataFrame) -> DataStreamWriter:
    """Append each sale exactly once to the curated table, or to the quarantine table if its date is invalid."""
    typed_df = standardize_sales(sales).withColumnRenamed("arrived", "loaddt")
    typed_df = typed_df.withColumn("txnno", F.col("txnno").cast("decimal(38,9)"))
    curated_table = ensure_batch_table(
        curated, CURATED, typed_df.drop("bad_txndt"), "loaddt"
    )
    quarantine_table = ensure_batch_table(curated, QUARANTINE, typed_df)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: append_batch(
                curated_table,
                batch_df.filter("bad_txndt IS NULL").drop("bad_txndt"),
                batch_id,
            ),
            lambda: append_batch(
                quarantine_table, batch_df.filter("bad_txndt IS NOT NULL"), batch_id
            ),
        )

    return typed_df.writeStream.foreachBatch(write_batch)


def deduplicate_sales(curated: Namespace, sales: DataFrame) -> DataStreamWriter:
    """Append sales, deduplicated across batches on all nine feed columns. Corrections differ in a column and are kept."""
    sales_with_month = sales.select(
        *FEED_COLUMNS, partition_month(sale_date()).alias("sale_month")
    )
    table = ensure_batch_table(
        curated, DISTINCT_SALES_TABLE, sales_with_month, "sale_month"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = table.read(distinct_dates(batch_df, "sale_month")).filter(
            F.col("batch_id") < batch_id
        )
        existing_df = bloom_prefilter(existing_df, batch_df, FEED_COLUMNS)
        combined_df = existing_df.unionByName(
            batch_df.withColumn("batch_id", F.lit(batch_id))
        )
        first_seen_df = combined_df.groupBy(*batch_df.columns).agg(
            F.min("batch_id").alias("batch_id")
        )
        append_batch(
            table,
            table.gathered(first_seen_df.filter(F.col("batch_id") == batch_id)),
            batch_id,
        )

    return sales_with_month.writeStream.foreachBatch(write_batch)


def match_sales_with_events(
    curated: Namespace, sales: DataFrame, events: DataFrame
) -> DataStreamWriter:
    """Join sales to app events for the same transaction on the sale date or the following day.

    Each match is appended exactly once, by the micro-batch in which the later of its two rows arrives.
    """
    join_keys = ["txnno", "txndt"]
    sale_fields = ["custno", "amt"]
    event_fields = ["ts", "activity", "town_name"]
    valid_sales = filter_valid_date_sales(sales).select(*join_keys, *sale_fields)
    exploded_events = events.filter(F.isnotnull("dt") & is_time_of_day("hour")).select(
        "txnno",
        F.explode(F.array("dt", F.date_sub("dt", 1))).alias("txndt"),
        combine_date_time("dt", "hour").alias("ts"),
        "activity",
        "town_name",
    )
    combined_df = union_all(
        [
            valid_sales.withColumn("is_sale", F.lit(True)),
            exploded_events.withColumn("is_sale", F.lit(False)),
        ]
    )
    has_valid_keys = "txnno IS NOT NULL AND year(txndt) BETWEEN 1 AND 9999"
    combined_df = combined_df.filter(has_valid_keys).withColumn(
        "sale_month", partition_month("txndt")
    )
    state_table = ensure_batch_table(curated, MATCH_SIDES, combined_df, "sale_month")
    matches_table = ensure_batch_table(
        curated, MATCHES, combined_df.select(*join_keys, *sale_fields, *event_fields)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(state_table, batch_df, batch_id)
        months = [
            date.fromisoformat(partition["sale_month"])
            for partition in state_table.partitions(batch_id=batch_id)
        ]
        new_df, existing_df = (
            state_table.read(months).filter(f"batch_id {op} {batch_id}")
            for op in ("=", "<")
        )
        with ScratchDir(curated.spark) as scratch:
            candidates_df = new_df.unionByName(
                scratch.stage(bloom_prefilter(existing_df, new_df, join_keys))
            )

            def join_batches(sale_op: str, event_op: str) -> DataFrame:
                sales_df = candidates_df.filter(
                    f"is_sale AND batch_id {sale_op} {batch_id}"
                ).select(*join_keys, *sale_fields)
                events_df = candidates_df.filter(
                    f"NOT is_sale AND batch_id {event_op} {batch_id}"
                ).select(*join_keys, *event_fields)
                return many_to_many_join(sales_df, events_df, join_keys, scratch)

            append_batch(
                matches_table,
                join_batches("=", "<=").unionByName(join_batches("<", "=")),
                batch_id,
            )

    return combined_df.writeStream.foreachBatch(write_batch)
