"""Streaming job for web orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.cleansing.orders import (
    FURNITURE,
    build_curated_items,
    get_invalid_items,
    explode_order_items,
)
from tillhouse.functions.keys import key_within_batch
from tillhouse.session import run_concurrently
from tillhouse.streaming.sinks import append_batch, ensure_batch_table
from tillhouse.tables.namespace import Namespace

ONLINE = "stream_online"
ONLINE_FURNITURE = "stream_online_furniture"
QUARANTINE = "stream_online_quarantine"


def flatten_orders(curated: Namespace, orders: DataFrame) -> DataStreamWriter:
    """Append each order item with a surrogate key, copy furniture items to their own table, and quarantine invalid IDs.

    Furniture items are read back from the written batch, so both tables have the same keys even after a retry.
    """
    items_df = explode_order_items(orders, F.col("arrived").alias("loaddt"))
    template_df = build_curated_items(items_df).select(
        F.lit(None).cast("decimal(38,9)").alias("transsk"), "*"
    )
    online_table = ensure_batch_table(curated, ONLINE, template_df, "loaddt")
    furniture_table = ensure_batch_table(curated, ONLINE_FURNITURE, template_df)
    quarantine_table = ensure_batch_table(curated, QUARANTINE, items_df)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_items() -> None:
            append_batch(
                online_table,
                build_curated_items(batch_df).withColumn(
                    "transsk", key_within_batch(batch_id)
                ),
                batch_id,
            )
            written_df = online_table.read().filter(F.col("batch_id") == batch_id)
            append_batch(
                furniture_table,
                written_df.filter(F.col("productcategory") == FURNITURE),
                batch_id,
            )

        run_concurrently(
            batch_df.sparkSession,
            write_items,
            lambda: append_batch(
                quarantine_table, get_invalid_items(batch_df), batch_id
            ),
        )

    return items_df.writeStream.foreachBatch(write_batch)
