"""Streaming jobs for app events.

Both jobs correct dates after ``today``, which defaults to the UTC date at the start of each micro-batch. Spark
checkpoints that timestamp and reuses it on retry. Replays pass a fixed date or a column instead.
"""

from __future__ import annotations

import re
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.cleansing.events import (
    FIRST_YEAR,
    NO_ROUTE,
    get_events_for_year,
    get_table_years,
    get_unrouted_events,
    with_route,
)
from tillhouse.cleansing.sales import LATE_AFTER_DAYS
from tillhouse.functions.dates import (
    clamp_future_date,
    combine_date_time,
    is_time_of_day,
    start_of_hour,
    utc_date,
)
from tillhouse.operators.ranking import dedup_top_row
from tillhouse.scratch import ScratchDir
from tillhouse.session import run_concurrently
from tillhouse.streaming.sinks import (
    append_batch,
    ensure_batch_table,
    get_batches_to_compact,
)
from tillhouse.tables.merge import merge_rows
from tillhouse.tables.namespace import Namespace
from tillhouse.tables.table import Table, TableSpec

YEAR_TABLE_PREFIX = "stream_mobile_year_"
UNROUTED = "stream_mobile_unrouted"
HOURLY = TableSpec(
    "stream_mobile_hourly",
    "window_start timestamp, provider string, event_count bigint, late_count bigint, event_year date",
    ("event_year",),
)


def route_events(
    curated: Namespace, events: DataFrame, today: date | Column | None = None
) -> DataStreamWriter:
    """Append each event exactly once to its yearly table, correcting dates after ``today``, or to the unrouted table.

    Each micro-batch is read once, and yearly tables are created on demand. A batch that triggers compaction
    processes every table, because tables for past years receive events only occasionally.
    """
    routed_df = with_route(
        events, _resolve_current_date(today), F.col("arrived").alias("loaddt")
    )

    def prepare_target(route: int, df: DataFrame) -> tuple[Table, DataFrame]:
        if route == NO_ROUTE:
            table_name = UNROUTED
            df = get_unrouted_events(df, "loaddt")
        else:
            table_name = f"{YEAR_TABLE_PREFIX}{route}"
            df = get_events_for_year(df, route, "loaddt")
        return ensure_batch_table(curated, table_name, df, "loaddt"), df

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(curated.spark) as scratch:
            staged_df = scratch.stage_by(batch_df, "route")
            routes = {
                route for (route,) in staged_df.select("route").distinct().collect()
            }
            if get_batches_to_compact(batch_id):
                routes |= _get_existing_routes(curated)
            writes = [
                partial(append_batch, *prepare_target(route, staged_df), batch_id)
                for route in routes
            ]
            run_concurrently(curated.spark, *writes)

    for route in (
        NO_ROUTE,
        *(get_table_years(today) if isinstance(today, date) else [FIRST_YEAR]),
    ):
        prepare_target(route, routed_df)
    return routed_df.writeStream.foreachBatch(write_batch)


def count_hourly_activity(
    curated: Namespace, events: DataFrame, today: date | Column | None = None
) -> DataStreamWriter:
    """Maintain total and late event counts per event-time hour and provider.

    There is no watermark, so any past hour can be updated. The state is one pair of counters per hour and
    provider, and each micro-batch merges only the hours it changed.
    """
    event_date = clamp_future_date(F.col("dt"), _resolve_current_date(today))
    counts_df = (
        events.filter(F.isnotnull("dt") & is_time_of_day("hour"))
        .groupBy(
            start_of_hour(combine_date_time(event_date, "hour")).alias("window_start"),
            "provider",
        )
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(F.datediff("arrived", event_date) > LATE_AFTER_DAYS).alias(
                "late_count"
            ),
        )
        .withColumn("event_year", F.trunc(utc_date("window_start"), "year"))
    )
    table = curated.table(HOURLY).ensure()
    merge_keys = ["event_year", "window_start", "provider"]
    keep_highest_count = partial(
        dedup_top_row, keys=merge_keys, order=[F.desc("event_count")]
    )
    writer = counts_df.writeStream.outputMode("update")
    return writer.foreachBatch(
        lambda batch_df, _: merge_rows(table, batch_df, merge_keys, keep_highest_count)
    )


def _get_existing_routes(curated: Namespace) -> set[int]:
    matches = (
        re.fullmatch(rf"{YEAR_TABLE_PREFIX}(\d+)", name)
        for name in curated.table_names()
    )
    return {NO_ROUTE, *(int(match[1]) for match in matches if match)}


def _resolve_current_date(today: date | Column | None) -> Column:
    return utc_date(F.current_timestamp()) if today is None else F.lit(today)
