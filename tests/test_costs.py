"""Tests for read and shuffle costs as history grows, and for long-running streams."""

import uuid
from datetime import date, datetime, timezone
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.measure import measure_shuffle_bytes
from tests.odd_rows import JULY, TODAY, event
from tillhouse.operators.ranking import dedup_top_row
from tillhouse.operators.upsert import plan_upsert
from tillhouse.plans import curation
from tillhouse.queries.common import CLOCK
from tillhouse.scratch import ScratchDir, stage
from tillhouse.session import create_local_df
from tillhouse.sources import feeds
from tillhouse.sources.dataset import LANDED_SCHEMAS
from tillhouse.streaming import events, sales
from tillhouse.streaming.replay import process_available_input, replay_tables
from tillhouse.tables.merge import merge_rows
from tillhouse.tables.namespace import Namespace
from tillhouse.tables.table import TableSpec

BATCH_ROWS, RESENT_ROWS = 20_000, 100


def generate_rows(spark, feed, start, end, arrival_date):
    """Generate one day of sales or events with consecutive transaction numbers."""
    column_exprs = {
        "txnno": "id",
        "txndt": "'7-1-2023'",
        "dt": "'2023-07-01'",
        "hour": "'1:2:3'",
        "arrived": f"'{arrival_date}'",
    }
    fields = create_local_df(spark, [], LANDED_SCHEMAS[feed]).dtypes
    columns = [
        f"{column_exprs.get(name, 'xxhash64(id)')}::{dtype} AS {name}"
        for name, dtype in fields
    ]
    return spark.range(start, end).selectExpr(*columns)


def stage_history_and_batch(spark, feed, history_rows):
    history_df = generate_rows(spark, feed, -history_rows, RESENT_ROWS, JULY)
    return stage(history_df), stage(generate_rows(spark, feed, 0, BATCH_ROWS, TODAY))


def measure_merge_cost(spark, folder, history_rows):
    table = Namespace.sandbox(spark).table(
        TableSpec("sales", partition_by=("arrived",))
    )
    history_df, batch_df = stage_history_and_batch(spark, feeds.SALES, history_rows)
    table.append(history_df)
    keep_latest = partial(dedup_top_row, keys=["txnno"], order=[F.desc("arrived")])
    return measure_shuffle_bytes(
        spark, lambda: merge_rows(table, batch_df, ["txnno"], keep_latest)
    )


def measure_upsert_cost(spark, folder, history_rows):
    history_df, batch_df = stage_history_and_batch(spark, feeds.SALES, history_rows)
    return measure_shuffle_bytes(
        spark, lambda: stage(plan_upsert(history_df, batch_df, "txnno", "arrived"))
    )


def measure_stream_cost(job, inputs, spark, folder, history_rows):
    input_dirs = {feed: str(folder / feed.name) for feed in inputs}
    batches_by_feed = {
        feed: stage_history_and_batch(spark, feed, history_rows) for feed in inputs
    }
    curated = Namespace.sandbox(spark)
    shuffle_bytes = []
    for batch_index in range(2):
        for feed in inputs:
            batches_by_feed[feed][batch_index].write.mode("append").parquet(
                input_dirs[feed]
            )
        streams = [
            spark.readStream.schema(LANDED_SCHEMAS[feed]).parquet(input_dirs[feed])
            for feed in inputs
        ]
        shuffle_bytes.append(
            measure_shuffle_bytes(
                spark,
                partial(
                    process_available_input,
                    job(curated, *streams),
                    str(folder / "checkpoint"),
                ),
            )
        )
    return shuffle_bytes[-1]


@pytest.mark.parametrize(
    "cost",
    [
        measure_merge_cost,
        measure_upsert_cost,
        partial(measure_stream_cost, sales.deduplicate_sales, [feeds.SALES]),
        partial(
            measure_stream_cost,
            sales.match_sales_with_events,
            [feeds.SALES, feeds.EVENTS],
        ),
    ],
    ids=["merge", "upsert", "resent_sales", "sales_with_events"],
)
def test_non_broadcast_batch_shuffle_does_not_grow_with_history(
    spark, configure, tmp_path, cost
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    small_history_cost, large_history_cost = (
        cost(spark, tmp_path / uuid.uuid4().hex, history_rows)
        for history_rows in (30_000, 300_000)
    )
    assert 0 < large_history_cost < 1.1 * small_history_cost


@pytest.mark.parametrize("year", [2023, 2030])
def test_batch_and_stream_read_events_once_regardless_of_year_count(
    spark, namespace, year
):
    rows_read = spark.sparkContext.accumulator(0)
    clock = CLOCK.replace(year=year)
    instrumented_dt = F.udf(
        lambda day: rows_read.add(1) or day, "date"
    ).asNondeterministic()("dt")
    events_df = create_local_df(
        spark,
        [event(dt=date(event_year, 5, 1)) for event_year in range(2019, 2032)],
        LANDED_SCHEMAS[feeds.EVENTS],
    )
    with ScratchDir(spark) as scratch:
        curation.run_steps(
            namespace,
            curation.event_steps(
                events_df.withColumn("dt", instrumented_dt), clock, scratch
            ),
        )
    assert rows_read.value == 13 and curation.read_year_tables(namespace).count() == 11
    replay_tables(
        lambda stream: events.route_events(
            namespace, stream.withColumn("dt", instrumented_dt), clock.date()
        ),
        events_df,
    )
    assert (
        rows_read.value == 26
        and namespace.wildcard_scan(events.YEAR_TABLE_PREFIX).count() == 11
    )


def test_large_input_is_split_into_micro_batches_without_data_loss(spark, namespace):
    sales_df = generate_rows(spark, feeds.SALES, 0, 90, JULY).repartition(3)
    replay_tables(
        partial(sales.curate_sales, namespace), sales_df, waves=1, batch_bytes=1
    )
    stored_df = namespace.table(sales.CURATED).read()
    assert stored_df.agg(
        F.count_distinct("batch_id"), F.count_distinct("txnno"), F.count("*")
    ).first() == (3, 90, 90)


def test_running_stream_routes_to_new_table_on_year_rollover(spark, namespace):
    year_end = date(2023, 12, 31)
    next_year_start = date(2024, 1, 1)
    rows = [
        event(1, next_year_start, arrived=year_end),
        event(2, next_year_start, arrived=next_year_start),
    ]
    job = partial(events.route_events, namespace, today=F.col("arrived"))
    replay_tables(
        job,
        create_local_df(spark, rows, LANDED_SCHEMAS[feeds.EVENTS]),
        waves=1,
        batch_bytes=1,
    )
    routed_df = namespace.wildcard_scan(events.YEAR_TABLE_PREFIX)
    assert_same_rows(
        routed_df.select("txnno", "dt", "table_suffix"),
        [(1, year_end, "2023"), (2, next_year_start, "2024")],
    )
    assert routed_df.select("batch_id").distinct().count() == 2


def test_live_stream_derives_current_date_from_micro_batch(spark, namespace):
    start_date = datetime.now(timezone.utc).date()
    events_df = create_local_df(
        spark, [event(dt=date.max)], LANDED_SCHEMAS[feeds.EVENTS]
    )
    replay_tables(partial(events.route_events, namespace), events_df, waves=1)
    ((day, year),) = collect_rows(
        namespace.wildcard_scan(events.YEAR_TABLE_PREFIX).select("dt", "table_suffix")
    )
    assert start_date <= day <= datetime.now(timezone.utc).date() and year == str(
        day.year
    )
