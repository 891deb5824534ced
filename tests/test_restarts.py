"""Test crash recovery at critical points, idempotent reruns and out-of-order input.

All input files, including their malformed lines, are synthetic.
"""

from datetime import date, timedelta
from functools import partial

import pytest

from tests import odd_rows
from tests.compare import assert_same_rows, collect_rows
from tests.odd_rows import CUSTOMER_HEADER, TODAY
from tillhouse.errors import InvalidInputError
from tillhouse.plans import (
    corrections,
    curation,
    customer_history,
    daily_customers,
    landing,
    repairs,
)
from tillhouse.plans.erasure import erase_customers
from tillhouse.queries.common import CLOCK, split_by_arrival
from tillhouse.queries.maintenance import STORED_FEEDS
from tillhouse.scratch import ScratchDir
from tillhouse.session import create_local_df
from tillhouse.sources import feeds
from tillhouse.sources.dataset import LANDED_SCHEMAS, Dataset
from tillhouse.sources.files import stream_lines
from tillhouse.streaming import customers, events, orders, sales, sinks
from tillhouse.streaming.replay import process_available_input, replay_tables
from tillhouse.tables.namespace import Namespace, Warehouse
from tillhouse.tables.runlog import RunLog
from tillhouse.tables.table import Table, TableSpec

IGNORED_COLUMNS = ("transsk", "batch_id")


class SimulatedCrash(Exception):
    """Raised to simulate the job's process being killed."""


@pytest.fixture(scope="module")
def data(spark, data_root, tmp_path_factory):
    data_dir = odd_rows.write_dataset(
        tmp_path_factory.mktemp("odd"), data_root / "sf0.001", odd_rows.EDGE_CASE_ROWS
    )
    return Dataset(spark, data_dir)


@pytest.fixture
def crash_once(monkeypatch):
    """Patch a method to raise ``SimulatedCrash`` before or after the first call whose arguments satisfy ``when``."""

    def inject_crash(owner, method, when, after=False):
        original = getattr(owner, method)
        pending_crashes = [SimulatedCrash("killed")]

        def wrapper(*args):
            if pending_crashes and when(*args):
                crash = pending_crashes.pop()
                if after:
                    original(*args)
                raise crash
            return original(*args)

        monkeypatch.setattr(owner, method, wrapper)

    return inject_crash


def assert_same_tables(actual: Namespace, expected: Namespace):
    assert actual.table_names() == expected.table_names()
    for name in expected.table_names():
        actual_df, expected_df = (
            ns.table(name).read().drop(*IGNORED_COLUMNS) for ns in (actual, expected)
        )
        assert_same_rows(actual_df, collect_rows(expected_df))


def test_curation_recovers_from_crash_before_append_is_logged(
    spark, data, namespace, crash_once
):
    uninterrupted = Namespace.sandbox(spark)
    for curated in (uninterrupted, namespace):
        curation.run_steps(
            curated, curation.sale_steps(data.sales, CLOCK - timedelta(hours=1))
        )
    curation.curate(uninterrupted, data.landed, CLOCK, "nightly")

    crash_once(
        RunLog, "record", lambda log, event, subjects: subjects == [curation.SALES.name]
    )
    with pytest.raises(SimulatedCrash):
        curation.curate(namespace, data.landed, CLOCK, "nightly")
    assert (
        curation.curate(namespace, data.landed, CLOCK + timedelta(days=200), "nightly")
        == CLOCK
    )
    assert_same_tables(namespace, uninterrupted)


def test_paused_curation_resumes_from_table_state_in_new_session(spark, data, tmp_path):
    namespace = Namespace(spark, "paused", str(tmp_path / "paused"))
    curation.curate(
        namespace,
        data.landed,
        CLOCK,
        "nightly",
        stop_before=curation.year_table(2022).name,
    )
    table_exists = [
        namespace.table(spec).exists() for spec in curation.curated_tables(CLOCK)
    ]
    assert table_exists == [True] * 5 + [False] * 2

    # A new session shares only the catalog, just as a separate process would share only the metastore.
    resumed = Namespace(spark.newSession(), "paused")
    read_landed = Dataset(resumed.spark, data.folder).landed
    assert (
        curation.curate(resumed, read_landed, CLOCK + timedelta(days=1), "nightly")
        == CLOCK
    )
    uninterrupted = Namespace.sandbox(spark)
    curation.curate(uninterrupted, data.landed, CLOCK, "nightly")
    assert_same_tables(resumed, uninterrupted)

    resumed.drop_tables(resumed.table_names())
    assert not any((tmp_path / "paused").iterdir())


@pytest.mark.parametrize(
    "after", [False, True], ids=["before_the_append_is_recorded", "after_it"]
)
def test_quarantine_release_moves_sales_exactly_once_after_crash(
    spark, data, namespace, crash_once, after
):
    uninterrupted = Namespace.sandbox(spark)
    tomorrow = CLOCK + timedelta(days=1)
    for curated in (uninterrupted, namespace):
        curation.run_steps(curated, curation.sale_steps(data.sales, CLOCK))
    loaded_files = set(namespace.table(curation.SALES).read().inputFiles())
    repairs.release_quarantined_sales(uninterrupted, tomorrow)

    crash_once(
        RunLog, "record", lambda log, event, subjects: event == "appended", after
    )
    with pytest.raises(SimulatedCrash):
        repairs.release_quarantined_sales(namespace, tomorrow)
    repairs.release_quarantined_sales(namespace, tomorrow + timedelta(days=1))
    assert_same_tables(namespace, uninterrupted)
    assert loaded_files < set(namespace.table(curation.SALES).read().inputFiles())


def test_swapped_events_are_released_exactly_once_after_crash_between_year_tables(
    spark, namespace, crash_once
):
    last_year = date(2022, 5, 1)
    tomorrow = CLOCK + timedelta(days=1)
    rows = [
        *[(1, last_year, "1:2:3", 40.0, -100.0)] * 2,
        (2, date(2030, 1, 1), None, -90.0, 180.0),
        (3, last_year, "1:2:3", 40.0, -80.0),
        (4, last_year, "1:2:3", 0.0, -999.0),
        (5, last_year, "25:0:0", 40.0, -100.0),
        (6, date(2020, 1, 1), "1:2:3", 40.0, -100.0),
        (7, None, "1:2:3", 40.0, -100.0),
        (8, last_year, "1:2:3", None, -100.0),
    ]
    landed_df = create_local_df(
        spark,
        [(*event, *[None] * 5, TODAY) for event in rows],
        LANDED_SCHEMAS[feeds.EVENTS],
    )
    curation.run_steps(
        namespace, curation.event_steps(landed_df, CLOCK, ScratchDir(spark))
    )

    crash_once(
        Table, "append", lambda table, df: table.spec == curation.year_table(2023)
    )
    with pytest.raises(SimulatedCrash):
        repairs.release_swapped_events(namespace, tomorrow)
    repairs.release_swapped_events(namespace, tomorrow + timedelta(days=1))

    routed_df = curation.read_year_tables(namespace).select(
        "table_year", "txnno", "dt", "lon", "lat", "loadts"
    )
    released_rows = [
        *[(2022, 1, last_year, -100.0, 40.0, tomorrow)] * 2,
        (2023, 2, TODAY, 180.0, -90.0, tomorrow),
    ]
    assert_same_rows(
        routed_df, [*released_rows, (2022, 3, last_year, 40.0, -80.0, CLOCK)]
    )
    assert_same_rows(
        namespace.table(curation.UNROUTED)
        .read()
        .select("txnno", "dt", "hour", "long", "lat"),
        rows[4:],
    )


def test_migration_resumes_after_crash_and_updates_rows_exactly_once(spark, namespace):
    table = namespace.table(
        TableSpec(
            "counted", "number int, day date", ("day",), ("number",), "Kept comment"
        )
    )
    days = [TODAY + timedelta(days=offset) for offset in range(3)]
    table.append(create_local_df(spark, [(0, day) for day in days], table.spec.schema))
    attempted_days = []

    def add_one(df):
        attempted_days.append(df.first().day)
        if len(attempted_days) == 2:
            raise SimulatedCrash("killed")
        return df.withColumn("number", df["number"] + 1)

    with pytest.raises(SimulatedCrash):
        table.migrate("add_one", add_one, dates_per_write=1)
    assert_same_rows(table.read(), [(0, day) for day in days])
    for _ in range(2):
        table.migrate("add_one", add_one, dates_per_write=1)
    assert_same_rows(table.read(), [(1, day) for day in days])
    assert (
        attempted_days == [days[0], days[1], days[1], days[2]] and table.dates() == days
    )
    assert (
        namespace.table_names() == ["counted"]
        and spark.catalog.getTable(table.name).description == "Kept comment"
    )


@pytest.mark.parametrize(
    ("owner", "method", "when"),
    [
        (
            Table,
            "drop_dates",
            lambda table, dates: table.spec == daily_customers.CURRENT,
        ),
        (RunLog, "record", lambda log, event, subjects: event == "merged"),
    ],
    ids=["before_emptied_dates_are_dropped", "before_the_merge_is_recorded"],
)
def test_daily_merge_is_applied_exactly_once_after_crash(
    spark, namespace, crash_once, owner, method, when
):
    day1, day2 = date(2023, 9, 1), date(2023, 9, 2)
    old_rows = [(1, "old", 1, "na", day1)] * 2
    new_rows = [
        (1, "new", None, "na", day2),
        (None, "keyless", 1, "na", day2),
        *[(2, "twice", 1, "na", day2)] * 2,
    ]
    extracts = daily_customers.Extracts(
        create_local_df(spark, old_rows + new_rows, daily_customers.SCHEMA),
        [day1, day2],
    )
    daily_customers.load_extracts(namespace, extracts, merge_until=day1)

    crash_once(owner, method, when)
    with pytest.raises(SimulatedCrash):
        daily_customers.load_extracts(namespace, extracts, resume=True)
    daily_customers.load_extracts(namespace, extracts, resume=True)
    assert_same_rows(
        namespace.table(daily_customers.CURRENT).read(), [new_rows[0], *new_rows]
    )
    assert namespace.table(daily_customers.MERGE_QUARANTINE).read().isEmpty()


def test_corrected_customer_files_overwrite_or_clear_date_partitions(spark, tmp_path):
    warehouse = Warehouse.sandbox(spark)

    def write_and_load(*contents):
        for day, content in enumerate(contents, 1):
            (tmp_path / f"c_2023090{day}").write_text(f"{CUSTOMER_HEADER}\n{content}")
        daily_customers.load_customer_files(warehouse, str(tmp_path), CLOCK)

    write_and_load("1,A,B,30,", "2,C,D,40,", "3,E,F,50,")
    write_and_load("1,A,B,31,", "", "bad\nbad\nbad")
    history_df = warehouse.curated.table(daily_customers.HISTORY).read()
    assert_same_rows(history_df.select("custno", "age"), [(1, 31), (3, 50)])
    current_df = warehouse.curated.table(daily_customers.CURRENT).read()
    assert_same_rows(current_df.select("custno", "age"), [(1, 31), (2, 40), (3, 50)])
    log_df = landing.file_log(warehouse.raw, feeds.DAILY_CUSTOMERS).read()
    assert_same_rows(
        log_df.filter("status = 'refused'").select("uri"),
        [(f"file:{tmp_path}/c_20230903",)],
    )


def test_failed_landing_preserves_existing_rows(namespace, tmp_path):
    (tmp_path / "master").write_text(f"{CUSTOMER_HEADER}\n1,A,B,30,Cook\n")
    table = landing.land_feed(namespace, feeds.CONSUMERS, str(tmp_path), CLOCK)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        landing.land_feed(namespace, feeds.CONSUMERS, str(tmp_path / "missing"), CLOCK)
    (tmp_path / "master").write_text(f"{CUSTOMER_HEADER}\nbad\n")
    with pytest.raises(InvalidInputError):
        landing.land_feed(namespace, feeds.CONSUMERS, str(tmp_path), CLOCK, strict=True)
    assert_same_rows(table.read(), [(1, "A", "B", 30, "Cook")])


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (customer_history.store_deliveries, feeds.DAILY_CUSTOMERS),
        (customer_history.upsert_latest, feeds.DAILY_CUSTOMERS),
        (customer_history.update_versions, feeds.DAILY_CUSTOMERS),
        (corrections.merge_corrections, feeds.SALES),
        (corrections.update_daily_totals, feeds.SALES),
    ],
)
def test_out_of_order_and_duplicate_deliveries_match_single_load(
    spark, data, namespace, job, feed
):
    single_load = Namespace.sandbox(spark)
    job(single_load, data.landed(feed))
    past_df, today_df = split_by_arrival(data.landed(feed))
    for delivery_df in (today_df, past_df, today_df):
        job(namespace, delivery_df)
    assert_same_tables(namespace, single_load)


def test_daily_totals_are_recomputed_after_crash_when_sale_date_changes(
    spark, data, namespace, crash_once
):
    single_load = Namespace.sandbox(spark)
    corrections.update_daily_totals(single_load, data.sales)
    past_df, today_df = split_by_arrival(data.sales)
    corrections.update_daily_totals(namespace, past_df)
    crash_once(Table, "reload", lambda table, df: True)
    with pytest.raises(SimulatedCrash):
        corrections.update_daily_totals(namespace, today_df)
    corrections.update_daily_totals(namespace, today_df)
    assert_same_tables(namespace, single_load)


def test_erasure_deletes_customer_events_after_crash(
    spark, data, namespace, crash_once
):
    tables = {feed: namespace.table(spec) for feed, spec in STORED_FEEDS.items()}
    for feed, table in tables.items():
        table.append(data.landed(feed))
    customer_keys_df = create_local_df(spark, [(1,)], "custno bigint")
    crash_once(Table, "delete_keys", lambda table, keys: table is tables[feeds.EVENTS])
    with pytest.raises(SimulatedCrash):
        erase_customers(tables, customer_keys_df)
    erase_customers(tables, customer_keys_df)
    assert_same_rows(tables[feeds.EVENTS].read().select("txnno"), [(None,)])
    assert tables[feeds.SALES].read().filter("custno = 1").isEmpty()


@pytest.mark.parametrize(
    ("job", "inputs"),
    [
        (sales.curate_sales, [feeds.SALES]),
        (sales.deduplicate_sales, [feeds.SALES]),
        (sales.match_sales_with_events, [feeds.SALES, feeds.EVENTS]),
        (orders.flatten_orders, [feeds.ORDERS]),
        (customers.upsert_customers, [feeds.DAILY_CUSTOMERS]),
        (partial(events.route_events, today=TODAY), [feeds.EVENTS]),
        (partial(events.count_hourly_activity, today=TODAY), [feeds.EVENTS]),
    ],
)
def test_out_of_order_stream_recovers_from_crash_after_write(
    spark, data, namespace, crash_once, tmp_path, job, inputs
):
    def write_split(index):
        for feed in inputs:
            split_by_arrival(data.landed(feed))[index].write.mode("append").parquet(
                str(tmp_path / feed.name)
            )

    def run_stream(curated):
        streams = [
            spark.readStream.schema(LANDED_SCHEMAS[feed]).parquet(
                str(tmp_path / feed.name)
            )
            for feed in inputs
        ]
        process_available_input(job(curated, *streams), str(tmp_path / curated.name))

    write_split(1)
    run_stream(namespace)
    write_split(0)
    crash_once(Table, "replace_dates", lambda *args: True, after=True)
    with pytest.raises(Exception, match="killed"):
        run_stream(namespace)
    run_stream(namespace)

    single_batch = Namespace.sandbox(spark)
    run_stream(single_batch)
    assert_same_tables(namespace, single_batch)


def test_file_stream_ingests_files_exactly_once_despite_crash_after_write(
    spark, namespace, crash_once, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_ingest(**contents):
        for name, content in contents.items():
            (input_dir / name).write_text(f"{CUSTOMER_HEADER}\n{content}")
        job = customers.ingest_customer_files(
            namespace, stream_lines(spark, str(input_dir), batch_bytes=1)
        )
        process_available_input(job, str(tmp_path / "checkpoint"))

    write_and_ingest(c_20230901="1,A,B,30,")
    crash_once(
        Table,
        "replace_dates",
        lambda table, df: table.spec == customers.HISTORY,
        after=True,
    )
    with pytest.raises(Exception, match="killed"):
        write_and_ingest(d_20230901="2,C,D,40,\nbad", c_20230902="3,E,F,50,")
    write_and_ingest(c_20230903="4,G,H,60,\nbad\nbad\nbad")

    assert_same_rows(
        namespace.table(customers.HISTORY).read().select("custno"), [(1,), (2,), (3,)]
    )
    status_df = namespace.table(customers.FILES).read().select("batch_id", "status")
    assert_same_rows(
        status_df, enumerate(["accepted", "accepted", "accepted", "refused"])
    )
    assert namespace.table(customers.BAD_LINES).read().count() == 4


def create_batch(spark, batch_id):
    """Return a DataFrame with one row for each of two dates, both containing the batch ID."""
    return create_local_df(
        spark,
        [(batch_id, TODAY), (batch_id, TODAY + timedelta(days=1))],
        "number long, day date",
    )


def get_stored_batch_ids(table):
    return sorted({int(partition["batch_id"]) for partition in table.partitions()})


@pytest.mark.parametrize("date_column", ["day", None])
def test_old_batches_are_compacted_into_progressively_larger_tiers(
    spark, namespace, monkeypatch, date_column
):
    monkeypatch.setattr(sinks, "FOLD_WIDTH", 2)
    table = sinks.ensure_batch_table(
        namespace, "numbers", create_batch(spark, 0), date_column
    )
    for batch_id in (0, 1, 2, 3, 4, 4, 5, 6):
        sinks.append_batch(table, create_batch(spark, batch_id), batch_id)
    assert get_stored_batch_ids(table) == [-6, -4, 6]
    assert len(table.read().inputFiles()) <= 6
    assert_same_rows(
        table.read().select("number", "batch_id"),
        list(enumerate([-4, -4, -4, -4, -6, -6, 6])) * 2,
    )


def test_compaction_skips_large_partitions(spark, namespace, monkeypatch):
    monkeypatch.setattr(sinks, "FOLD_WIDTH", 2)
    monkeypatch.setattr(sinks, "SMALL_PARTITION_BYTES", 20_000)
    large_df = spark.range(10_000).selectExpr(
        "xxhash64(id) AS number", f"DATE '{TODAY}' AS day"
    )
    table = sinks.ensure_batch_table(namespace, "numbers", large_df, "day")
    sinks.append_batch(table, large_df.union(create_batch(spark, 0)), 0)
    large_files = {
        row.file_path
        for row in table.read([TODAY])
        .select("_metadata.file_path")
        .distinct()
        .collect()
    }
    for batch_id in (1, 2):
        sinks.append_batch(table, create_batch(spark, batch_id), batch_id)
    assert_same_rows(
        table.read().groupBy("batch_id").count(), [(0, 10_001), (-2, 3), (2, 2)]
    )
    assert large_files < {
        row.file_path
        for row in table.read().select("_metadata.file_path").distinct().collect()
    }


@pytest.mark.parametrize("method", ["set_property", "drop_partitions"])
def test_compaction_recovers_from_crash_without_loss_or_duplicates(
    spark, namespace, monkeypatch, crash_once, method
):
    monkeypatch.setattr(sinks, "FOLD_WIDTH", 2)
    table = sinks.ensure_batch_table(
        namespace, "numbers", create_batch(spark, 0), "day"
    )
    for batch_id in (0, 1):
        sinks.append_batch(table, create_batch(spark, batch_id), batch_id)
    crash_once(Table, method, lambda *args: True)
    with pytest.raises(SimulatedCrash):
        sinks.append_batch(table, create_batch(spark, 2), 2)
    if method == "drop_partitions":
        # The catalog drops partitions one at a time, so the first may have been dropped before the crash.
        table.drop_partitions([{"day": TODAY, "batch_id": 0}])
    sinks.append_batch(table, create_batch(spark, 2), 2)
    assert_same_rows(
        table.read().select("number", "batch_id"), [(0, -2), (1, -2), (2, 2)] * 2
    )


@pytest.mark.parametrize(
    ("job", "inputs", "memory"),
    [
        (sales.deduplicate_sales, [feeds.SALES], sales.DISTINCT_SALES_TABLE),
        (sales.match_sales_with_events, [feeds.SALES, feeds.EVENTS], sales.MATCH_SIDES),
    ],
)
def test_compaction_preserves_stream_state(
    spark, data, namespace, monkeypatch, job, inputs, memory
):
    monkeypatch.setattr(sinks, "FOLD_WIDTH", 2)
    arrival_expr = f"explode(sequence(DATE '{TODAY}' - 2, DATE '{TODAY}')) AS arrived"
    duplicated_dfs = [
        data.landed(feed).drop("arrived").selectExpr("*", arrival_expr)
        for feed in inputs
    ]
    single_batch = Namespace.sandbox(spark)
    replay_tables(partial(job, single_batch), *duplicated_dfs, waves=1)
    replay_tables(partial(job, namespace), *duplicated_dfs, waves=3)
    assert get_stored_batch_ids(namespace.table(memory))[0] == -2
    assert_same_tables(namespace, single_batch)


def test_year_tables_are_compacted_even_without_new_events(
    spark, namespace, monkeypatch
):
    monkeypatch.setattr(sinks, "FOLD_WIDTH", 2)
    years_by_batch = [(2019, 2022, 2023), (2019, 2022, 2023), (2023,)]
    rows = [
        odd_rows.event(
            txnno=batch_id,
            dt=date(year, 7, 1),
            arrived=TODAY + timedelta(days=batch_id - 2),
        )
        for batch_id, years in enumerate(years_by_batch)
        for year in years
    ]
    job = partial(events.route_events, namespace, today=TODAY)
    replay_tables(
        job, create_local_df(spark, rows, LANDED_SCHEMAS[feeds.EVENTS]), waves=3
    )
    compacted = [(0, -2), (1, -2)]
    previous, current = (f"{events.YEAR_TABLE_PREFIX}{year}" for year in (2022, 2023))
    for name, expected in {
        events.UNROUTED: compacted,
        previous: compacted,
        current: [*compacted, (2, 2)],
    }.items():
        assert_same_rows(
            namespace.table(name).read().selectExpr("bigint(txnno)", "batch_id"),
            expected,
        )
