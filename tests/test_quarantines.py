"""Check each job's quarantine output against hand-written rows and verify no data is lost. All rows are synthetic."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.odd_rows import AUGUST, JULY, TODAY, archive, event, product, make_sale
from tillhouse.cleansing.orders import PRODUCT_FIELDS
from tillhouse.plans import (
    corrections,
    curation,
    daily_customers,
    ledger,
    star,
    transfer,
)
from tillhouse.plans.conversion import TextToTypedLoad
from tillhouse.plans.discovery import land_undeclared_feeds
from tillhouse.queries.common import CLOCK
from tillhouse.scratch import ScratchDir
from tillhouse.session import create_local_df
from tillhouse.sources import feeds
from tillhouse.sources.dataset import ARCHIVE_SCHEMA, LANDED_SCHEMAS
from tillhouse.streaming import events as event_streams
from tillhouse.streaming import orders as order_streams
from tillhouse.streaming.replay import replay_tables

AUDIT_VALUES = (CLOCK, TODAY)
VALID_SALES = [make_sale(1), make_sale(2, None), make_sale(None, "7-1-2023")]
INVALID_SALES = [
    make_sale(3, "02-30-2023"),
    make_sale(3, "02-30-2023"),
    make_sale(4, "", product=None),
    make_sale(None, "2023-07-01"),
]
VALID_PRODUCTS = [product("34P"), product(None)]
INVALID_PRODUCTS = [product("ABC"), product("ABC"), product(""), product("9" * 20)]
ROUTED_EVENTS = [
    event(1, date(2021, 1, 1)),
    event(2, date(2030, 1, 1)),
    event(3, hour=None, lat=None),
]
UNROUTED_EVENTS = {
    event(4, date(2030, 1, 1), hour="25:00:00"): "rejected",
    event(5, None, lat=91.0): "rejected",
    event(6, None): "no_date",
    event(7, date(2020, 12, 31), arrived=AUGUST): "too_old",
}


@pytest.fixture
def sales(spark):
    return create_local_df(
        spark, VALID_SALES + INVALID_SALES, LANDED_SCHEMAS[feeds.SALES]
    )


@pytest.fixture
def orders(spark):
    products = [
        dict(zip(PRODUCT_FIELDS, item)) for item in VALID_PRODUCTS + INVALID_PRODUCTS
    ]
    return create_local_df(
        spark, [(7, products, JULY), (8, None, AUGUST)], LANDED_SCHEMAS[feeds.ORDERS]
    )


@pytest.fixture
def events(spark):
    return create_local_df(
        spark, [*ROUTED_EVENTS, *UNROUTED_EVENTS], LANDED_SCHEMAS[feeds.EVENTS]
    )


def test_every_sale_is_loaded_or_quarantined_with_raw_values(namespace, sales):
    curation.run_steps(namespace, curation.sale_steps(sales, CLOCK))
    assert_same_rows(
        namespace.table(curation.SALES_QUARANTINE).read(),
        [(*row[:-1], *AUDIT_VALUES) for row in INVALID_SALES],
    )
    loaded_df = namespace.table(curation.SALES).read().select("txnno", "txndt")
    assert_same_rows(
        loaded_df, [(1, date(2023, 7, 1)), (2, None), (None, date(2023, 7, 1))]
    )


def test_every_product_is_loaded_or_quarantined_once_after_a_rerun(namespace, orders):
    for _ in range(2):
        curation.run_steps(namespace, curation.order_steps(orders, CLOCK))
    quarantined_df = namespace.table(curation.ONLINE_QUARANTINE).read()
    assert_same_rows(
        quarantined_df, [(7, *item, *AUDIT_VALUES) for item in INVALID_PRODUCTS]
    )
    assert_same_rows(
        namespace.table(curation.ONLINE).read().select("productidint"), [(34,), (None,)]
    )


def test_every_event_is_routed_or_quarantined_with_raw_values_and_reason(
    spark, namespace, events
):
    with ScratchDir(spark) as scratch:
        curation.run_steps(namespace, curation.event_steps(events, CLOCK, scratch))
    expected = [
        (*row[:-1], reason, *AUDIT_VALUES) for row, reason in UNROUTED_EVENTS.items()
    ]
    assert_same_rows(namespace.table(curation.UNROUTED).read(), expected)
    routed_df = curation.read_year_tables(namespace).select("txnno", "table_year")
    assert_same_rows(routed_df, [(1, 2021), (2, 2023), (3, 2023)])
    assert curation.report_unrouted(namespace, CLOCK) == {
        "rejected": 2,
        "no_date": 1,
        "too_old": 1,
    }


def test_order_stream_quarantines_invalid_ids(namespace, orders):
    replay_tables(partial(order_streams.flatten_orders, namespace), orders, waves=2)
    quarantined_df = namespace.table(order_streams.QUARANTINE).read().drop("batch_id")
    assert_same_rows(quarantined_df, [(JULY, 7, *item) for item in INVALID_PRODUCTS])


def test_event_stream_quarantines_unroutable_events(namespace, events):
    replay_tables(
        partial(event_streams.route_events, namespace, today=TODAY), events, waves=2
    )
    expected = [(*row[:-1], reason, row[-1]) for row, reason in UNROUTED_EVENTS.items()]
    assert_same_rows(
        namespace.table(event_streams.UNROUTED).read().drop("batch_id"), expected
    )


def test_same_day_deliveries_both_retain_quarantined_sales(namespace, sales):
    is_first_delivery = F.col("txnno").isin(1, 3).eqNullSafe(True)
    for delivery_filter in (is_first_delivery, ~is_first_delivery, is_first_delivery):
        corrections.merge_corrections(namespace, sales.filter(delivery_filter))
    assert_same_rows(
        namespace.table(corrections.UNUSABLE_SALES).read().drop("delivery"),
        [VALID_SALES[2], *INVALID_SALES],
    )
    assert_same_rows(
        namespace.table(corrections.CORRECTED_SALES).read().select("txnno"),
        [(1,), (2,)],
    )


def test_ambiguous_updates_are_quarantined_and_leave_target_unchanged(spark, namespace):
    existing = [(1, "old", 1, "na", JULY)]
    ambiguous = [(1, "one", 2, "na", AUGUST), (1, "other", None, "na", AUGUST)]
    df = create_local_df(spark, existing + ambiguous, daily_customers.SCHEMA)
    daily_customers.load_extracts(
        namespace, daily_customers.Extracts(df, [JULY, AUGUST])
    )
    assert_same_rows(
        namespace.table(daily_customers.MERGE_QUARANTINE).read(), ambiguous
    )
    assert_same_rows(namespace.table(daily_customers.CURRENT).read(), existing)


def test_ledger_quarantines_invalid_rows_per_channel(namespace, sales, orders):
    ledger.post_web_orders(namespace, orders)
    ledger.post_till_sales(namespace, sales)
    assert_same_rows(namespace.table(ledger.TILL_QUARANTINE).read(), INVALID_SALES)
    assert_same_rows(
        namespace.table(ledger.WEB_QUARANTINE).read(),
        [(7, *item, JULY) for item in INVALID_PRODUCTS],
    )
    assert_same_rows(
        namespace.table(ledger.LEDGER).read().groupBy("channel").count(),
        [("till", 3), ("web", 2)],
    )


def test_export_rerun_overwrites_files_and_quarantines_rows_with_newlines(
    spark, namespace
):
    valid = [(1, "", None, 30, 'a;"b', JULY, AUGUST)]
    multiline = [(2, "x\ny", "", 1, "", JULY, JULY)]
    for _ in range(2):
        export_dir = transfer.export_extracts(
            namespace,
            create_local_df(spark, valid + multiline, transfer.ARCHIVE_FIELDS),
            ";",
        )
    content = 'custno;firstname;lastname;age;profession;datadt;arrived\n1;"";;30;"a;""b";2023-07-10;2023-08-10\n'
    assert_same_rows(spark.read.text(export_dir, wholetext=True), [(content, JULY)])
    assert_same_rows(
        transfer.import_extracts(namespace, export_dir, ";", CLOCK).read().drop("line"),
        valid,
    )
    assert_same_rows(namespace.table(transfer.EXPORT_QUARANTINE).read(), multiline)


def test_cast_failures_keep_raw_text_and_malformed_lines_record_reason(
    spark, namespace
):
    load = TextToTypedLoad(namespace, "events")
    load.stage(
        create_local_df(
            spark, archive({"f": ["b,a", "x,007", "y,4.5", "short"]}), ARCHIVE_SCHEMA
        ),
        ["a", "b"],
    )
    load.convert({"a": "bigint"})
    assert_same_rows(load.typed.read(), [("f", 2, 7, "x")])
    assert_same_rows(load.misfits.read(), [("f", 3, "4.5", "y", "a")])
    assert_same_rows(load.unstaged.read(), [("f", 4, "field_count", "short")])


def test_undeclared_feeds_infer_schema_per_layout_and_record_errors(
    namespace, tmp_path
):
    files = {
        "a": "n|N\n1|2022-05-01\nn|N\n3\n",
        "b": "n|N\n2.5|\n",
        "broken": '"n|N\n1|2\n',
        "empty": "",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    for _ in range(2):
        land_undeclared_feeds(namespace, {"feed": str(tmp_path)}, CLOCK, delimiter="|")
    loaded_df = namespace.table(
        namespace.table("feed_columns").read().first().table_name
    ).read()
    assert loaded_df.dtypes == [("n", "double"), ("N_", "date")]
    assert_same_rows(loaded_df, [(1.0, date(2022, 5, 1)), (2.5, None)])
    file_status_df = (
        namespace.table("feed_files")
        .read()
        .select(F.substring_index("uri", "/", -1), "status")
        .distinct()
    )
    assert_same_rows(
        file_status_df, zip(files, ["accepted", "accepted", "refused", "refused"])
    )
    bad_lines_df = (
        namespace.table("feed_bad_lines").read().select("line", "reason").distinct()
    )
    assert_same_rows(
        bad_lines_df,
        [("n|N", "repeated_header"), ("3", "field_count"), ("1|2", "quoting")],
    )


def test_late_arriving_dimension_preserves_surrogate_keys_and_existing_fact_files(
    spark, namespace
):
    dim_table = namespace.table(star.CUSTOMERS)
    fact_table = namespace.table(star.SALES)

    def run_load(load_date, custnos, extracts):
        sales_df = create_local_df(
            spark,
            [make_sale(custno=custno) for custno in custnos],
            LANDED_SCHEMAS[feeds.SALES],
        )
        star.load_star_schema(
            namespace,
            sales_df,
            create_local_df(spark, extracts, LANDED_SCHEMAS[feeds.DAILY_CUSTOMERS]),
            load_date,
        )
        return dict(collect_rows(dim_table.read().select("custno", "customer_key")))

    first_keys = run_load(JULY, [1, None], [])
    first_files = set(fact_table.read().inputFiles())
    customer_rows = [
        (custno, "Al", "Ng", 44, None, AUGUST, AUGUST) for custno in (1, 3)
    ]
    second_keys = run_load(AUGUST, [2, 3], customer_rows)
    assert (
        first_keys.items() < second_keys.items()
        and run_load(AUGUST, [2, 3], customer_rows) == second_keys
    )
    assert first_files < set(fact_table.read().inputFiles())
    expected = [
        (1, "na", "completed"),
        (None, None, "anonymous"),
        (2, None, "placeholder"),
        (3, "na", "known"),
    ]
    assert_same_rows(
        star.sales_with_customers(namespace).select("custno", "profession", "status"),
        expected,
    )
