"""Transform the four raw tables into curated tables, using a single run timestamp.

Consumers and the furniture subset are fully refreshed, web orders overwrite their load date partition, and sales
and app events are appended. Rows with invalid values go to quarantine tables instead of failing the run.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.cleansing import sales as sale_rules
from tillhouse.cleansing.customers import build_curated_consumers
from tillhouse.cleansing.events import (
    get_events_for_year,
    is_rejected,
    get_table_years,
    get_unrouted_events,
    with_route,
)
from tillhouse.cleansing.orders import (
    FURNITURE,
    build_curated_items,
    get_invalid_items,
    explode_order_items,
)
from tillhouse.errors import InvalidInputError
from tillhouse.functions.dates import as_utc, audit_columns, load_date, is_loaded_at
from tillhouse.functions.keys import key_within_day
from tillhouse.operators.reshape import union_all
from tillhouse.plans.landing import land_feeds
from tillhouse.scratch import ScratchDir
from tillhouse.session import run_once, run_concurrently
from tillhouse.sources import feeds
from tillhouse.sources.files import Paths
from tillhouse.sources.layout import Feed
from tillhouse.tables.namespace import Namespace, Warehouse
from tillhouse.tables.runlog import RunLog
from tillhouse.tables.table import TableSpec

logger = logging.getLogger(__name__)

AUDIT_FIELDS = "loadts timestamp, loaddt date"
BY_LOAD_DATE = ("loaddt",)

CONSUMERS = TableSpec(
    "consumer_full_load",
    f"custno bigint, fullname string, age bigint, yearofbirth bigint, profession string, {AUDIT_FIELDS}",
)
ONLINE = TableSpec(
    "trans_online_part",
    "transsk decimal(38,9), customerid bigint, productname string, productcategory string, "
    f"productprice bigint, productidint bigint, prodidstr string, {AUDIT_FIELDS}",
    BY_LOAD_DATE,
)
ONLINE_FURNITURE = TableSpec("trans_online_part_furniture")
ONLINE_QUARANTINE = TableSpec("trans_online_quarantine", partition_by=BY_LOAD_DATE)
SALES = TableSpec(
    "trans_pos_part_cluster",
    "txnno decimal(38,9), txndt date, custno bigint, amount double, "
    f"category string, product string, city string, state string, spendby string, {AUDIT_FIELDS}",
    BY_LOAD_DATE,
    cluster_by=("custno", "txnno"),
    comment="Point-of-sale transactions, partitioned by load date and clustered by customer",
)
SALES_QUARANTINE = TableSpec("trans_pos_quarantine", partition_by=BY_LOAD_DATE)
YEAR_TABLES = TableSpec(
    "trans_mobile_autopart_",
    "txnno decimal(38,9), dt date, ts timestamp, geo_coordinate struct<lon: double, lat: double>, "
    f"net string, provider string, activity string, postal_code bigint, town_name string, {AUDIT_FIELDS}",
    BY_LOAD_DATE,
)
UNROUTED = TableSpec("trans_mobile_unrouted", partition_by=BY_LOAD_DATE)

RawTableReader = Callable[[Feed], DataFrame]


def year_table(year: int) -> TableSpec:
    """Return the table spec for one year's app events, partitioned by ingestion date."""
    return replace(YEAR_TABLES, name=f"{YEAR_TABLES.name}{year}")


def curated_tables(run_ts: datetime) -> list[TableSpec]:
    """Return the tables populated by a run at ``run_ts``, excluding quarantine tables."""
    return [
        CONSUMERS,
        ONLINE,
        ONLINE_FURNITURE,
        SALES,
        *map(year_table, get_table_years(load_date(run_ts))),
    ]


@dataclass(frozen=True)
class Step:
    """A single write in a run. It is idempotent unless ``appends`` is set."""

    target: TableSpec
    write: Callable[[Namespace], None]
    appends: bool = False


def run_steps(curated: Namespace, steps: list[Step]) -> None:
    """Run steps concurrently without recording them in the run log."""
    run_concurrently(curated.spark, *(partial(step.write, curated) for step in steps))


def consumer_steps(consumers: DataFrame, run_ts: datetime) -> list[Step]:
    """Return the steps that rebuild the customer table with one row per customer."""
    curated_df = build_curated_consumers(consumers, load_date(run_ts)).withColumns(
        audit_columns(run_ts)
    )
    return [
        Step(CONSUMERS, lambda curated: curated.table(CONSUMERS).replace(curated_df))
    ]


def order_steps(
    orders: DataFrame, run_ts: datetime, furniture: bool = True
) -> list[Step]:
    """Return the steps that overwrite the load date's web items, even with no rows, and refresh the furniture table.

    Furniture rows are read back from the written partition so that they have the same surrogate keys.
    """
    run_date = load_date(run_ts)
    load_step, quarantine_step = _item_steps(
        explode_order_items(orders).withColumns(audit_columns(run_ts)), [run_date]
    )

    def write_items_and_furniture(curated: Namespace) -> None:
        load_step.write(curated)
        batch_df = curated.table(ONLINE).read([run_date])
        curated.table(ONLINE_FURNITURE).reload(
            batch_df.filter(F.col("productcategory") == FURNITURE)
        )

    return [
        Step(ONLINE, write_items_and_furniture) if furniture else load_step,
        quarantine_step,
    ]


def backfill_steps(
    orders: DataFrame, dates: list[date], run_ts: datetime
) -> list[Step]:
    """Return the steps that overwrite each of ``dates`` with the web orders that ``arrived`` on it, in one pass."""
    backfill_df = orders.filter(F.col("arrived").isin(dates))
    items = explode_order_items(
        backfill_df,
        F.col("arrived").alias("loaddt"),
        F.lit(as_utc(run_ts)).alias("loadts"),
    )
    return _item_steps(items, dates)


def _item_steps(items: DataFrame, dates: list[date]) -> list[Step]:
    curated_df = build_curated_items(items).withColumn(
        "transsk", key_within_day("loaddt")
    )
    invalid_df = get_invalid_items(items)
    return [
        Step(
            ONLINE,
            lambda curated: curated.table(ONLINE).replace_dates(curated_df, dates),
        ),
        Step(
            ONLINE_QUARANTINE,
            lambda curated: curated.table(ONLINE_QUARANTINE).replace_dates(
                invalid_df, dates
            ),
        ),
    ]


def sale_steps(
    sales: DataFrame, run_ts: datetime, legacy_layout: bool = False
) -> list[Step]:
    """Return the steps that append typed sales to the clustered table and quarantine those with an invalid date.

    ``legacy_layout`` supports a table that has always been loaded by column position, with the converted columns
    first. In such a table, the values of ``category`` and ``product`` are swapped.
    """
    sales_with_audit = sales.select(*sale_rules.FEED_COLUMNS).withColumns(
        audit_columns(run_ts)
    )
    curated_df = sale_rules.build_curated_sales(sales_with_audit)
    if legacy_layout:
        curated_df = sale_rules.to_legacy_column_order(curated_df)
    invalid_df = sales_with_audit.filter(sale_rules.has_invalid_date())
    return [
        _append_step(SALES, curated_df, by_name=not legacy_layout),
        _append_step(SALES_QUARANTINE, invalid_df),
    ]


def event_steps(events: DataFrame, run_ts: datetime, scratch: ScratchDir) -> list[Step]:
    """Return the steps that append app events to year tables, up to the run's year, and the rest to ``UNROUTED``.

    The events are scanned once regardless of the number of years: the first step to run stages them in ``scratch``,
    partitioned by target table, and each step appends from its own partition.
    """
    run_date = load_date(run_ts)
    audit_cols = audit_columns(run_ts)
    get_staged_events = run_once(
        lambda: scratch.stage_by(with_route(events, run_date), "route")
    )

    def build_step(
        target: TableSpec, select_events: Callable[[DataFrame], DataFrame]
    ) -> Step:
        def write(curated: Namespace) -> None:
            curated.table(target).append(
                select_events(get_staged_events()).withColumns(audit_cols)
            )

        return Step(target, write, appends=True)

    year_steps = [
        build_step(year_table(year), partial(get_events_for_year, year=year))
        for year in get_table_years(run_date)
    ]
    return [*year_steps, build_step(UNROUTED, get_unrouted_events)]


def _append_step(target: TableSpec, df: DataFrame, by_name: bool = True) -> Step:
    return Step(
        target, lambda curated: curated.table(target).append(df, by_name), appends=True
    )


def curate(
    curated: Namespace,
    read_raw: RawTableReader,
    run_ts: datetime,
    run_id: str | None = None,
    stop_before: str | None = None,
    strict: bool = False,
) -> datetime:
    """Curate the four raw tables provided by ``read_raw`` and return the run timestamp written to the rows.

    Reusing a ``run_id`` resumes that run from the run log, with the timestamp of its first attempt.
    Completed steps are skipped. A potentially partial append is rolled back by timestamp before it is
    retried, so every run needs a unique timestamp. ``stop_before`` names a table; the run then skips
    that table's step and all later ones. A ``strict`` run writes nothing if any value is invalid.
    """
    if strict:
        _require_valid(read_raw)
    run_log = RunLog(curated, f"curation-{run_id or uuid.uuid4().hex}")
    previous_timestamps = run_log.subjects("started")
    run_ts = (
        datetime.fromisoformat(min(previous_timestamps))
        if previous_timestamps
        else as_utc(run_ts)
    )
    run_log.record("started", [run_ts.isoformat()])

    def run_step(step: Step) -> None:
        if step.appends and previous_timestamps:
            curated.table(step.target).undo_append(is_loaded_at(run_ts))
        step.write(curated)
        run_log.record("finished", [step.target.name])
        logger.info("Stored %s", step.target.name)

    with ScratchDir(curated.spark) as scratch:
        steps = [
            *consumer_steps(read_raw(feeds.CONSUMERS), run_ts),
            *order_steps(read_raw(feeds.ORDERS), run_ts),
            *sale_steps(read_raw(feeds.SALES), run_ts),
            *event_steps(read_raw(feeds.EVENTS), run_ts, scratch),
        ]
        if stop_before:
            steps = steps[: [step.target.name for step in steps].index(stop_before)]
        finished = run_log.subjects("finished")
        run_concurrently(
            curated.spark,
            *(
                partial(run_step, step)
                for step in steps
                if step.target.name not in finished
            ),
        )
    return run_ts


def land_and_curate(
    warehouse: Warehouse,
    locations: Mapping[Feed, Paths],
    run_ts: datetime,
    strict: bool = False,
) -> None:
    """Land all feeds, then curate the raw tables."""
    land_feeds(warehouse.raw, locations, run_ts, strict)
    curate(warehouse.curated, warehouse.raw_rows, run_ts, strict=strict)


def read_year_tables(
    curated: Namespace, suffix_filter: Callable[[str], bool] = str.isdigit
) -> DataFrame:
    """Union the year tables, adding ``table_suffix``, ``table_year`` and the ``lon`` and ``lat`` coordinates."""
    events = curated.wildcard_scan(YEAR_TABLES.name, suffix_filter)
    return events.selectExpr(
        "*", "geo_coordinate.*", "try_cast(table_suffix AS int) AS table_year"
    )


def report_unrouted(curated: Namespace, run_ts: datetime) -> dict[str, int]:
    """Log and return the number of unrouted events per reason for the run at ``run_ts``."""
    counts = dict(
        curated.table(UNROUTED)
        .read()
        .filter(is_loaded_at(run_ts))
        .groupBy("reason")
        .count()
        .collect()
    )
    logger.info(
        "App events kept in %s instead of a year table: %s",
        UNROUTED.name,
        counts or "none",
    )
    return counts


def control_totals(
    curated: Namespace,
    run_ts: datetime,
    get_aggregates: Callable[[TableSpec], list[Column]],
) -> DataFrame:
    """Read each curated table from storage and return its ``table_name``, ``row_count`` and the given aggregates."""
    row_count = F.count("*").alias("row_count")
    return union_all(
        curated.table(spec)
        .read()
        .select(F.lit(spec.name).alias("table_name"), row_count, *get_aggregates(spec))
        for spec in curated_tables(run_ts)
    )


def _require_valid(read_raw: RawTableReader) -> None:
    invalid_dfs = {
        "sales with an invalid date": read_raw(feeds.SALES).filter(
            sale_rules.has_invalid_date()
        ),
        "products with an invalid id": get_invalid_items(
            explode_order_items(read_raw(feeds.ORDERS))
        ),
        "app events with an invalid time or position": read_raw(feeds.EVENTS).filter(
            is_rejected()
        ),
    }
    if violations := [
        description for description, df in invalid_dfs.items() if not df.isEmpty()
    ]:
        raise InvalidInputError(f"The raw tables hold {' and '.join(violations)}.")
