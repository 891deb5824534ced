"""Idempotent repairs of the curated tables, each restartable at any point.

A release moves repairable rows from quarantine to their target tables, stamped with its run timestamp (``clock``).
An interrupted release is completed first, using its original timestamp. Every release needs a unique timestamp.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.cleansing.events import is_routable_after_coordinate_swap
from tillhouse.cleansing.sales import normalize_date_format
from tillhouse.functions.dates import (
    as_utc,
    clamp_future_date,
    is_loaded_at,
    parse_month_day_year,
)
from tillhouse.plans.curation import (
    SALES,
    SALES_QUARANTINE,
    UNROUTED,
    Step,
    event_steps,
    run_steps,
    sale_steps,
)
from tillhouse.scratch import ScratchDir
from tillhouse.tables.namespace import Namespace
from tillhouse.tables.runlog import RunLog
from tillhouse.tables.table import TableSpec

RepairAndLoad = Callable[[DataFrame, datetime, ScratchDir], list[Step]]


def release_quarantined_sales(curated: Namespace, clock: datetime) -> None:
    """Move sales quarantined before ``clock`` to the curated table if their date can be repaired."""

    def build_steps(sales: DataFrame, run_ts: datetime, _: ScratchDir) -> list[Step]:
        return sale_steps(sales.withColumn("txndt", normalize_date_format()), run_ts)

    _release_quarantined(
        curated,
        SALES_QUARANTINE,
        parse_month_day_year(normalize_date_format()).isNotNull(),
        build_steps,
        clock,
    )


def release_swapped_events(curated: Namespace, clock: datetime) -> None:
    """Move mobile events quarantined before ``clock`` solely for swapped coordinates to their year tables.

    Future dates are clamped to the event's original load date, as they would have been with correct coordinates.
    """
    original_load_date = F.col("loaddt")
    repaired_cols = {
        "long": F.col("lat"),
        "lat": F.col("long"),
        "dt": clamp_future_date(F.col("dt"), original_load_date),
    }

    def build_steps(
        events: DataFrame, run_ts: datetime, scratch: ScratchDir
    ) -> list[Step]:
        return event_steps(events.withColumns(repaired_cols), run_ts, scratch)

    _release_quarantined(
        curated,
        UNROUTED,
        is_routable_after_coordinate_swap(original_load_date),
        build_steps,
        clock,
    )


def migrate_legacy_sales(curated: Namespace, dates_per_write: int = 31) -> None:
    """Swap ``category`` and ``product`` in all rows of a sales table that was loaded by column position."""
    swapped_cols = {"category": F.col("product"), "product": F.col("category")}
    curated.table(SALES).migrate(
        "bound_by_name", lambda df: df.withColumns(swapped_cols), dates_per_write
    )


def _release_quarantined(
    curated: Namespace,
    source: TableSpec,
    is_repairable: Column,
    build_steps: RepairAndLoad,
    clock: datetime,
) -> None:
    quarantine = curated.table(source)
    run_log = RunLog(curated, f"release-{source.name}")

    def run_release(run_ts: datetime, resumed: bool) -> None:
        run_id = run_ts.isoformat()
        is_eligible = is_repairable & (F.col("loadts") < run_ts)
        run_log.record("started", [run_id])
        if run_id not in run_log.subjects("appended"):
            with ScratchDir(curated.spark) as scratch:
                steps = [
                    step
                    for step in build_steps(
                        quarantine.read().filter(is_eligible), run_ts, scratch
                    )
                    if step.target != source
                ]
                if resumed:
                    for step in steps:
                        curated.table(step.target).undo_append(is_loaded_at(run_ts))
                run_steps(curated, steps)
            run_log.record("appended", [run_id])
        quarantine.delete_where(is_eligible)
        run_log.forget("started", [run_id])

    for unfinished_run_id in run_log.subjects("started"):
        run_release(datetime.fromisoformat(unfinished_run_id), resumed=True)
    if quarantine.exists():
        run_log.forget("appended", run_log.subjects("appended"))
        run_release(as_utc(clock), resumed=False)
