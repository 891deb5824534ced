"""Sales tables that deduplicate redelivered rows and apply corrections as upserts."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleansing.sales import (
    build_curated_sales,
    filter_valid_date_sales,
    has_invalid_date,
)
from tillhouse.functions.dates import partition_month
from tillhouse.functions.numbers import exact_sum, is_finite
from tillhouse.operators.ranking import dedup_top_row
from tillhouse.scratch import ScratchDir
from tillhouse.session import run_concurrently
from tillhouse.tables.merge import merge_rows
from tillhouse.tables.namespace import Namespace
from tillhouse.tables.runlog import RunLog
from tillhouse.tables.table import Table, TableSpec

CORRECTED_SALES = TableSpec(
    "sales_corrected",
    "txnno bigint, txndt date, custno bigint, amount double, "
    "category string, product string, city string, state string, spendby string, arrived date",
    ("arrived",),
    comment="The latest version of each transaction",
)
UNUSABLE_SALES = TableSpec(
    "sales_unusable",
    partition_by=("arrived", "delivery"),
    comment="Sales without a number or a usable date",
)
COUNTED_SALES = TableSpec(
    "sales_counted",
    "txnno bigint, txndt date, amt double, arrived date, sale_month date",
    ("sale_month",),
    comment="The version of each transaction that the daily totals count",
)
DAILY_TOTALS = TableSpec(
    "sales_daily_totals", "txndt date, txn_count bigint, amount double"
)


def merge_corrections(curated: Namespace, deliveries: DataFrame) -> None:
    """Upsert sales deliveries by ``txnno`` and quarantine their invalid rows. This operation is idempotent.

    A day may have several deliveries. The quarantine partitions each by a hash of its invalid rows, so
    reprocessing a delivery overwrites only its own rows.
    """
    tiebreakers = ("txndt", "custno", "category", "product", "city", "state", "spendby")
    order = [
        F.desc("arrived"),
        F.desc_nulls_last("amount"),
        *map(F.asc_nulls_last, tiebreakers),
    ]
    valid_df = build_curated_sales(deliveries.filter("txnno IS NOT NULL"))
    invalid_df = deliveries.filter(F.isnull("txnno") | has_invalid_date())
    deduplicate = partial(dedup_top_row, keys=["txnno"], order=order)
    run_concurrently(
        curated.spark,
        lambda: merge_rows(
            curated.table(CORRECTED_SALES), valid_df, ["txnno"], deduplicate
        ),
        lambda: _quarantine(curated.table(UNUSABLE_SALES), invalid_df),
    )


def update_daily_totals(curated: Namespace, deliveries: DataFrame) -> None:
    """Update the totals per sale date from deliveries, recomputing only the affected months.

    Those months are marked stale in the run log before any write and cleared at the end, so if a run
    fails partway, the next successful run recomputes them.
    """
    counted_table = curated.table(COUNTED_SALES)
    totals_table = curated.table(DAILY_TOTALS).ensure()
    run_log = RunLog(curated, DAILY_TOTALS.name)
    month = partition_month("txndt")
    valid_df = filter_valid_date_sales(
        deliveries.filter(F.isnotnull("txnno") & is_finite("amt"))
    )
    updates_df = valid_df.select(
        "txnno", "txndt", "amt", "arrived", month.alias("sale_month")
    )
    deduplicate = partial(
        dedup_top_row,
        keys=["txnno"],
        order=[F.desc("arrived"), F.desc("amt"), F.desc("txndt")],
    )
    merge_rows(
        counted_table,
        updates_df,
        ["txnno"],
        deduplicate,
        before_write=partial(run_log.record, "stale"),
    )

    if stale_months := sorted(map(date.fromisoformat, run_log.subjects("stale"))):
        sales_by_date = counted_table.read(stale_months).groupBy("txndt")
        recomputed_df = sales_by_date.agg(
            F.count("*").alias("txn_count"), F.sum("amt").alias("amount")
        )
        totals_table.reload(
            totals_table.read()
            .filter(~month.isin(stale_months))
            .unionByName(recomputed_df)
        )
        run_log.forget("stale", stale_months)


def _quarantine(table: Table, invalid_df: DataFrame) -> None:
    with ScratchDir(table.spark) as scratch:
        staged_df = scratch.stage(invalid_df)
        digest = F.md5(exact_sum(F.xxhash64(F.to_json(F.struct("*")))).cast("string"))
        daily_digests = F.broadcast(
            staged_df.groupBy("arrived").agg(digest.alias("delivery"))
        )
        table.replace_dates(table.gathered(staged_df.join(daily_digests, "arrived")))
