"""Daily customer load: write dated extracts to a snapshot history and merge them into a current table."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleansing.customers import (
    curated_extract,
    get_latest_arrival_dates,
    filter_by_arrival_date,
)
from tillhouse.functions.dates import parse_file_business_date
from tillhouse.operators.reshape import distinct_dates, partition_counts, union_all
from tillhouse.operators.upsert import (
    ambiguous_rows,
    apply_upsert,
    plan_upsert,
    upserted_keys,
)
from tillhouse.plans.landing import log_validation_results
from tillhouse.scratch import ScratchDir
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import DAILY_CUSTOMERS
from tillhouse.sources.files import FileValidationResult, Paths, read_files
from tillhouse.sources.layout import ACCEPTED
from tillhouse.tables.namespace import Namespace, Warehouse
from tillhouse.tables.runlog import RunLog
from tillhouse.tables.table import TableSpec

SCHEMA = "custno bigint, name string, age bigint, profession string, datadt date"
BY_BUSINESS_DATE = ("datadt",)
RUN_ID = "daily-customers"

HISTORY = TableSpec("cust_part_curated", SCHEMA, BY_BUSINESS_DATE)
CURRENT = TableSpec("cust_part_curated_merge", SCHEMA, BY_BUSINESS_DATE)
MERGE_QUARANTINE = TableSpec("cust_merge_quarantine", SCHEMA, BY_BUSINESS_DATE)
MERGE_PLAN = TableSpec(
    "cust_merge_plan",
    comment="A merge that has been worked out but not yet fully applied",
)


@dataclass(frozen=True)
class Extracts:
    """Curated customer rows and the business dates they cover, in ascending order. A date may have no rows."""

    rows: DataFrame
    dates: list[date]

    def only(self, dates: list[date]) -> Extracts:
        """Return the extracts filtered to ``dates``."""
        return (
            self
            if dates == self.dates
            else Extracts(self.rows.filter(F.col("datadt").isin(dates)), dates)
        )

    def without(self, dates: Collection[date]) -> Extracts:
        """Return the extracts excluding ``dates``."""
        return self.only([day for day in self.dates if day not in dates])


def curate_customer_rows(
    validation_result: FileValidationResult, *extra_cols: str
) -> DataFrame:
    """Return curated rows from accepted customer files, with the business date parsed from each file name."""
    df = validation_result.records(datadt=parse_file_business_date("uri")).select(
        "uri", "record.*", "datadt"
    )
    return curated_extract(df, *extra_cols)


@contextmanager
def extracts_from_files(
    raw: Namespace, paths: Paths, clock: datetime, strict: bool = False
) -> Iterator[Extracts]:
    """Validate the customer files at ``paths``, log rejected files and skipped lines, and yield the valid extracts.

    With ``strict``, raise an error if any file is rejected.
    """
    with ScratchDir(raw.spark) as scratch:
        validation_result = read_files(raw.spark, paths, DAILY_CUSTOMERS, scratch)
        if strict:
            validation_result.require_accepted()
        accepted_files = validation_result.files().filter(F.col("status") == ACCEPTED)
        dates, _ = run_concurrently(
            raw.spark,
            lambda: distinct_dates(accepted_files, parse_file_business_date("uri")),
            lambda: log_validation_results(raw, validation_result, clock),
        )
        yield Extracts(curate_customer_rows(validation_result), dates)


def extracts_from_archive(extracts: DataFrame) -> Extracts:
    """Return the latest delivery for each business date in the landed extracts."""
    arrivals = get_latest_arrival_dates(extracts)
    return Extracts(
        curated_extract(filter_by_arrival_date(extracts, arrivals)), sorted(arrivals)
    )


def store_snapshots(curated: Namespace, extracts: Extracts) -> None:
    """Overwrite the history partitions for the extract dates, leaving other partitions unchanged."""
    curated.table(HISTORY).replace_dates(extracts.rows, extracts.dates)


def merge_current(curated: Namespace, extracts: Extracts) -> None:
    """Merge pending dates into the current table in ascending order, and quarantine ambiguous updates.

    The merge plan is persisted first, and applying it is idempotent. If a run fails at any point, the next
    run completes it without inserting any row twice.
    """
    run_log = RunLog(curated, RUN_ID)
    current_table = curated.table(CURRENT).ensure()
    _apply_planned_merge(curated, run_log)
    pending = extracts.without(_logged_dates(run_log, "merged"))
    if pending.dates:
        curated.table(MERGE_PLAN).replace(
            plan_upsert(current_table.read(), pending.rows, "custno", "datadt")
        )
        run_log.record("planned", pending.dates)
        _apply_planned_merge(curated, run_log)


def load_extracts(
    curated: Namespace,
    extracts: Extracts,
    resume: bool = False,
    merge_until: date = date.max,
) -> None:
    """Write each date to the history table, then merge it into the current table.

    Previously loaded dates are reloaded, as their files may have been corrected. With ``resume``, work already
    recorded in the run log is skipped, so each date is applied exactly once across restarts. Dates after
    ``merge_until`` stay in the history until a later run merges them.
    """
    run_log = RunLog(curated, RUN_ID)
    history_table = curated.table(HISTORY).ensure()
    if not resume:
        _apply_planned_merge(curated, run_log)
        for event in ("stored", "merged"):
            run_log.forget(event, extracts.dates)
    pending = extracts.without(_logged_dates(run_log, "stored"))
    if pending.dates:
        store_snapshots(curated, pending)
        run_log.record("stored", pending.dates)
    merge_dates = [
        day for day in _logged_dates(run_log, "stored") if day <= merge_until
    ]
    merge_current(curated, Extracts(history_table.read(merge_dates), merge_dates))


def load_customer_files(
    warehouse: Warehouse,
    paths: Paths,
    clock: datetime,
    resume: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Run the daily load on the files at ``paths`` and return ``rows_per_date``."""
    with extracts_from_files(warehouse.raw, paths, clock, strict) as extracts:
        load_extracts(warehouse.curated, extracts, resume)
    return rows_per_date(warehouse.curated)


def rows_per_date(curated: Namespace) -> DataFrame:
    """Return the ``row_count`` per ``datadt`` for the history and current tables."""
    return union_all(
        partition_counts(curated.table(spec).read(), "datadt").select(
            F.lit(label).alias("table_name"), "*"
        )
        for label, spec in (("history", HISTORY), ("current", CURRENT))
    )


def _logged_dates(run_log: RunLog, event: str) -> list[date]:
    return sorted(map(date.fromisoformat, run_log.subjects(event)))


def _apply_planned_merge(curated: Namespace, run_log: RunLog) -> None:
    dates = _logged_dates(run_log, "planned")
    if not dates:
        return
    current_table = curated.table(CURRENT)
    quarantine_table = curated.table(MERGE_QUARANTINE)
    plan = curated.table(MERGE_PLAN).read()

    def write_current() -> None:
        affected_dates = {
            *dates,
            *current_table.dates_holding(upserted_keys(plan, "custno")),
        }
        from_earlier_attempt = F.isnull("custno") & F.col("datadt").isin(dates)
        merged_df = apply_upsert(
            current_table.read(affected_dates).filter(~from_earlier_attempt),
            plan,
            "custno",
        )
        current_table.replace_dates(current_table.gathered(merged_df), affected_dates)

    def write_quarantine() -> None:
        quarantine_table.replace_dates(
            quarantine_table.gathered(ambiguous_rows(plan)), dates
        )

    run_concurrently(curated.spark, write_current, write_quarantine)
    run_log.record("merged", dates)
    run_log.forget("planned", dates)
    curated.table(MERGE_PLAN).drop()
