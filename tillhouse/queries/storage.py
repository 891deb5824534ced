"""Individual file read and table write operations, each applied to a whole feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import dates
from tillhouse.plans.landing import DECLARED_TABLES
from tillhouse.queries.common import TODAY, inbox, split_by_arrival, sandbox
from tillhouse.scratch import ScratchDir
from tillhouse.sources import feeds
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.files import read_files, register_files
from tillhouse.tables.table import TableSpec

EVENTS_BY_ARRIVAL = TableSpec(feeds.EVENTS.name, partition_by=("arrived",))


def external_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the daily customer files in place through a SQL view."""
    inbox_dir = inbox(
        Dataset(spark, data_dir), feeds.DAILY_CUSTOMERS, ScratchDir(spark)
    )
    register_files(spark, "waiting_customers", inbox_dir, feeds.DAILY_CUSTOMERS)
    return spark.sql("SELECT * FROM waiting_customers")


def csv_bad_record_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each daily customer file, allowing at most two malformed lines per file."""
    with ScratchDir(spark) as scratch:
        inbox_dir = inbox(Dataset(spark, data_dir), feeds.DAILY_CUSTOMERS, scratch)
        return read_files(
            spark, inbox_dir, feeds.DAILY_CUSTOMERS, ScratchDir(spark)
        ).files()


def file_business_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the business date from each pending customer file's name; invalid names yield null."""
    files = (
        Dataset(spark, data_dir).archive(feeds.DAILY_CUSTOMERS).select("uri").distinct()
    )
    return files.withColumn("datadt", dates.parse_file_business_date("uri"))


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the customer table, then ensure it again to show that existing rows are preserved."""
    data, raw = sandbox(spark, data_dir)
    spec = DECLARED_TABLES[feeds.CONSUMERS]
    raw.table(spec).ensure().append(data.consumers)
    return raw.table(spec).ensure().read()


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all customer extracts to a table and read them back by catalog name."""
    data, raw = sandbox(spark, data_dir)
    raw.table(feeds.DAILY_CUSTOMERS.name).append(data.extracts)
    return spark.table(f"{raw.name}.{feeds.DAILY_CUSTOMERS.name}")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a table with customer extracts, then overwrite its schema and data with the customer master."""
    data, raw = sandbox(spark, data_dir)
    table = raw.table("customers")
    for df in (data.extracts, data.consumers):
        table.replace(df)
    return table.read()


def truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty table with the extract schema, load past extracts, then truncate and reload all extracts."""
    data, raw = sandbox(spark, data_dir)
    table = raw.table("extracts").ensure(like=data.extracts)
    for df in (split_by_arrival(data.extracts)[0], data.extracts):
        table.reload(df)
    return table.read()


def reload_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write mobile events partitioned by arrival date, then reload today's partition."""
    data, raw = sandbox(spark, data_dir)
    table = raw.table(EVENTS_BY_ARRIVAL)
    table.append(data.events)
    table.replace_dates(split_by_arrival(data.events)[1], [TODAY])
    return table.read()
