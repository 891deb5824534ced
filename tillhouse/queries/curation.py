"""Curation of the landed tables: full and per-feed runs, including reruns and restarts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.cleansing.orders import FURNITURE, explode_order_items, with_stable_keys
from tillhouse.functions.numbers import exact_sum
from tillhouse.functions.text import extract_digits
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.reshape import distinct_dates, require_unique, union_all
from tillhouse.plans import curation
from tillhouse.plans.curation import run_steps
from tillhouse.queries.common import CLOCK, split_by_arrival, sandbox
from tillhouse.scratch import stage
from tillhouse.sources.dataset import Dataset
from tillhouse.tables.table import TableSpec


def curate_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate all four feeds, and return each curated table's row count, sum of IDs and load timestamp."""
    data, curated = sandbox(spark, data_dir)
    curation.curate(curated, data.landed, CLOCK)
    id_cols = {
        curation.CONSUMERS: "custno",
        curation.ONLINE: "productidint",
        curation.ONLINE_FURNITURE: "productidint",
    }

    def build_measures(table: TableSpec) -> list[Column]:
        common_load_ts = F.when(F.min("loadts") == F.max("loadts"), F.max("loadts"))
        return [
            exact_sum(F.col(id_cols.get(table, "txnno"))).alias("id_sum"),
            common_load_ts.alias("loadts"),
        ]

    return curation.control_totals(curated, CLOCK, build_measures)


def curation_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run between two year tables, restart it on each of the next two days, and count rows per table and month."""
    data, curated = sandbox(spark, data_dir)
    curation.curate(
        curated,
        data.landed,
        CLOCK,
        "nightly",
        stop_before=curation.year_table(2022).name,
    )
    for days_later in (1, 2):
        curation.curate(
            curated, data.landed, CLOCK + timedelta(days=days_later), "nightly"
        )

    def read_row_months(table: TableSpec) -> DataFrame:
        df = curated.table(table).read()
        date_col = next(
            (name for name in ("txndt", "dt") if name in df.columns),
            F.lit(None).cast("date"),
        )
        return df.select(
            F.lit(table.name).alias("table_name"),
            F.trunc(date_col, "month").alias("month_start"),
        )

    row_months = union_all(map(read_row_months, curation.curated_tables(CLOCK)))
    return row_months.groupBy("table_name", "month_start").agg(
        F.count("*").alias("row_count")
    )


def curate_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated customers, deduplicated by highest age, with full name and year of birth."""
    data, curated = sandbox(spark, data_dir)
    run_steps(curated, curation.consumer_steps(data.consumers, CLOCK))
    return curated.table(curation.CONSUMERS).read()


def curate_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily online load twice and return the curated table: one row per order item, with a surrogate key."""
    data, curated = sandbox(spark, data_dir)
    steps = curation.order_steps(data.orders, CLOCK, furniture=False)
    for _ in range(2):
        run_steps(curated, steps)
    return curated.table(curation.ONLINE).read()


def refresh_furniture_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run yesterday's and today's loads and return the furniture table, flagging rows also in the parent table."""
    data, curated = sandbox(spark, data_dir)
    past_orders, _ = split_by_arrival(data.orders)
    run_steps(curated, curation.order_steps(past_orders, CLOCK - timedelta(days=1)))
    run_steps(curated, curation.order_steps(data.orders, CLOCK))
    furniture = curated.table(curation.ONLINE_FURNITURE).read()
    parent_df = (
        curated.table(curation.ONLINE)
        .read()
        .filter(F.col("productcategory") == FURNITURE)
    )
    joined_df = null_safe_join(
        furniture,
        parent_df.withColumn("in_parent", F.lit(True)),
        furniture.columns,
        "left",
    )
    return joined_df.fillna(False, ["in_parent"]).drop("loadts")


def online_backfill_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill online orders, rerun the last arrival date with its orders and the first with none, and return totals."""
    data, curated = sandbox(spark, data_dir)
    dates = distinct_dates(data.orders, "arrived")
    run_steps(curated, curation.backfill_steps(data.orders, dates, CLOCK))
    if dates:
        run_steps(curated, curation.backfill_steps(data.orders, dates[-1:], CLOCK))
        run_steps(
            curated,
            curation.backfill_steps(data.orders.filter(F.lit(False)), dates[:1], CLOCK),
        )
    return (
        curated.table(curation.ONLINE)
        .read()
        .groupBy("loaddt", "productcategory")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.col("transsk").cast("bigint")).alias("key_count"),
            exact_sum(F.col("productprice")).alias("price_sum"),
        )
    )


def online_stable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign content-based keys to online items, check uniqueness, and compare with rekeying the last batch alone."""
    orders = Dataset(spark, data_dir).orders
    items = explode_order_items(orders, "arrived")
    keyed_items = stage(with_stable_keys(items))
    require_unique(keyed_items, "transsk")

    is_last_batch = F.col("arrived").isin(distinct_dates(orders, "arrived")[-1:])
    rekeyed_items = with_stable_keys(items.filter(is_last_batch)).withColumnRenamed(
        "transsk", "second_key"
    )
    join_keys = [*items.columns, "occurrence"]
    comparison_df = null_safe_join(
        keyed_items.filter(is_last_batch), rekeyed_items, join_keys, "left"
    )
    comparison_df = comparison_df.withColumn(
        "same_on_rerun", F.equal_null("transsk", "second_key")
    )
    result_df = union_all([comparison_df, keyed_items.filter(~is_last_batch)])
    return result_df.select(
        *join_keys,
        extract_digits("productid").alias("productidint"),
        "transsk",
        "same_on_rerun",
    )


def curate_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partitioned, clustered table of curated sales, with parsed dates and a default for null products."""
    data, curated = sandbox(spark, data_dir)
    run_steps(curated, curation.sale_steps(data.sales, CLOCK))
    return curated.table(curation.SALES).read()


def pos_append_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated sales in the legacy layout, where inserting by position swaps category and product."""
    data, curated = sandbox(spark, data_dir)
    run_steps(curated, curation.sale_steps(data.sales, CLOCK, legacy_layout=True))
    return curated.table(curation.SALES).read()
