"""Data quality reports on landed rows, showing what curation would reject, drop, correct or discard."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.cleansing import events as event_rules
from tillhouse.cleansing import sales as sale_rules
from tillhouse.cleansing.orders import is_invalid_id
from tillhouse.functions.numbers import finite_sum
from tillhouse.functions.text import is_blank
from tillhouse.operators.joins import lookup
from tillhouse.operators.reshape import union_all, with_column_once
from tillhouse.scratch import stage
from tillhouse.session import create_local_df


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column of flat tables: row, null, distinct, top-value and blank counts, and maximum length.

    Each table is scanned once to count rows by column and value. All metrics are derived from those counts.
    """
    spark = next(iter(tables.values())).sparkSession
    column_metadata, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        stack_args = []
        for name, type_name in df.dtypes:
            stack_args.append(_typed_value_sql(len(column_metadata), name, type_name))
            column_metadata.append(
                (len(column_metadata), table_name, name, type_name == "string")
            )
        unpivoted_dfs.append(
            df.selectExpr(
                f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_id, whole, real, text)"
            )
        )
    has_value = F.expr("whole IS NOT NULL OR real IS NOT NULL OR text IS NOT NULL")
    count = F.col("count")
    metrics = (
        union_all(unpivoted_dfs)
        .groupBy("column_id", "whole", "real", "text")
        .count()
        .groupBy("column_id")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(~has_value, count)).alias("null_count"),
            F.count_if(has_value).alias("distinct_count"),
            F.max(F.when(has_value, count)).alias("top_count"),
            F.sum(F.when(is_blank("text"), count)).alias("blank_count"),
            F.max(F.length("text")).alias("max_length"),
        )
    )
    columns = create_local_df(
        spark,
        column_metadata,
        "column_id int, table_name string, column_name string, is_text boolean",
    )
    return columns.join(metrics, "column_id", "left").select(
        "table_name",
        "column_name",
        *(
            F.zeroifnull(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count", "top_count")
        ),
        F.when(F.col("is_text"), F.zeroifnull("blank_count")).alias("blank_count"),
        "max_length",
    )


def _typed_value_sql(column_id: int, name: str, type_name: str) -> str:
    """Build a column's ``stack`` arguments, with one field per type to avoid casting numbers and dates to strings."""
    bigint_sql = {"bigint": f"`{name}`", "date": f"unix_date(`{name}`)"}.get(
        type_name, "NULL"
    )
    double_sql = f"`{name}`" if type_name == "double" else "NULL"
    string_sql = f"`{name}`" if bigint_sql == double_sql else "NULL"
    return (
        f"{column_id}, bigint({bigint_sql}), double({double_sql}), string({string_sql})"
    )


def count_rule_violations(
    sales: DataFrame, orders: DataFrame, events: DataFrame, today: date
) -> DataFrame:
    """Count the rows ``checked`` and the ``violations`` for each rule and arrival date."""
    sale_checks = {
        "pos_date": sale_rules.has_invalid_date(),
        "pos_key": F.isnull("txnno") | F.isnull("custno"),
    }
    order_checks = {
        "online_empty": F.zeroifnull(F.array_size("productids")) == 0,
        "online_productid": F.exists("productids", is_invalid_id),
    }
    event_checks = {
        "mobile_hour": event_rules.has_invalid_hour(),
        "mobile_coordinates": event_rules.has_invalid_coordinates(),
        "mobile_future": F.col("dt") > today,
    }
    order_product_ids = orders.select(
        "arrived", F.col("products.productid").alias("productids")
    )
    feed_checks = [
        (sales, sale_checks),
        (order_product_ids, order_checks),
        (events, event_checks),
    ]
    return union_all(_count_violations(df, rules) for df, rules in feed_checks)


def _count_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    violations = [
        F.count_if(is_violation).alias(name) for name, is_violation in rules.items()
    ]
    counts = df.groupBy("arrived").agg(F.count("*").alias("checked"), *violations)
    per_rule = counts.unpivot(
        ["arrived", "checked"], list(rules), "rule_name", "violations"
    )
    return per_rule.select("rule_name", "arrived", "checked", "violations")


def find_orphan_keys(
    sales: DataFrame, orders: DataFrame, consumers: DataFrame
) -> DataFrame:
    """Return customer keys found in sales or orders but not in the master, with counts and first and last arrival."""
    references = sales.select("custno", "arrived", F.lit(True).alias("at_till")).union(
        orders.select("customerid", "arrived", F.lit(False))
    )
    referenced_keys = (
        references.filter("custno IS NOT NULL")
        .groupBy("custno")
        .agg(
            F.count_if("at_till").alias("pos_rows"),
            F.count_if(~F.col("at_till")).alias("online_orders"),
            F.min("arrived").alias("first_arrived"),
            F.max("arrived").alias("last_arrived"),
        )
    )
    return referenced_keys.join(
        consumers.select("custno").distinct(), "custno", "left_anti"
    )


def audit_routing(events: DataFrame, today: date) -> DataFrame:
    """Summarize app events by year-routing outcome and source year."""
    outcome = event_rules.routing_outcome(today).alias("outcome")
    return events.groupBy(outcome, F.year("dt").alias("source_year")).agg(
        F.count("*").alias("row_count"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )


def reconcile_loads(sales: DataFrame) -> DataFrame:
    """Total rows, amounts and late rows by arrival date and outcome: new, resent, corrected, rejected or no key.

    Only transactions that appear in multiple deliveries need a field comparison. All other rows are
    pre-aggregated before the shuffle on row content.
    """
    arrival_ranges = sales.groupBy("txnno").agg(
        F.min("arrived").alias("first_arrived"), F.max("arrived").alias("last_arrived")
    )
    redelivered = stage(
        arrival_ranges.filter("first_arrived < last_arrived").drop("last_arrived")
    )
    dated_sales = with_column_once(
        lookup(sales, redelivered, ["txnno"]), "day", sale_rules.sale_date()
    )
    initial_outcome = (
        F.when(F.isnotnull("txndt") & F.isnull("day"), "rejected")
        .when(F.isnull("txnno"), "no_key")
        .when(F.coalesce("first_arrived", "arrived") == F.col("arrived"), "new")
    )
    content = F.when(F.isnotnull("first_arrived"), F.struct(*sale_rules.FEED_COLUMNS))
    groups = dated_sales.groupBy(
        "arrived", initial_outcome.alias("settled"), content.alias("content")
    ).agg(
        F.count("*").alias("row_count"),
        finite_sum("amt").alias("amount"),
        F.count_if(F.datediff("arrived", "day") > sale_rules.LATE_AFTER_DAYS).alias(
            "late_rows"
        ),
    )
    seen_before = F.min("arrived").over(Window.partitionBy("content")) < F.col(
        "arrived"
    )
    outcome = F.coalesce(
        "settled", F.when(seen_before, "resent").otherwise("corrected")
    )
    totals = [F.sum(name).alias(name) for name in ("row_count", "amount", "late_rows")]
    return (
        groups.withColumn("outcome", outcome).groupBy("arrived", "outcome").agg(*totals)
    )


def summarize_duplicates(consumers: DataFrame) -> DataFrame:
    """For each duplicated customer, count distinct master rows and report whether the highest age identifies just one."""
    variants = consumers.groupBy(*consumers.columns).count()
    per_age = variants.groupBy("custno", "age").agg(
        F.sum("count").alias("rows"), F.count("*").alias("variants")
    )
    customers = per_age.groupBy("custno").agg(
        F.sum("rows").alias("row_count"),
        F.sum("variants").alias("distinct_rows"),
        F.max("age").alias("top_age"),
        F.coalesce(F.max_by("variants", "age"), F.sum("variants")).alias("candidates"),
    )
    kind = (
        F.when(F.col("distinct_rows") == 1, "copies")
        .when(F.col("candidates") > 1, "ambiguous")
        .otherwise("decided")
    )
    return customers.filter("row_count > 1").withColumn("kind", kind)
