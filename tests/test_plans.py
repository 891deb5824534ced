"""Check that physical plans use the optimizations needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from tillhouse.cleansing.customers import deduplicate_master
from tillhouse.operators.joins import lookup
from tillhouse.queries import (
    customers,
    maintenance,
    mobile,
    products,
    quality,
    sales,
    transforms,
)
from tillhouse.sources.dataset import Dataset

REPORTS = [
    customers.customer_change_feed,
    customers.customer_channel_summary,
    customers.customer_master_compare,
    customers.customer_similar_names,
    mobile.mobile_map_grid,
    products.online_top_products,
    quality.consumer_duplicate_report,
    quality.pos_load_reconciliation,
    quality.raw_column_profile,
    sales.pos_audit_sample,
    sales.pos_customer_as_of,
    sales.pos_sales_rollup,
    sales.pos_transaction_locations,
]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize("query", REPORTS)
def test_plan_has_no_python_udf_cross_join_single_partition_or_forced_broadcast(
    spark, mixed_dir, configure, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.findall(
        "Python|Cartesian|NestedLoop|SinglePartition|Broadcast",
        get_physical_plan(query(spark, mixed_dir)),
    )


def test_deduplication_applies_partial_window_group_limit_before_shuffle(
    spark, mixed_dir
):
    plan = get_physical_plan(deduplicate_master(Dataset(spark, mixed_dir).consumers))
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_year_filter_is_pushed_down_to_scan(spark, mixed_dir):
    plan = get_physical_plan(transforms.filter_year(spark, mixed_dir))
    assert (
        "GreaterThanOrEqual(dt,2022-01-01), LessThanOrEqual(dt,2022-12-31)" in plan
        and "Exchange" not in plan
    )


def test_unused_nested_fields_are_pruned(spark, mixed_dir):
    assert "array<struct<productprice:bigint>>" in get_physical_plan(
        customers.customer_channel_summary(spark, mixed_dir)
    )
    assert "array<struct<productid:string>>" in get_physical_plan(
        quality.raw_rule_violations(spark, mixed_dir)
    )


def test_customer_lookup_key_filter_is_pushed_down_to_scan(spark, mixed_dir):
    assert (
        get_physical_plan(maintenance.pos_customer_lookup(spark, mixed_dir)).count(
            "EqualTo(custno,"
        )
        == 2
    )


def test_aqe_splits_skewed_partitions_missed_by_salting(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    fact_df = spark.range(100_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "id"
    )
    joined_df = lookup(
        fact_df,
        spark.range(100).groupBy(F.col("id").alias("key")).count(),
        ["key"],
        hot=[],
    )
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in get_physical_plan(joined_df)
