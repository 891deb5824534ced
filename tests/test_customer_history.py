"""Tests for SCD Type 2 customer history: incremental updates match a full rebuild and shuffle only affected rows."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.measure import measure_shuffle_bytes
from tillhouse.cleansing.customers import ATTRIBUTE_COLUMNS, deduplicate_daily_extracts
from tillhouse.plans import customer_history
from tillhouse.plans.customer_history import (
    EXTRACT_SCHEMA,
    DAILY,
    VERSIONS,
    update_versions,
    build_versions,
)
from tillhouse.scratch import stage
from tillhouse.session import create_local_df
from tillhouse.tables.namespace import Namespace


def day(offset):
    return date(2023, 1, 1) + timedelta(days=offset)


def extracts(spark, *rows):
    """Build an extract DataFrame from (customer number, first name, age, business day, arrival day) tuples."""
    records = [
        (custno, first_name, "B", age, None, day(arrival_day), day(business_day))
        for custno, first_name, age, business_day, arrival_day in rows
    ]
    return create_local_df(spark, records, EXTRACT_SCHEMA)


def generate_full_extracts(spark, start_day, end_day, customers=3_000):
    """Generate one synthetic row per customer per day. Each customer's age changes every third day."""
    df = spark.range(start_day * customers, end_day * customers, numPartitions=2)
    df = df.selectExpr(f"id % {customers} AS custno", f"int(id div {customers}) AS day")
    string_exprs = [
        f"md5(concat('{name}', custno)) AS {name}"
        for name in ("firstname", "lastname", "profession")
    ]
    date_exprs = [
        f"date_add(DATE '{day(0)}', day) AS {name}" for name in ("arrived", "datadt")
    ]
    return stage(
        df.selectExpr("custno", *string_exprs, "day div 3 AS age", *date_exprs)
    )


def history(namespace):
    return (
        namespace.table(VERSIONS)
        .read()
        .select("custno", "version_no", *ATTRIBUTE_COLUMNS, "valid_from", "valid_to")
    )


def test_late_duplicate_null_and_empty_updates_match_full_rebuild(spark, namespace):
    initial = [
        (1, "A", age, business_day, business_day)
        for business_day, age in [(1, 30), (2, 31), (4, 31), (6, 31)]
    ]
    initial += [
        (2, None, None, 1, 1),
        (2, None, 40, 5, 5),
        (3, "C", 1, 1, 1),
        (3, "C", 2, 4, 4),
        (None, "X", 1, 1, 1),
    ]
    late = [
        (1, "A", 99, 3, 9),
        (1, "A", 99, 3, 9),
        (4, "", None, 4, 9),
        (None, "X", 1, 3, 9),
    ]
    corrected = [(2, None, None, 5, 9), (1, "older", 0, 6, 0)]
    for batch in (initial, late, [], [(None, "X", 1, 0, 9)], corrected):
        update_versions(namespace, extracts(spark, *batch))
    expected = [
        (1, 1, "A,B", 30, "na", day(1), day(2)),
        (1, 2, "A,B", 31, "na", day(2), day(3)),
        (1, 3, "A,B", 99, "na", day(3), day(4)),
        (1, 4, "A,B", 31, "na", day(4), None),
        (2, 1, None, None, "na", day(1), None),
        (3, 1, "C,B", 1, "na", day(1), day(4)),
        (3, 2, "C,B", 2, "na", day(4), None),
        (4, 1, ",B", None, "na", day(4), None),
    ]
    assert_same_rows(history(namespace), expected)
    assert_same_rows(
        build_versions(
            deduplicate_daily_extracts(extracts(spark, *initial, *late, *corrected))
        ).drop("is_current"),
        expected,
    )
    assert namespace.table(VERSIONS).dates() == [day(offset) for offset in (1, 2, 3, 4)]


def test_update_supports_minimum_date(spark, namespace):
    update_versions(namespace, extracts(spark, (1, "A", 30, 1, 1)))
    update_versions(
        namespace, extracts(spark, (1, "A", 0, (date.min - day(0)).days, 2))
    )
    assert_same_rows(
        history(namespace).select("age", "valid_from"), [(0, date.min), (30, day(1))]
    )


def test_next_update_recovers_daily_rows_from_interrupted_update(
    spark, namespace, monkeypatch
):
    def crash(*_):
        raise InterruptedError

    update_versions(namespace, extracts(spark, (1, "A", 30, 1, 1)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(customer_history, "curated_extract", crash)
        update_versions(namespace, extracts(spark, (1, "A", 31, 2, 2)))
    update_versions(namespace, extracts(spark, (1, "A", 31, 3, 3)))
    assert_same_rows(
        history(namespace).select("age", "valid_from"), [(30, day(1)), (31, day(2))]
    )


def test_daily_update_shuffle_does_not_grow_with_history(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def measure_update_cost(history_days):
        namespace = Namespace.sandbox(spark)
        latest_df = generate_full_extracts(spark, history_days, history_days + 1)
        update_versions(namespace, generate_full_extracts(spark, 0, history_days))
        return measure_shuffle_bytes(
            spark, lambda: update_versions(namespace, latest_df)
        )

    assert 0 < measure_update_cost(30) < 1.1 * measure_update_cost(3)


def test_hot_customer_key_is_reduced_before_shuffle(spark):
    uniform_df = generate_full_extracts(spark, 0, 3)
    hot_key_df = generate_full_extracts(spark, 0, 3, customers=20_000).withColumn(
        "custno", F.lit(-1).cast("bigint")
    )
    skewed_df = stage(uniform_df.union(hot_key_df))
    uniform_namespace = Namespace.sandbox(spark)
    skewed_namespace = Namespace.sandbox(spark)
    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: update_versions(uniform_namespace, uniform_df)
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: update_versions(skewed_namespace, skewed_df)
        )
        < 1.5 * baseline_bytes
    )
    assert_same_rows(
        skewed_namespace.table(DAILY).read().select(*skewed_df.columns),
        collect_rows(deduplicate_daily_extracts(skewed_df)),
    )
