"""Tests that sketch and sample estimates stay within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.compare import assert_same_rows, collect_rows, run_sql
from tillhouse.queries import sales
from tillhouse.reports.sketches import find_heavy_hitters


@pytest.fixture(params=["mixed", "sf0.1"])
def folder(request, mixed_dir, data_root):
    return mixed_dir if request.param == "mixed" else str(data_root / request.param)


def test_approx_reach_is_within_five_percent(spark, folder):
    sql = """
        SELECT coalesce(channel, 'all'), arrived, count(DISTINCT custno)
        FROM (SELECT 'pos' AS channel, arrived, custno FROM trans_pos
              UNION ALL SELECT 'online', arrived, customerid FROM trans_online)
        WHERE custno IS NOT NULL GROUP BY CUBE (channel, arrived)"""
    exact_counts = {
        (channel, day): count for channel, day, count in run_sql(sql, folder)[1]
    }
    actual = collect_rows(sales.approx_customer_reach(spark, folder))
    assert_same_rows([row[:2] for row in actual], exact_counts)
    assert all(
        abs(count - exact_counts[channel, day])
        <= max(2, 0.05 * exact_counts[channel, day])
        for channel, day, count in actual
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    sql = "SELECT category, list(amt ORDER BY amt) FROM trans_pos WHERE isfinite(amt) GROUP BY category"
    amounts_by_category = dict(run_sql(sql, folder)[1])
    actual = collect_rows(sales.approx_amount_quantiles(spark, folder))
    assert len(actual) == 5 * len(amounts_by_category)
    for category, percentile, count, amount in actual:
        sorted_amounts = amounts_by_category[category]
        assert count == len(sorted_amounts) and amount in sorted_amounts
        assert (
            bisect_left(sorted_amounts, amount)
            <= (percentile / 100 + 0.001) * count + 1
        )
        assert (
            bisect_right(sorted_amounts, amount)
            >= (percentile / 100 - 0.001) * count - 1
        )


def assert_heavy_hitters(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {
        custno for custno, count in exact_counts.items() if count >= 0.005 * total
    } <= {row[0] for row in actual}
    for custno, estimate, reported_total in actual:
        assert reported_total == total and exact_counts[custno] >= 0.004 * total
        assert abs(estimate - exact_counts[custno]) <= 0.001 * total


def test_finds_all_heavy_hitters(spark, folder):
    exact_counts = dict(
        run_sql(
            "SELECT custno, count(*) FROM trans_pos WHERE custno IS NOT NULL GROUP BY custno",
            folder,
        )[1]
    )
    assert_heavy_hitters(
        collect_rows(sales.approx_heavy_customers(spark, folder)), exact_counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    custno_expr = (
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 256 = 1 THEN -2 ELSE id END AS custno"
    )
    df = spark.range(400_000, numPartitions=3).selectExpr(custno_expr)
    assert_heavy_hitters(
        collect_rows(find_heavy_hitters(df)),
        Counter(custno for (custno,) in collect_rows(df)),
    )


def test_audit_sample_has_exact_quotas_and_is_unbiased(spark, folder):
    population = run_sql("SELECT * FROM trans_pos", folder)[1]
    stratum_sizes = Counter(row[9] for row in population)
    sample = collect_rows(sales.pos_audit_sample(spark, folder))
    assert Counter(row[9] for row in sample) == {
        day: math.ceil(size / 100) for day, size in stratum_sizes.items()
    }
    assert Counter(repr(row[:10]) for row in sample) <= Counter(map(repr, population))
    assert all(
        row[10:]
        == (
            stratum_sizes[row[9]],
            stratum_sizes[row[9]] / math.ceil(stratum_sizes[row[9]] / 100),
        )
        for row in sample
    )
    estimate = sum(row[11] for row in sample if (row[3] or 0) > 50)
    assert abs(estimate - sum((row[3] or 0) > 50 for row in population)) <= 3 * len(
        population
    ) / math.sqrt(len(sample))


def test_audit_sample_is_independent_of_partitioning(spark, folder, configure):
    baseline = collect_rows(sales.pos_audit_sample(spark, folder))
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500000",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert_same_rows(sales.pos_audit_sample(spark, folder), baseline)
