"""Test the generic operators against brute-force references on small random inputs."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.measure import measure_shuffle_bytes
from tillhouse.operators.casts import cast_columns, uncastable_columns
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.joins import (
    as_of_join,
    lookup,
    many_to_many_join,
    bloom_prefilter,
)
from tillhouse.operators.nearest import find_nearest_sites
from tillhouse.operators.ranking import stratified_sample
from tillhouse.operators.reshape import repeat_rows, require_unique
from tillhouse.operators.similarity import find_one_edit_pairs
from tillhouse.operators.skew import fits_broadcast, find_hot_keys, with_row_hash
from tillhouse.operators.upsert import ambiguous_rows, apply_upsert, plan_upsert
from tillhouse.scratch import stage
from tillhouse.session import create_local_df

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def day(offset):
    return date(2023, 9, 1) + timedelta(days=offset)


def largest_task_share(df):
    partition_sizes = [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, configure, how):
    configure(NO_BROADCAST)
    fact_df = create_local_df(
        spark,
        [(key, i) for i in range(50) for key in (1, 2, 3, None)],
        "key int, fact int",
    )
    dim_df = create_local_df(
        spark,
        [(1, "hot"), (2, "cold"), (None, "null"), (4, "unused")],
        "key int, label string",
    )
    assert_same_rows(
        lookup(fact_df, dim_df, ["key"], how, hot=[1, 3]),
        collect_rows(fact_df.join(dim_df, "key", how)),
    )


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_lookup_distributes_identical_hot_key_rows_across_partitions(
    spark, configure, hot
):
    configure(NO_BROADCAST | NO_COALESCING)
    fact_df = spark.range(200_000, numPartitions=1).selectExpr(
        f"if(id % 2 = 0, {hot}, id) AS key"
    )
    assert find_hot_keys(fact_df, "key") == ([0] if hot == "0" else [])
    assert (
        largest_task_share(lookup(fact_df, spark.range(1000).toDF("key"), ["key"]))
        < 0.25
    )


def test_lookup_stays_balanced_when_broadcast_falls_back_to_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1m"} | NO_COALESCING)
    dim_df = stage(spark.range(100_000).toDF("key")).groupBy("key").count()
    fact_df = spark.range(200_000).selectExpr("if(id % 2 = 0, 0, id) AS key")
    assert largest_task_share(lookup(fact_df, dim_df, ["key"], "inner")) < 0.25


def test_many_to_many_join_distributes_hot_keys_from_both_sides(spark, configure):
    configure(NO_BROADCAST | NO_COALESCING)
    df = spark.range(100_000)
    left_df, right_df = (
        df.selectExpr(f"if(id % 2 = 0, {hot_key}, id) AS key", f"id AS id_{hot_key}")
        for hot_key in (1, 3)
    )
    joined_df = many_to_many_join(left_df, right_df, ["key"])
    assert_same_rows(joined_df, collect_rows(left_df.join(right_df, "key")))
    assert largest_task_share(joined_df) < 0.2


def test_many_to_many_join_distributes_hot_key_shared_by_small_inputs(spark):
    left_df = spark.range(2100, numPartitions=1).selectExpr(
        "id DIV 2000 AS key", "id AS one"
    )
    right_df = spark.range(60, numPartitions=1).selectExpr("0L AS key", "id AS other")
    joined_df = many_to_many_join(left_df, right_df, ["key"])
    assert_same_rows(
        joined_df,
        [(0, left_id, right_id) for left_id in range(2000) for right_id in range(60)],
    )
    assert largest_task_share(joined_df) < 0.3


def test_row_hash_is_deterministic_when_retry_reorders_rows(spark):
    def hash_rows(values):
        return collect_rows(
            with_row_hash(
                create_local_df(spark, zip(values), "value int").coalesce(1), "place"
            )
        )

    assert_same_rows(hash_rows([3, 1, 1, None, 2]), hash_rows([1, 2, None, 3, 1]))
    assert len({row_hash for _, row_hash in hash_rows([1, 1, 1])}) == 3


def test_fits_broadcast_uses_measured_size(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    small_df = spark.range(10)
    assert fits_broadcast(small_df) and not fits_broadcast(spark.range(1000))
    assert not fits_broadcast(
        small_df.withColumn("text", F.array(F.repeat(F.lit("x"), 2000)))
    )


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    history_df = spark.range(100_000).selectExpr(
        "nullif(id, 0) AS key", "if(id = 1, double('nan'), -0.0d) AS amount"
    )
    keys = [(None, 0.0), (1, float("nan")), *((key, 0.0) for key in range(2, 5000))]
    actual = collect_rows(
        bloom_prefilter(
            history_df,
            create_local_df(spark, keys, "key int, amount double"),
            ["key", "amount"],
        )
    )
    assert dict(keys).keys() <= dict(actual).keys() and len(actual) < 5050


def test_casts_convert_valid_values_and_raise_or_report_invalid_values(
    spark, configure
):
    configure({"spark.sql.ansi.enabled": "false"})
    rows = [("2022-05-01", "00123", 1), ("", None, None), ("2022-02-30", "41.5", 2**40)]
    df = create_local_df(spark, rows, "day string, code string, wide long")
    target_types = {"wide": "int", "day": "date", "code": "bigint"}
    expected = [(date(2022, 5, 1), 123, 1), (None, None, None)]
    assert_same_rows(cast_columns(df.limit(2), target_types), expected)
    assert_same_rows(
        cast_columns(df, target_types, strict=False), [*expected, expected[1]]
    )
    assert_same_rows(
        df.select(uncastable_columns(df, target_types)),
        [(None,), (None,), ("day,code,wide",)],
    )
    with pytest.raises(Exception, match="day cannot be cast to date: 2022-02-30"):
        cast_columns(df, target_types).collect()


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_nearest_sites_match_brute_force_near_dense_cluster(spark, configure, settings):
    configure(settings)
    rng = np.random.default_rng(0)
    sites, query_points = (
        np.vstack(
            [
                rng.normal([180, 40], 0.01, (cluster_size, 2)),
                rng.uniform([-400, min_lat], [400, 90], (60, 2)),
            ]
        )
        for cluster_size, min_lat in ((3000, 70), (60, -90))
    )
    actual_df = find_nearest_sites(
        create_local_df(spark, query_points.tolist() * 2, "lon double, lat double"),
        create_local_df(
            spark,
            zip(*sites.T.tolist(), range(len(sites))),
            "lon double, lat double, label int",
        ),
        tolerance=0.0,
        radius=1.0,
    )
    expected = []
    for point in query_points:
        (hav_lon, hav_lat), lats = np.sin(
            np.radians(sites - point).T / 2
        ) ** 2, np.radians(sites[:, 1])
        angles = 2 * np.arcsin(
            np.sqrt(hav_lat + np.cos(lats) * np.cos(np.radians(point[1])) * hav_lon)
        )
        expected.append((*point.tolist(), int(angles.argmin()), float(angles.min())))
    assert_same_rows(actual_df, expected)


def test_nearest_sites_shuffle_is_bounded_in_dense_cluster(spark, configure):
    configure(NO_BROADCAST)
    cluster_df = spark.range(22_000).selectExpr(
        "10 + randn(1) / 50 AS lon", "50 + randn(2) / 50 AS lat", "id AS label"
    )
    query_df = cluster_df.filter("label < 2000")
    sites_df = cluster_df.filter("label >= 2000")
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: find_nearest_sites(query_df, sites_df, tolerance=0.001)
        )
        < 22_000 * 300
    )


def test_nearest_sites_break_ties_between_isolated_and_colocated_sites(spark):
    sites = [*((i / 2, 90.0, i + 1) for i in range(600)), (0.0, 0.0, 0)]
    actual_df = find_nearest_sites(
        create_local_df(
            spark, [(0.0, 45.0), (0.0, 46.0), (7.0, 90.0)], "lon double, lat double"
        ),
        create_local_df(spark, sites, "lon double, lat double, label int"),
        tolerance=1e-9,
        radius=180 / np.pi,
    )
    assert_same_rows(
        actual_df, [(0.0, 45.0, 0, 45.0), (0.0, 46.0, 1, 44.0), (7.0, 90.0, 1, 0.0)]
    )


def test_as_of_join_selects_latest_version_on_or_before_fact_date(spark):
    rng = random.Random(1)
    versions = {(rng.randrange(5), day(rng.randrange(20))) for _ in range(15)}
    facts = [
        (rng.choice([None, *range(6)]), day(rng.randrange(-2, 22))) for _ in range(200)
    ]
    dfs = create_local_df(spark, facts, "key int, day date"), create_local_df(
        spark, versions, "key int, since date"
    )
    expected = [
        (
            key,
            fact_date,
            max(
                (
                    since
                    for dim_key, since in versions
                    if dim_key == key and since <= fact_date
                ),
                default=None,
            ),
        )
        for key, fact_date in facts
    ]
    assert_same_rows(as_of_join(*dfs, "key", "day", "since"), expected)


def test_repeat_rows_numbers_copies_and_distributes_them_across_partitions(spark):
    counts = {"none": 0, "one": 1, "block": 10, "many": 1005}
    repeated_df = repeat_rows(
        create_local_df(spark, counts.items(), "name string, times int"),
        "times",
        "copy",
        block=10,
    )
    assert_same_rows(
        repeated_df,
        [(name, i + 1) for name, count in counts.items() for i in range(count)],
    )
    assert largest_task_share(repeated_df) < 0.3


def test_require_unique_raises_on_duplicate_key(spark):
    require_unique(spark.range(5), "id")
    with pytest.raises(ValueError, match="id 3 occurs"):
        require_unique(spark.range(5).union(spark.range(3, 4)), "id")


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_single_upsert_matches_sequential_batch_merges(spark, configure, settings):
    configure(settings)
    rng = random.Random(2)
    keys = [None, *range(60)]
    values = [None, *range(9)]
    target = [
        (rng.choice(keys[:30]), rng.choice(values), day(rng.randrange(9)))
        for _ in range(40)
    ]
    source = [
        (rng.choice(keys), rng.choice(values), day(rng.randrange(3)))
        for _ in range(200)
    ]

    merged, ambiguous = list(target), []
    for offset in range(3):
        batch = [row for row in source if row[2] == day(offset)]
        existing_keys, key_counts = {row[0] for row in merged} - {None}, Counter(
            row[0] for row in batch
        )
        updates = {
            row[0]: row
            for row in batch
            if row[0] in existing_keys and key_counts[row[0]] == 1
        }
        ambiguous += [
            row for row in batch if row[0] in existing_keys and key_counts[row[0]] > 1
        ]
        merged = [updates.get(row[0], row) for row in merged] + [
            row for row in batch if row[0] not in existing_keys
        ]

    target_df, source_df = (
        create_local_df(spark, rows, "key int, value int, day date")
        for rows in (target, source)
    )
    plan = plan_upsert(target_df, source_df, "key", "day")
    assert_same_rows(apply_upsert(target_df, plan, "key"), merged)
    assert_same_rows(ambiguous_rows(plan), ambiguous)


def test_connected_components_handles_long_chain_star_and_degenerate_edges(spark):
    groups = [list(range(300)), list(range(1000, 1100)), [-(2**63), 2**63 - 1]]
    edges = [
        *zip(groups[0], groups[0][1:]),
        *((1050, leaf) for leaf in groups[1]),
        groups[2],
        groups[2][::-1],
    ]
    components_df = connected_components(
        create_local_df(
            spark, [*edges, (5000, 5000), (5001, None)], "a bigint, b bigint"
        )
    )
    actual = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in actual) == sorted(groups)
    assert all(component in nodes for component, nodes in actual)


def test_one_edit_pairs_match_brute_force(spark):
    rng = random.Random(3)
    alphabet = "ab é😀"
    rows = {
        (rng.randrange(2), "".join(rng.choices(alphabet, k=rng.randrange(6))))
        for _ in range(600)
    }

    def generate_edits(text):
        splits = [(text[:i], text[i:]) for i in range(len(text) + 1)]
        return {
            head + char + tail[skip:]
            for head, tail in splits
            for char in ("", *alphabet)
            for skip in (0, 1)
        }

    expected = [
        (age, a, b)
        for age, a in rows
        for b in generate_edits(a)
        if a < b and (age, b) in rows
    ]
    assert_same_rows(
        find_one_edit_pairs(
            create_local_df(spark, rows, "age int, name string"), "name", ["age"]
        ),
        expected,
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_frequent_itemsets_match_brute_force(spark, configure, settings):
    configure(settings)
    rng = random.Random(4)
    baskets = [
        sorted({*rng.sample("abcdefgh", rng.randrange(7)), f"rare{i}"})
        for i in range(60)
    ] + [[]]
    counts = Counter(
        itemset
        for items in baskets
        for size in (1, 2, 3, 4)
        for itemset in combinations(items, size)
    )
    actual_df = find_frequent_itemsets(
        create_local_df(spark, zip(baskets), "items array<string>"),
        min_baskets=5,
        max_size=4,
    )
    assert_same_rows(
        actual_df,
        [(list(itemset), count) for itemset, count in counts.items() if count >= 5],
    )


def test_stratified_sample_selects_lowest_hashes_per_stratum(spark):
    stratum_expr = (
        "CASE WHEN id = 0 THEN 'single' WHEN id <= 200 THEN 'even' END AS stratum"
    )
    df = spark.range(30_000).selectExpr("id", stratum_expr)
    hashed_rows = sorted(
        collect_rows(df.select(F.xxhash64(F.lit(7), "id"), "id", "stratum"))
    )
    expected = []
    for stratum, stratum_size, sample_size in (
        ("single", 1, 1),
        ("even", 200, 2),
        (None, 29_799, 298),
    ):
        row_ids = [
            row_id for _, row_id, row_stratum in hashed_rows if row_stratum == stratum
        ]
        expected += [
            (row_id, stratum, stratum_size, stratum_size / sample_size)
            for row_id in row_ids[:sample_size]
        ]
    assert_same_rows(
        stratified_sample(df, "stratum", 100, [F.col("id")], seed=7), expected
    )
