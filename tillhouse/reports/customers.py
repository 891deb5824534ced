"""Customer reports: change data capture, source reconciliation, channel activity and entity resolution."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.cleansing.customers import (
    ATTRIBUTE_COLUMNS,
    curated_extract,
    deduplicate_daily_extracts,
    deduplicate_master,
    get_latest_extracts,
)
from tillhouse.cleansing.sales import sale_date
from tillhouse.functions.dates import lookup_date
from tillhouse.functions.numbers import exact_sum, finite_sum
from tillhouse.functions.text import full_name, normalize_text
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup, many_to_many_join
from tillhouse.operators.reshape import distinct_dates, union_all
from tillhouse.operators.similarity import find_one_edit_pairs
from tillhouse.scratch import stage


def build_change_feed(extracts: DataFrame) -> DataFrame:
    """Return inserts, updates and deletes between consecutive business dates, with old and new attribute values.

    Each daily row is compared with the customer's previous and next rows. It yields an insert or update for its
    own date if it is new or changed, and a delete for the next business date if the customer is missing there.
    """
    next_dates = dict(pairwise(distinct_dates(extracts, "datadt")))
    customer_window = Window.partitionBy("custno").orderBy("datadt")
    attributes = F.struct(*ATTRIBUTE_COLUMNS)
    in_previous_extract = F.lag("next_date").over(customer_window) == F.col("datadt")
    transitions = (
        curated_extract(deduplicate_daily_extracts(extracts))
        .withColumn("next_date", lookup_date("datadt", next_dates))
        .select(
            "custno",
            "datadt",
            F.when(in_previous_extract, F.lag(attributes).over(customer_window)).alias(
                "old"
            ),
            attributes.alias("new"),
            F.nullif("next_date", F.lead("datadt").over(customer_window)).alias(
                "gone_on"
            ),
        )
    )
    changes = transitions.selectExpr(
        "custno", "stack(2, datadt, old, new, gone_on, new, NULL) AS (datadt, old, new)"
    )
    return changes.filter("datadt IS NOT NULL AND NOT old <=> new").select(
        "custno",
        "datadt",
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
        .alias("change_type"),
        *(
            F.col(f"{side}.{name}").alias(f"{side}_{name}")
            for side in ("old", "new")
            for name in ATTRIBUTE_COLUMNS
        ),
    )


def compare_master_to_extracts(consumers: DataFrame, extracts: DataFrame) -> DataFrame:
    """Return customers whose deduplicated master row and latest extract row differ, or who lack one of the two."""
    attributes = F.struct(
        F.struct("firstname", "lastname").alias("name"), "age", "profession"
    )
    master = deduplicate_master(consumers.filter("custno IS NOT NULL")).select(
        "custno", attributes.alias("master")
    )
    daily = get_latest_extracts(extracts).select("custno", attributes.alias("daily"))
    status = (
        F.when(F.isnull("daily"), "master_only")
        .when(F.isnull("master"), "daily_only")
        .otherwise("different")
    )

    def flag_mismatch(name: str) -> Column:
        return F.when(
            status == "different", ~F.equal_null(f"master.{name}", f"daily.{name}")
        ).alias(f"{name}_differs")

    mismatches = master.join(daily, "custno", "full").filter("NOT master <=> daily")
    return mismatches.select(
        "custno", status.alias("status"), *map(flag_mismatch, ATTRIBUTE_COLUMNS)
    )


def summarize_channel_activity(
    consumers: DataFrame, sales: DataFrame, orders: DataFrame, events: DataFrame
) -> DataFrame:
    """Summarize POS, online and mobile activity in one row per customer number.

    The sources are unioned and aggregated once. Mobile events are attributed to customers by joining to sales
    on ``txnno``.
    """
    event_counts = events.groupBy("txnno").agg(F.count("*").alias("events"))
    # Count each order once, using its first item or, for an empty order, the single row from the outer explode.
    items = orders.select(
        F.col("customerid").alias("custno"), F.posexplode_outer("products.productprice")
    )
    activity = union_all(
        [
            consumers.select("custno", F.lit(True).alias("in_master")),
            sales.select(
                "custno", F.lit(True).alias("is_sale"), "amt", sale_date().alias("day")
            ),
            items.withColumn("is_order", F.zeroifnull("pos") == 0),
            lookup(sales.select("txnno", "custno"), event_counts, ["txnno"], "inner")
            .distinct()
            .drop("txnno"),
        ]
    )
    return (
        activity.filter("custno IS NOT NULL")
        .groupBy("custno")
        .agg(
            (F.count("in_master") > 0).alias("known"),
            F.count("is_sale").alias("pos_rows"),
            finite_sum("amt").alias("pos_amount"),
            F.max("day").alias("last_sale"),
            F.count_if("is_order").alias("online_orders"),
            F.count("pos").alias("online_items"),
            exact_sum(F.col("col")).alias("online_amount"),
            F.zeroifnull(F.sum("events")).alias("mobile_rows"),
        )
    )


def _normalize_identities(consumers: DataFrame) -> DataFrame:
    """Return distinct combinations of ``custno``, ``age`` and trimmed, lowercased names, dropping rows with nulls."""
    name_columns = [
        normalize_text(name).alias(name) for name in ("firstname", "lastname")
    ]
    return consumers.select("custno", "age", *name_columns).dropna().distinct()


def find_similar_names(consumers: DataFrame) -> DataFrame:
    """Find customer pairs with equal age and full names within edit distance 1, with their minimum ``distance``.

    Fuzzy matching runs on distinct names. Customer numbers are joined only to matched names, so every joined
    row contributes to the result, and pair generation for a skewed name is spread across many tasks.
    """
    identities = stage(
        _normalize_identities(consumers).select(
            "custno", "age", full_name("firstname", "lastname", " ").alias("name")
        )
    )
    name_counts = identities.groupBy("age", "name").count()
    exact_matches = name_counts.filter("count > 1").selectExpr(
        "age", "name AS text_a", "name AS text_b", "0 AS distance"
    )
    fuzzy_matches = find_one_edit_pairs(name_counts, "name", within=["age"]).withColumn(
        "distance", F.lit(1)
    )
    name_pairs = stage(exact_matches.unionByName(fuzzy_matches))

    left_matches = many_to_many_join(
        name_pairs, identities.toDF("one", "age", "text_a"), ["text_a", "age"]
    )
    matches = many_to_many_join(
        left_matches, identities.toDF("other", "age", "text_b"), ["text_b", "age"]
    )
    matches = matches.filter("one < other OR (one > other AND distance = 1)")
    pair_keys = [
        F.least("one", "other").alias("custno_a"),
        F.greatest("one", "other").alias("custno_b"),
    ]
    return matches.groupBy(*pair_keys).agg(F.min("distance").alias("distance"))


def resolve_identity_groups(consumers: DataFrame) -> DataFrame:
    """Assign each customer number a ``group_id`` and ``group_size`` from transitive matches on name and age.

    Customers sharing a name and age are linked to the lowest customer number among them, rather than pairwise.
    """
    identities = _normalize_identities(consumers)
    identities = stage(
        identities.select(
            "custno",
            F.to_json(F.struct("age", "firstname", "lastname")).alias("person"),
        )
    )
    identity_stats = identities.groupBy("person").agg(
        F.min("custno").alias("b"), F.count("*").alias("holders")
    )
    edges = lookup(
        identities, identity_stats.filter("holders > 1"), ["person"], "inner"
    ).select(F.col("custno").alias("a"), "b")
    components = connected_components(edges)
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    group_assignments = lookup(components, groups, ["component"]).withColumnRenamed(
        "node", "custno"
    )
    customer_keys = consumers.select("custno").dropna().distinct()
    return customer_keys.join(group_assignments, "custno", "left").select(
        "custno",
        F.coalesce("group_id", "custno").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
