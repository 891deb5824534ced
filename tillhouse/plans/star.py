"""A star schema: sales facts that reference a customer dimension by surrogate key.

A late-arriving customer, whose sales arrive before any details, gets a placeholder row that a later load fills in
under the same key. Existing facts therefore never need updating.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleansing.customers import EXTRACT_NO_PROFESSION, extract_dedup_order
from tillhouse.functions.keys import surrogate_key_after
from tillhouse.functions.text import fill_default
from tillhouse.operators.joins import lookup, bloom_prefilter
from tillhouse.operators.ranking import dedup_top_row
from tillhouse.operators.reshape import require_unique, union_all
from tillhouse.scratch import ScratchDir
from tillhouse.sources.feeds import CUSTOMER_FIELDS
from tillhouse.tables.merge import merge_rows
from tillhouse.tables.namespace import Namespace
from tillhouse.tables.table import Table, TableSpec

ANONYMOUS_KEY = 0

CUSTOMERS = TableSpec(
    "dim_customer",
    f"customer_key bigint, {CUSTOMER_FIELDS}, datadt date, arrived date, began_as_placeholder boolean, added date",
    ("added",),
    comment="One row per customer number; a placeholder has no datadt",
)
SALES = TableSpec(
    "fact_sales",
    partition_by=("loaddt",),
    comment="Every sale as sent, with its customer's key",
)


def load_star_schema(
    curated: Namespace, sales: DataFrame, extracts: DataFrame, today: date
) -> None:
    """Upsert the dimension, overwrite the fact partition for ``today``, and check referential integrity. Idempotent."""
    dimension = curated.table(CUSTOMERS).ensure()
    facts = curated.table(SALES)
    _upsert_customer_dimension(
        dimension, union_all([extracts, sales.select("custno").distinct()]), today
    )
    keyed_sales = lookup(
        sales, dimension.read().select("custno", "customer_key"), ["custno"]
    )
    fact_df = (
        keyed_sales.fillna(ANONYMOUS_KEY, ["customer_key"])
        .drop("custno")
        .withColumn("loaddt", F.lit(today))
    )
    facts.replace_dates(fact_df, [today])

    require_unique(dimension.read(), "customer_key")
    foreign_keys = (
        facts.read([today])
        .select("customer_key")
        .filter(F.col("customer_key") != ANONYMOUS_KEY)
        .distinct()
    )
    if orphan := foreign_keys.join(
        dimension.read(), "customer_key", "left_anti"
    ).first():
        raise ValueError(
            f"Sales refer to customer_key {orphan.customer_key}, which the dimension lacks."
        )


def sales_with_customers(curated: Namespace) -> DataFrame:
    """Return all sales with current customer details and a ``status``: anonymous, placeholder, completed or known."""
    customer_cols = (
        "customer_key",
        "custno",
        "age",
        "profession",
        "datadt",
        "began_as_placeholder",
    )
    joined_df = lookup(
        curated.table(SALES).read(),
        curated.table(CUSTOMERS).read().select(*customer_cols),
        ["customer_key"],
    )
    has_details = F.isnotnull("datadt")
    status = (
        F.when(F.col("customer_key") == ANONYMOUS_KEY, "anonymous")
        .when(~has_details, "placeholder")
        .when(F.col("began_as_placeholder"), "completed")
        .otherwise("known")
    )
    profession = F.when(
        has_details, fill_default("profession", EXTRACT_NO_PROFESSION)
    ).alias("profession")
    return joined_df.select(
        "txnno",
        "amt",
        "arrived",
        "customer_key",
        "custno",
        "age",
        profession,
        status.alias("status"),
    )


def _upsert_customer_dimension(
    dimension: Table, updates: DataFrame, today: date
) -> None:
    deduplicate = partial(
        dedup_top_row,
        keys=["custno"],
        order=[F.desc_nulls_last("datadt"), *extract_dedup_order()],
    )
    existing_df = dimension.read()
    insert_defaults = {
        "customer_key": surrogate_key_after(
            existing_df.agg(F.max("customer_key")).first()[0] or ANONYMOUS_KEY
        ),
        "began_as_placeholder": F.isnull("datadt"),
        "added": F.lit(today),
    }
    with ScratchDir(dimension.spark) as scratch:
        latest_updates = scratch.stage(
            deduplicate(updates.filter("custno IS NOT NULL"))
        )
        candidate_matches = bloom_prefilter(
            existing_df.select("custno", *insert_defaults), latest_updates, ["custno"]
        )
        joined_df = scratch.stage(
            latest_updates.join(candidate_matches, "custno", "left")
        )
        keyed_updates = joined_df.withColumns(
            {name: F.coalesce(name, value) for name, value in insert_defaults.items()}
        )
        merge_rows(dimension, keyed_updates, ["custno"], deduplicate)
