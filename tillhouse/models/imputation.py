"""Predict missing professions and product categories.

One in ``HOLDOUT_ONE_IN`` labelled rows is held out from training and marked ``test``, so that prediction accuracy
can be measured from the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.cleansing.customers import plausible_age
from tillhouse.cleansing.orders import explode_order_items
from tillhouse.functions.text import normalize_text
from tillhouse.models.classifiers import decision_list, naive_bayes
from tillhouse.operators.ranking import most_frequent

HOLDOUT_ONE_IN = 5
AGE_BAND_YEARS = 5


def predict_professions(consumers: DataFrame, sales: DataFrame) -> DataFrame:
    """Return a ``predicted`` profession and its ``confidence`` for each customer, from age and purchased categories.

    A customer's ``label`` is their profession if their master records agree on one. Categories are weighted by the
    logarithm of the purchase count, so that one frequently bought category cannot dominate.
    """
    profession = normalize_text("profession")
    customers = (
        consumers.filter("custno IS NOT NULL")
        .groupBy("custno")
        .agg(
            F.when(F.min(profession) == F.max(profession), F.min(profession)).alias(
                "label"
            ),
            F.max(plausible_age()).alias("age"),
        )
    )
    category = F.concat(F.lit("bought "), normalize_text("category")).alias("token")
    purchase_counts = sales.groupBy("custno", category).count().dropna()
    category_tokens = purchase_counts.select(
        "custno",
        F.array_repeat("token", F.ceil(F.log2(F.col("count") + 1)).cast("int")),
    )
    age_band = F.array(
        F.concat_ws(" ", F.lit("age"), F.floor(F.col("age") / AGE_BAND_YEARS))
    )
    age_tokens = customers.select("custno", "label", age_band.alias("tokens"))
    examples = age_tokens.union(
        customers.select("custno", "label").join(category_tokens, "custno")
    )
    return naive_bayes(
        examples.select("custno", "label", _split(F.col("custno")), "tokens")
    )


def predict_categories(orders: DataFrame) -> DataFrame:
    """Return a category ``predicted`` from the words of each product name. ``label`` is its most frequent category."""
    raw_counts = (
        explode_order_items(orders).groupBy("productname", "productcategory").count()
    )
    name = normalize_text("productname").alias("productname")
    category = normalize_text("productcategory").alias("category")
    category_counts = (
        raw_counts.groupBy(name, category)
        .agg(F.sum("count").alias("count"))
        .filter("productname IS NOT NULL")
    )
    products = category_counts.groupBy("productname").agg(
        most_frequent(F.col("category"), "count").alias("label")
    )
    words = F.regexp_extract_all("productname", F.lit(r"[\p{L}\p{N}]+"), 0).alias(
        "tokens"
    )
    examples = products.select(
        "productname", "label", _split(F.length("productname")), words
    )
    return decision_list(examples)


def _split(split_key: Column) -> Column:
    is_holdout = split_key % HOLDOUT_ONE_IN == 0
    return (
        F.when(F.isnull("label"), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
        .alias("split")
    )
