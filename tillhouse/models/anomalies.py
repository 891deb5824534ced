"""Detect deliveries whose volume, null rates or value distributions deviate from their feed's history.

Feeds are first aggregated to counts per delivery and value, so window partitions have at most one row per delivery.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, NumericType

from tillhouse.cleansing.orders import explode_order_items
from tillhouse.cleansing.sales import sale_date
from tillhouse.operators.reshape import union_all
from tillhouse.scratch import stage

DELIVERY_KEY = ("feed", "datadt", "arrived")

# Sequential ids. Their distribution drifts by design, so only their null rate is monitored.
ID_COLUMNS = ("txnno", "custno", "customerid")

# A delivery is scored once it has MIN_HISTORY predecessors.
# The last RECENT deliveries set the baseline, and the last HISTORY set the spread.
MIN_HISTORY, RECENT, HISTORY = 4, 3, 12

# Noise floors: smaller changes are ignored, however stable the feed has been.
VOLUME_TOLERANCE = 0.02
NULL_RATE_TOLERANCE = 0.002
MIX_TOLERANCE = 0.005

# Converts a median absolute deviation to a standard deviation, for normally distributed values.
MAD_SCALE = 1.4826


def detect_delivery_anomalies(
    sales: DataFrame,
    orders: DataFrame,
    events: DataFrame,
    extracts: DataFrame,
    threshold: float = 5.0,
) -> DataFrame:
    """Run ``score_deliveries`` on every field of the four feeds, including the nested product fields of orders."""
    items = explode_order_items(orders, "arrived").drop("customerid")
    hour_of_day = F.substring_index("hour", ":", 1)
    feeds = {
        "trans_pos": (
            sales,
            monitored_features(sales) | {"txndt": _age_in_months(sale_date())},
        ),
        "trans_online": (orders, monitored_features(orders)),
        "trans_online.products": (items, monitored_features(items)),
        "trans_mobile_channel": (
            events,
            monitored_features(events, "postal_code")
            | {"hour": hour_of_day}
            | _rounded_coordinates(),
        ),
        "cust_ext": (extracts, monitored_features(extracts, "age")),
    }
    return score_deliveries(feeds, threshold)


def monitored_features(df: DataFrame, *exact_columns: str) -> dict[str, Column]:
    """Return the features to monitor for drift: strings and ``exact_columns`` as is, others bucketed by size or age."""

    def log_bucket(value: Column) -> Column:
        return F.signum(value) * F.rint(F.log2(F.abs(value.cast("double")) + 1))

    bucket_fns = {
        NumericType: log_bucket,
        ArrayType: lambda items: log_bucket(F.array_size(items)),
        DateType: _age_in_months,
    }
    features = {
        name: F.col(name)
        for name in df.columns
        if name not in (*DELIVERY_KEY, *ID_COLUMNS)
    }
    for name in features.keys() - exact_columns:
        for data_type, bucket_fn in bucket_fns.items():
            if isinstance(df.schema[name].dataType, data_type):
                features[name] = bucket_fn(features[name])
    return features


def score_deliveries(
    feeds: Mapping[str, tuple[DataFrame, Mapping[str, Column]]], threshold: float
) -> DataFrame:
    """Return one row per delivery and measure, with ``observed``, ``expected``, ``score`` and ``flagged`` columns.

    ``feeds`` maps each feed name to its DataFrame and the features to monitor for drift. A delivery is identified
    by ``arrived`` and, if the column exists, ``datadt``. The score is the deviation from the median of recent
    deliveries, divided by the typical change between deliveries or the sampling noise, whichever is larger.
    Rolling medians track trends and stop one outlier from distorting the next delivery's score.
    """
    count_dfs, feature_dfs = [], []
    for feed, (df, features) in feeds.items():
        business_date = F.col("datadt" if "datadt" in df.columns else "arrived").alias(
            "datadt"
        )
        keys = [F.lit(feed).alias("feed"), business_date, "arrived"]
        non_null_counts = [
            expr
            for name in df.columns
            if name not in DELIVERY_KEY
            for expr in (F.lit(name), F.count(name))
        ]
        count_dfs.append(
            df.groupBy(*keys).agg(
                F.count("*").alias("rows"),
                F.create_map(*non_null_counts).alias("given"),
            )
        )
        values = [value.cast("string").alias(name) for name, value in features.items()]
        feature_dfs.append(
            df.select(*keys, *values).unpivot(
                list(DELIVERY_KEY), list(features), "column_name", "value"
            )
        )
    metrics = union_all(
        [
            _volume_and_null_rates(union_all(count_dfs)),
            _distribution_drift(union_all(feature_dfs)),
        ]
    )

    delivery_window = Window.partitionBy("feed", "measure", "column_name").orderBy(
        "datadt", "arrived"
    )
    with_deltas = metrics.withColumn(
        "step", F.abs(F.col("observed") - F.lag("observed").over(delivery_window))
    )
    with_history = with_deltas.select(
        "*",
        F.collect_list("observed")
        .over(delivery_window.rowsBetween(-RECENT, -1))
        .alias("recent"),
        F.collect_list("step")
        .over(delivery_window.rowsBetween(-HISTORY, -1))
        .alias("steps"),
    )
    expected = F.when(F.size("steps") >= MIN_HISTORY - 1, _median("recent"))
    score = (F.col("observed") - expected) / F.greatest(
        MAD_SCALE * _median("steps"), "noise"
    )
    deviation = F.when(F.col("measure") == "mix_shift", score).otherwise(F.abs(score))
    return with_history.select(
        *DELIVERY_KEY,
        "measure",
        "column_name",
        "observed",
        expected.alias("expected"),
        score.alias("score"),
        (deviation > threshold).eqNullSafe(True).alias("flagged"),
    )


def _volume_and_null_rates(counts: DataFrame) -> DataFrame:
    row_count = F.col("rows")
    volume = counts.select(
        *DELIVERY_KEY,
        F.lit("volume").alias("measure"),
        row_count.cast("double").alias("observed"),
        F.greatest(F.sqrt(2 * row_count), row_count * VOLUME_TOLERANCE).alias("noise"),
    )
    null_count = row_count - F.col("value")
    null_rates = counts.select("*", F.explode("given")).select(
        *DELIVERY_KEY,
        F.lit("null_rate").alias("measure"),
        F.col("key").alias("column_name"),
        (null_count / row_count).alias("observed"),
        F.greatest(
            F.sqrt(2 * (null_count + 1)) / row_count, F.lit(NULL_RATE_TOLERANCE)
        ).alias("noise"),
    )
    return union_all([volume, null_rates])


def _distribution_drift(feature_values: DataFrame) -> DataFrame:
    """Compute the total variation distance between each delivery's value distribution and that of prior deliveries."""
    histogram = stage(
        feature_values.groupBy(*DELIVERY_KEY, "column_name", "value").count()
    )
    delivery_window = Window.partitionBy("feed", "column_name").orderBy(
        "datadt", "arrived"
    )
    totals = histogram.groupBy(*DELIVERY_KEY, "column_name").agg(
        F.sum("count").alias("rows")
    )
    past_rows = F.sum("rows").over(delivery_window.rowsBetween(-HISTORY, -1))
    # Safe to broadcast: with one row per delivery and column, it grows with time rather than data volume.
    totals = F.broadcast(
        totals.withColumns(
            {"number": F.row_number().over(delivery_window), "past_rows": past_rows}
        )
    )
    history_window = (
        Window.partitionBy("feed", "column_name", "value")
        .orderBy("number")
        .rangeBetween(-HISTORY, -1)
    )
    shares = histogram.join(totals, [*DELIVERY_KEY, "column_name"]).select(
        *DELIVERY_KEY,
        "column_name",
        "rows",
        (F.col("count") / F.col("rows")).alias("share"),
        (F.zeroifnull(F.sum("count").over(history_window)) / F.col("past_rows")).alias(
            "past_share"
        ),
    )
    return (
        shares.dropna()
        .groupBy(*DELIVERY_KEY, F.lit("mix_shift").alias("measure"), "column_name")
        .agg(
            (1 - F.sum(F.least("share", "past_share"))).alias("observed"),
            F.greatest(0.5 / F.sqrt(F.max("rows")), F.lit(MIX_TOLERANCE)).alias(
                "noise"
            ),
        )
    )


def _median(array_column: str) -> Column:
    return F.get(F.sort_array(array_column), F.shiftright(F.size(array_column), 1))


def _age_in_months(day: Column) -> Column:
    return F.floor(F.months_between("arrived", day))


def _rounded_coordinates() -> dict[str, Column]:
    return {name: F.rint(name) for name in ("long", "lat")}
