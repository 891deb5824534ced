"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleansing.sales import filter_valid_date_sales
from tillhouse.functions.numbers import is_finite
from tillhouse.scratch import ScratchDir, stage
from tillhouse.session import run_concurrently

RFM_COLUMNS = ("recency_days", "frequency", "monetary")
CELLS_PER_STDDEV = 10
KMEANS_RESTARTS = 3

# A standard deviation below this is rounding noise on a constant feature.
MIN_STDDEV = 1e-9


def compute_rfm(sales: DataFrame, today: date) -> DataFrame:
    """Compute days since the last sale, sale count and total amount per customer, excluding refunds and future dates."""
    purchases = filter_valid_date_sales(
        sales.filter(F.isnotnull("custno") & is_finite("amt") & (F.col("amt") > 0))
    )
    return (
        purchases.filter(F.col("txndt") <= today)
        .groupBy("custno")
        .agg(
            F.datediff(F.lit(today), F.max("txndt")).alias("recency_days"),
            F.count("*").alias("frequency"),
            F.sum("amt").alias("monetary"),
        )
    )


def segment_customers(
    sales: DataFrame, today: date, num_segments: int = 5
) -> DataFrame:
    """Return the ``compute_rfm`` metrics with a ``segment`` assigned by k-means on their standardised logarithms.

    Customers are first aggregated into the weighted cell centroids of a fine grid, so the iterations and restarts
    cost the same for any number of customers. Each customer is then assigned to the cluster nearest its own features.
    """
    rfm = stage(compute_rfm(sales, today))
    log_features = [F.log1p(name) for name in RFM_COLUMNS]
    stats = rfm.select(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    scaled = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(log_features, stats)
        if (stddev or 0) > MIN_STDDEV
    ]
    if not scaled:
        return rfm.withColumn("segment", F.lit(0))

    cells = rfm.groupBy(
        *(F.floor(feature * CELLS_PER_STDDEV) for feature in scaled)
    ).agg(
        array_to_vector(F.array(*map(F.avg, scaled))).alias("features"),
        F.count("*").alias("customers"),
    )
    make_kmeans = partial(
        KMeans,
        k=num_segments,
        weightCol="customers",
        predictionCol="segment",
        maxIter=100,
        tol=0.005,
    )
    with ScratchDir(sales.sparkSession) as scratch:
        cells = scratch.stage(cells.select("features", "customers"))
        models = run_concurrently(
            sales.sparkSession,
            *(
                partial(make_kmeans(seed=seed).fit, cells)
                for seed in range(KMEANS_RESTARTS)
            ),
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(
        rfm.withColumn("features", array_to_vector(F.array(*scaled)))
    ).drop("features")
