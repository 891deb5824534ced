"""Machine learning queries. These are evaluated on accuracy, so they have no reference SQL."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.anomalies import detect_delivery_anomalies
from tillhouse.models.imputation import predict_categories, predict_professions
from tillhouse.models.linkage import link_customers
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.segments import segment_customers
from tillhouse.queries.common import TODAY
from tillhouse.sources.dataset import Dataset

HOLDOUT_START_DATE = date(2023, 4, 1)


def predict_missing_profession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a profession for every customer from age and purchase history."""
    data = Dataset(spark, data_dir)
    return predict_professions(data.consumers, data.sales)


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every web product from its name."""
    return predict_categories(Dataset(spark, data_dir).orders)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by the recency, frequency and monetary value (RFM) of their POS sales."""
    return segment_customers(Dataset(spark, data_dir).sales, TODAY)


def online_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products for each web customer.

    Orders from ``HOLDOUT_START_DATE`` onward are held out for evaluation.
    """
    return recommend_products(
        Dataset(spark, data_dir).orders.filter(F.col("arrived") < HOLDOUT_START_DATE)
    )


def customer_probabilistic_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each customer master record to its most likely match in the daily extracts."""
    data = Dataset(spark, data_dir)
    return link_customers(data.consumers, data.extracts, TODAY)


def delivery_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivery's volume, null rates and value distribution with its feed's history and flag anomalies."""
    data = Dataset(spark, data_dir)
    return detect_delivery_anomalies(
        data.sales, data.orders, data.events, data.extracts
    )
