"""The fixed run timestamp for all queries, and shared helpers."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.scratch import ScratchDir
from tillhouse.sources.archive import restore_files
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.layout import Feed
from tillhouse.tables.namespace import Namespace

CLOCK = datetime(2023, 9, 10, 10, 23, 10, tzinfo=timezone.utc)
TODAY = CLOCK.date()


def sandbox(spark: SparkSession, data_dir: str) -> tuple[Dataset, Namespace]:
    """Return the input dataset and an empty database to run a job in."""
    return Dataset(spark, data_dir), Namespace.sandbox(spark)


def inbox(data: Dataset, feed: Feed, scratch: ScratchDir) -> str:
    """Restore the feed's pending files from their archive to a scratch directory and return its path."""
    return restore_files(data.archive(feed), scratch.new_path(feed.name))


def split_by_arrival(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that arrived before ``TODAY`` and those that arrived on or after it."""
    return df.filter(F.col("arrived") < TODAY), df.filter(F.col("arrived") >= TODAY)
