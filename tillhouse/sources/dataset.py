"""A directory of Parquet tables: five landed feeds and five archives of files pending ingestion."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import feeds
from tillhouse.sources.layout import Feed

LANDED_SCHEMAS = {
    feeds.SALES: feeds.SALE_FIELDS.replace("txnno decimal(38,9)", "txnno bigint")
    + ", arrived date",
    feeds.ORDERS: feeds.ORDER_FIELDS + ", arrived date",
    feeds.CONSUMERS: feeds.CUSTOMER_FIELDS,
    feeds.EVENTS: feeds.EVENT_FIELDS + ", arrived date",
    feeds.DAILY_CUSTOMERS: feeds.CUSTOMER_FIELDS + ", datadt date, arrived date",
}

ARCHIVE_NAMES = {
    feeds.SALES: "pos_lines",
    feeds.ORDERS: "online_lines",
    feeds.CONSUMERS: "consumer_lines",
    feeds.EVENTS: "mobile_lines",
    feeds.DAILY_CUSTOMERS: "cust_daily_lines",
}
ARCHIVE_SCHEMA = "uri string, line_no bigint, line string"


@dataclass(frozen=True)
class Dataset:
    """Reader for ``<folder>/<name>.parquet`` tables. In landed tables, ``arrived`` is the source file's arrival date."""

    spark: SparkSession
    folder: str

    @property
    def sales(self) -> DataFrame:
        """Point-of-sale (POS) sales."""
        return self.landed(feeds.SALES)

    @property
    def orders(self) -> DataFrame:
        """Online orders, each with an array of products."""
        return self.landed(feeds.ORDERS)

    @property
    def consumers(self) -> DataFrame:
        """The customer master, including historical records."""
        return self.landed(feeds.CONSUMERS)

    @property
    def events(self) -> DataFrame:
        """Mobile app events."""
        return self.landed(feeds.EVENTS)

    @property
    def extracts(self) -> DataFrame:
        """Daily customer extracts, with the business date in ``datadt``."""
        return self.landed(feeds.DAILY_CUSTOMERS)

    def landed(self, feed: Feed) -> DataFrame:
        """Read a feed's landed table."""
        return self._read(feed.name, LANDED_SCHEMAS[feed])

    def archive(self, feed: Feed) -> DataFrame:
        """Read a feed's archive of pending files, one row per line."""
        return self._read(ARCHIVE_NAMES[feed], ARCHIVE_SCHEMA)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
