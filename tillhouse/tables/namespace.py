"""Catalog databases and the warehouse's raw and curated layers."""

from __future__ import annotations

import atexit
import contextlib
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.reshape import union_all
from tillhouse.scratch import ScratchDir
from tillhouse.sources.layout import Feed
from tillhouse.tables.sql import quote_identifier, quote_literal
from tillhouse.tables.table import Table, TableSpec


class Namespace:
    """A catalog database, created if missing. Its tables persist across processes if the session has a metastore."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        location_clause = f" LOCATION {quote_literal(location)}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)}{location_clause}"
        )

    @classmethod
    def sandbox(cls, spark: SparkSession, prefix: str = "sandbox") -> Namespace:
        """Create an empty database in the shared scratch directory that is dropped on process exit."""
        namespace = cls(
            spark,
            f"{prefix}_{uuid.uuid4().hex[:12]}",
            ScratchDir(spark).new_path(prefix),
        )

        @atexit.register
        def drop_sandbox() -> None:
            with contextlib.suppress(Py4JError, PySparkException, ConnectionError):
                if SparkSession.getActiveSession():
                    spark.sql(
                        f"DROP DATABASE IF EXISTS {quote_identifier(namespace.name)} CASCADE"
                    )

        return namespace

    def table(self, spec: TableSpec | str) -> Table:
        """Return a table handle. A plain name implies an unpartitioned table with no declared schema."""
        return Table(
            self.spark, self.name, TableSpec(spec) if isinstance(spec, str) else spec
        )

    def table_names(self) -> list[str]:
        """Return the sorted names of this database's tables, excluding temporary views."""
        tables = self.spark.sql(
            f"SHOW TABLES IN {quote_identifier(self.name)}"
        ).collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)

    def drop_tables(self, names: Iterable[str]) -> None:
        """Drop the named tables from this database, ignoring duplicate or unknown names."""
        for name in names:
            self.table(name).drop()

    def wildcard_scan(
        self, prefix: str, suffix_filter: Callable[[str], bool] = lambda suffix: True
    ) -> DataFrame:
        """Union all tables whose name starts with the literal ``prefix``, matching columns by name.

        The rest of each table name is added as the ``table_suffix`` column. Tables rejected by
        ``suffix_filter`` are never read.
        """
        suffixes = [
            name.removeprefix(prefix)
            for name in self.table_names()
            if name.startswith(prefix)
        ]
        scans = [
            self.table(prefix + suffix).read().withColumn("table_suffix", F.lit(suffix))
            for suffix in filter(suffix_filter, suffixes)
        ]
        if not scans:
            raise LookupError(f"No table of {self.name} matches {prefix}*.")
        return union_all(scans)


@dataclass(frozen=True)
class Warehouse:
    """Feeds as they were delivered (``raw``), and the cleansed tables built from them (``curated``)."""

    raw: Namespace
    curated: Namespace

    @classmethod
    def open(
        cls, spark: SparkSession, raw: str = "raw", curated: str = "curated"
    ) -> Warehouse:
        """Open the warehouse backed by the two named databases in the session's catalog."""
        return cls(Namespace(spark, raw), Namespace(spark, curated))

    @classmethod
    def sandbox(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, temporary warehouse for a trial run."""
        return cls(Namespace.sandbox(spark, "raw"), Namespace.sandbox(spark, "curated"))

    def raw_rows(self, feed: Feed) -> DataFrame:
        """Read the raw table for a feed."""
        return self.raw.table(feed.name).read()
