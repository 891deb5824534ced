"""Managed tables (Parquet by default) and their write modes.

Existing rows are never removed until the new rows are fully written. Partitioned writes use Spark's dynamic
partition overwrite, which modifies the table only on job commit. A full replacement writes to a staging table
and then renames it to the target. Each table is expected to have one writer at a time.

Rows are deleted only through the catalog, and only from tables created by ``Table``.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.errors import SchemaMismatchError, TableOwnershipError
from tillhouse.operators.joins import lookup, bloom_prefilter
from tillhouse.operators.reshape import distinct_dates, partition_counts
from tillhouse.operators.skew import fits_broadcast, partition_by_range
from tillhouse.tables.binding import align_to_schema, map_insert_columns
from tillhouse.tables.sql import build_partition_clause, quote_identifier, quote_literal

OWNER_PROPERTY = "tillhouse.owned"
MIGRATION_PROPERTY = "tillhouse.migrated"
INCOMING_PREFIX = "incoming__"


@dataclass(frozen=True)
class TableSpec:
    """A table definition.

    ``schema`` is a DDL string; if omitted, the schema is inferred from the first write. Date-based methods
    require a non-null date as the first column of ``partition_by``. ``cluster_by`` sorts rows across the files
    of each partition. ``options`` are the data source options for ``file_format``.
    """

    name: str
    schema: str | None = None
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    comment: str | None = None
    file_format: str = "parquet"
    options: tuple[tuple[str, str], ...] = ()


class Table:
    """A handle to a managed table. Every write creates the table if it does not exist."""

    def __init__(self, spark: SparkSession, database: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.name = quote_identifier(database, spec.name)
        self._incoming = quote_identifier(database, INCOMING_PREFIX + spec.name)
        self._known_as_own = False

    @property
    def date_column(self) -> str:
        """The name of the date partition column."""
        return self.spec.partition_by[0]

    def exists(self) -> bool:
        """Return whether the table exists, first completing any table swap interrupted before the final rename."""
        if self.spark.catalog.tableExists(self.name):
            return True
        if not self.spark.catalog.tableExists(self._incoming):
            return False
        self.spark.sql(f"ALTER TABLE {self._incoming} RENAME TO {self.name}")
        return True

    def ensure(self, like: DataFrame | None = None) -> Table:
        """Create an empty table if it does not exist, using the schema of ``like`` if none is declared."""
        if not self.exists():
            self.spark.sql(f"CREATE TABLE {self.name} {self._definition(like)}")
            self._known_as_own = True
        return self

    def drop(self) -> None:
        """Drop the table and its data, if it exists."""
        if self.exists():
            self._require_own()
            for name in (self._incoming, self.name):
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given partition dates."""
        df = self.spark.table(self.name)
        return df if dates is None else df.filter(self._among(dates))

    def partitions(self, **filters: object) -> list[dict[str, str]]:
        """List partition values as strings, optionally filtered by column value. No data files are read."""
        clause = build_partition_clause(filters) if filters else ""
        results = self.spark.sql(f"SHOW PARTITIONS {self.name} {clause}").collect()
        return [
            dict(
                map(unquote, segment.split("=", 1))
                for segment in row.partition.split("/")
            )
            for row in results
        ]

    def dates(self) -> list[date]:
        """Return the existing partition dates in ascending order."""
        return sorted(
            {
                date.fromisoformat(partition[self.date_column])
                for partition in self.partitions()
            }
        )

    def file_counts(self) -> dict[date, int]:
        """Return the number of data files per partition date."""
        return dict(
            self.read()
            .groupBy(self.date_column)
            .agg(F.count_distinct("_metadata.file_path"))
            .collect()
        )

    def location(self) -> str:
        """Return the table's storage location."""
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        return {row.col_name: row.data_type for row in details}["Location"]

    def get_property(self, name: str) -> str | None:
        """Return the table property ``name``, or ``None`` if it is not set."""
        return self._properties(self.name).get(name)

    def set_property(self, name: str, value: str) -> None:
        """Set a table property in a single catalog call."""
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ({quote_literal(name)} = {quote_literal(value)})"
        )

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by the partition columns for writing, splitting partitions too large for one task.

        Use this after a shuffle, which would otherwise produce one small file per task and date. Rows already
        grouped by delivery, or read from the table's own files, are better written without rebalancing.
        This is a no-op for clustered or unpartitioned tables.
        """
        if self.spec.cluster_by or not self.spec.partition_by:
            return rows
        return rows.hint("rebalance", *self.spec.partition_by)

    def append(self, rows: DataFrame, by_name: bool = True) -> None:
        """Append rows, matching columns by name or by position. Existing files are not modified."""
        self.ensure(rows)._insert(self.name, rows, by_name=by_name)

    def append_into(self, columns: Sequence[str], rows: DataFrame) -> None:
        """Append rows, mapping their values to ``columns`` by position. All other columns are set to null."""
        self.append(map_insert_columns(rows, columns, self.ensure().read().schema))

    def add_columns(self, schema: str) -> None:
        """Add any missing columns from the DDL ``schema``. Existing rows have null in the new columns."""
        dtypes = dict(self.read().dtypes)
        requested_schema = StructType.fromDDL(schema)
        for field in requested_schema:
            if dtypes.get(field.name) not in (None, field.dataType.simpleString()):
                raise SchemaMismatchError(
                    f"{self.name} already has the column {field.name}, as {dtypes[field.name]}."
                )
        if new_fields := [
            field for field in requested_schema if field.name not in dtypes
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )

    def undo_append(self, condition: Column) -> None:
        """Roll back an interrupted append by deleting rows matching ``condition``, even in unregistered partitions."""
        if self.exists() and self.spec.partition_by:
            self.spark.catalog.recoverPartitions(self.name)
        self.delete_where(condition)

    def replace(self, rows: DataFrame) -> None:
        """Full refresh: replace both the table definition and the data."""
        if self.exists():
            self._swap_in(rows, self._definition(rows))
        else:
            self.append(rows)

    def reload(self, rows: DataFrame) -> None:
        """Replace the data, preserving the existing table definition, comments and properties."""
        if self.exists():
            self._swap_in(rows, self._stored_definition())
        else:
            self.append(rows)

    def migrate(
        self,
        migration_id: str,
        transform: Callable[[DataFrame], DataFrame],
        dates_per_write: int = 31,
    ) -> None:
        """Apply ``transform`` to every row exactly once per ``migration_id``, even across reruns.

        Transformed rows are written in batches of dates to a staging table with the same definition. A rerun
        resumes with the dates whose row counts still differ. The migration ID is stored as a property of the
        staging table, so the migrated data and its completion marker are swapped in together.
        """
        marker = f"{MIGRATION_PROPERTY}.{migration_id}"
        if not self.exists() or marker in self._properties(self.name):
            return
        if not (
            self.spark.catalog.tableExists(self._incoming)
            and marker in self._properties(self._incoming)
        ):
            self._open_incoming(self._stored_definition())
            self.spark.sql(
                f"ALTER TABLE {self._incoming} SET TBLPROPERTIES ({quote_literal(marker)} = 'true')"
            )
        source_counts = partition_counts(self.read(), self.date_column)
        staged_counts = partition_counts(
            self.spark.table(self._incoming), self.date_column
        )
        for dates in batched(
            distinct_dates(source_counts.subtract(staged_counts), self.date_column),
            dates_per_write,
        ):
            self._insert(self._incoming, transform(self.read(dates)), overwrite=True)
        self._adopt_incoming()

    def replace_dates(self, rows: DataFrame, dates: Collection[date] = ()) -> None:
        """Overwrite the partitions present in ``rows``, and drop any of ``dates`` that receive no rows.

        ``rows`` may be read from this table. Other partitions are not modified.
        """
        if not self.spec.partition_by:
            raise ValueError(f"{self.name} has no partitions to replace.")
        self.ensure(rows)._require_own()
        existing_dates = set(dates).intersection(self.dates()) if dates else set()
        dates_to_drop = existing_dates - self._dates_in(rows, existing_dates)
        self._insert(self.name, rows, overwrite=True)
        if existing_dates:
            self.drop_dates(dates_to_drop)

    def drop_dates(self, dates: Collection[date]) -> None:
        """Drop date partitions and their data without reading any rows. Missing dates are ignored."""
        existing_dates = sorted(set(dates).intersection(self.dates())) if dates else []
        self.drop_partitions([{self.date_column: day} for day in existing_dates])

    def drop_partitions(self, partitions: Collection[Mapping[str, object]]) -> None:
        """Drop the partitions matching the given column values and purge their data."""
        if partitions:
            self._require_own()
            clauses = ", ".join(map(build_partition_clause, partitions))
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clauses} PURGE")

    def expire_before(self, cutoff_date: date) -> list[date]:
        """Drop the partitions dated strictly before ``cutoff_date`` and return their dates."""
        expired_dates = [day for day in self.dates() if day < cutoff_date]
        self.drop_dates(expired_dates)
        return expired_dates

    def dates_holding(self, keys: DataFrame) -> list[date]:
        """Return the partition dates containing any of the distinct ``keys``. Only the key columns are read."""
        if not self.partitions():
            return []
        existing_keys = self.read().select(
            *dict.fromkeys([*keys.columns, self.date_column])
        )
        candidates_df = bloom_prefilter(existing_keys, keys, keys.columns).distinct()
        return distinct_dates(candidates_df.join(keys, keys.columns), self.date_column)

    def delete_where(self, condition: Column) -> None:
        """Delete the rows for which ``condition`` is true, rewriting only the affected date partitions."""
        self._rewrite(
            lambda df: df.filter(~condition.eqNullSafe(True)),
            lambda: distinct_dates(self.read().filter(condition), self.date_column),
        )

    def delete_keys(self, keys: DataFrame) -> None:
        """Delete the rows matching any of the distinct ``keys`` on all key columns. Nulls never match."""

        def exclude_keys(df: DataFrame) -> DataFrame:
            remaining_df = lookup(df, keys, keys.columns, "left_anti")
            return remaining_df if fits_broadcast(keys) else self.gathered(remaining_df)

        self._rewrite(exclude_keys, lambda: self.dates_holding(keys))

    def compact(self, dates: Collection[date] | None = None) -> None:
        """Compact the files in some or all date partitions, restoring clustering degraded by appends."""
        self.replace_dates(self.gathered(self.read(dates)))

    def _rewrite(
        self,
        row_filter: Callable[[DataFrame], DataFrame],
        affected_dates: Callable[[], list[date]],
    ) -> None:
        if not self.exists():
            return
        if not self.spec.partition_by:
            self.reload(row_filter(self.read()))
        elif dates := affected_dates():
            self.replace_dates(row_filter(self.read(dates)), dates)

    def _definition(self, like: DataFrame | None) -> str:
        clauses = [
            f"({self.spec.schema or like.schema.toNullable().toDDL()}) USING {self.spec.file_format}"
        ]
        options = [("partitionOverwriteMode", "dynamic"), *self.spec.options]
        clauses.append(
            f"OPTIONS ({', '.join(f'{name} {quote_literal(value)}' for name, value in options)})"
        )
        if self.spec.partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quote_identifier, self.spec.partition_by))})"
            )
        if self.spec.comment:
            clauses.append(f"COMMENT {quote_literal(self.spec.comment)}")
        return " ".join([*clauses, f"TBLPROPERTIES ('{OWNER_PROPERTY}' = 'true')"])

    def _stored_definition(self) -> str:
        statement = self.spark.sql(f"SHOW CREATE TABLE {self.name}").first()[0]
        return statement[statement.index("(") :]

    def _properties(self, name: str) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())

    def _require_own(self) -> None:
        """Reject tables not created by tillhouse: without dynamic overwrite, replacing one date would replace all."""
        if self._known_as_own:
            return
        if OWNER_PROPERTY not in self._properties(self.name):
            raise TableOwnershipError(
                f"{self.name} was not created by tillhouse, so no row of it is removed."
            )
        self._known_as_own = True

    def _swap_in(self, rows: DataFrame, definition: str) -> None:
        self._open_incoming(definition)
        try:
            self._insert(self._incoming, rows)
        except Exception:
            self.spark.sql(f"DROP TABLE {self._incoming}")
            raise
        self._adopt_incoming()

    def _open_incoming(self, definition: str) -> None:
        self._require_own()
        self.spark.sql(f"DROP TABLE IF EXISTS {self._incoming}")
        self.spark.sql(f"CREATE TABLE {self._incoming} {definition}")

    def _adopt_incoming(self) -> None:
        self._require_own()
        self.spark.sql(f"DROP TABLE {self.name} PURGE")
        self.spark.sql(f"ALTER TABLE {self._incoming} RENAME TO {self.name}")

    def _insert(
        self, name: str, rows: DataFrame, by_name: bool = True, overwrite: bool = False
    ) -> None:
        prepared_df = self._clustered(
            align_to_schema(rows, self.spark.table(name).schema, by_name)
        )
        # Use a random attempt ID: a job commit publishes all completed task output under its attempt ID,
        # including output left behind by a killed write.
        attempt_option = (
            f"'mapreduce.job.application.attempt.id' = '{secrets.randbits(31)}'"
        )
        statement = f"INSERT {'OVERWRITE' if overwrite else 'INTO'} {name} WITH ({attempt_option}) SELECT * FROM {{rows}}"
        rows.sparkSession.sql(statement, rows=prepared_df)
        if rows.sparkSession is not self.spark:
            # Streaming queries write through their own session, which leaves this session's file listing stale.
            self.spark.catalog.refreshTable(name)

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Range-partition and sort rows across files, keeping task size bounded even when many rows are identical."""
        if not self.spec.cluster_by:
            return rows
        sort_columns = [*self.spec.partition_by, *self.spec.cluster_by]
        return partition_by_range(rows, sort_columns).sortWithinPartitions(
            *sort_columns
        )

    def _among(self, dates: Collection[date]) -> str:
        literals = ", ".join(f"DATE '{day}'" for day in dates)
        return (
            f"{quote_identifier(self.date_column)} IN ({literals})"
            if dates
            else "false"
        )

    def _dates_in(self, rows: DataFrame, dates: set[date]) -> set[date]:
        """Return the subset of ``dates`` present in ``rows``. For a single date, stop at the first matching row."""
        matched_df = rows.select(self.date_column).filter(self._among(dates))
        if len(dates) > 1:
            return set(distinct_dates(matched_df, self.date_column))
        return dates if dates and not matched_df.isEmpty() else set()
