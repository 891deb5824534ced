"""Exactly-once appends from ``foreachBatch``.

After a failure, Spark retries a micro-batch with the same ID. Each batch therefore writes its own partitions,
nested under the date, and a retry overwrites them.

Earlier batches can no longer be retried, so periodically a batch first compacts their small partitions into one per
date. Compacted partitions use that batch's negated ID, so they still sort before every future batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import create_local_df
from tillhouse.tables.namespace import Namespace
from tillhouse.tables.table import Table, TableSpec

# Fan-in for tiered compaction: each tier merges this many batches or outputs of the tier below. Both the small
# partition count per date and the write amplification grow logarithmically with the number of batches.
FOLD_WIDTH = 16
SMALL_PARTITION_BYTES = 2**30
COMPACTION_PROPERTY = "tillhouse.folded.before"


def ensure_batch_table(
    namespace: Namespace, name: str, like: DataFrame, date_column: str | None = None
) -> Table:
    """Create a table with the schema of ``like`` if it does not exist, partitioned by ``date_column`` and batch ID."""
    partition_by = (date_column, "batch_id") if date_column else ("batch_id",)
    return namespace.table(TableSpec(name, partition_by=partition_by)).ensure(
        _with_batch_id(like, 0)
    )


def append_batch(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Write a micro-batch idempotently, overwriting any previous attempt."""
    if (batch_ids := get_batches_to_compact(batch_id)) and table.exists():
        _compact_batches(table, batch_ids)
    table.replace_dates(_with_batch_id(rows, batch_id))


def get_batches_to_compact(batch_id: int) -> range:
    """Return the earlier batch IDs that this batch compacts in each table it writes to. Empty for most batches."""
    span = 1
    while batch_id and batch_id % (span * FOLD_WIDTH) == 0:
        span *= FOLD_WIDTH
    return range(batch_id - span, batch_id) if span > 1 else range(0)


def _compact_batches(table: Table, batch_ids: range) -> None:
    """Compact the small partitions of ``batch_ids`` into one per date, set a completion marker and drop the originals.

    A retry that finds the marker only drops the remaining originals, as compacting again would lose dropped rows.
    """
    small_partitions = _find_small_partitions(table, batch_ids)
    if not small_partitions:
        return
    if table.get_property(COMPACTION_PROPERTY) != str(batch_ids.stop):
        existing_df = _read_batches(table, batch_ids)
        partition_keys = list(table.spec.partition_by)
        partitions_df = create_local_df(
            table.spark,
            map(dict.values, small_partitions),
            existing_df.select(partition_keys).schema.toDDL(),
        )
        compacted_df = _with_batch_id(
            existing_df.join(partitions_df, partition_keys, "left_semi"),
            -batch_ids.stop,
        )
        table.replace_dates(table.gathered(compacted_df))
        table.set_property(COMPACTION_PROPERTY, str(batch_ids.stop))
    table.drop_partitions(small_partitions)


def _find_small_partitions(table: Table, batch_ids: range) -> list[dict[str, object]]:
    """Return the specs of partitions in ``batch_ids`` that are small enough to compact. Reads no data columns."""
    partition_keys = table.spec.partition_by
    files_df = (
        _read_batches(table, batch_ids)
        .select(*partition_keys, "_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    sizes_df = files_df.groupBy(*partition_keys).agg(F.sum("file_size").alias("bytes"))
    return [
        row.asDict()
        for row in sizes_df.filter(F.col("bytes") < SMALL_PARTITION_BYTES)
        .drop("bytes")
        .collect()
    ]


def _read_batches(table: Table, batch_ids: range) -> DataFrame:
    """Read the rows written by ``batch_ids``, including those already compacted at a lower tier."""
    id_column = F.col("batch_id")
    last_id = batch_ids.stop - 1
    return table.read().filter(
        id_column.between(batch_ids.start, last_id)
        | id_column.between(-last_id, -batch_ids.start - 1)
    )


def _with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
