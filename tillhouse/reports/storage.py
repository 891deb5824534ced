"""File layout diagnostics for stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.tables.table import Table


def summarize_file_layout(table: Table, key: str) -> DataFrame:
    """Count the ``files`` per date and the pairs of files whose ``key`` ranges overlap (``overlapping_pairs``).

    A lookup must open every file whose range contains its key, so overlaps indicate that a date needs compaction.
    Ranges that only share an endpoint do not overlap. A sweep line counts the pairs without enumerating them.
    """
    date_col = table.date_column
    file_ranges = (
        table.read()
        .groupBy(date_col, "_metadata.file_path")
        .agg(F.min(key).alias("low"), F.max(key).alias("high"))
    )
    flagged_ranges = file_ranges.withColumn("spans", F.expr("if(low < high, 1, 0)"))
    endpoints = flagged_ranges.selectExpr(
        date_col,
        "stack(2, low, spans, true, high, -spans, false) AS (place, change, starts)",
    )
    sweep_window = (
        Window.partitionBy(date_col)
        .orderBy("place", "change")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_starts = endpoints.withColumn(
        "open_ranges", F.zeroifnull(F.sum("change").over(sweep_window))
    ).filter("starts")
    return range_starts.groupBy(date_col).agg(
        F.count("*").alias("files"), F.sum("open_ranges").alias("overlapping_pairs")
    )
