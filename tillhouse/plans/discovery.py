"""Land CSV files with no declared schema, inferring one typed table per distinct header.

A ``<feed>_columns`` catalog table lists each table's header, its fields, and their stored names and types.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from datetime import datetime
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.functions.values import STORED_TYPES, inferred_type, parse_value
from tillhouse.operators.reshape import union_all
from tillhouse.plans.landing import log_validation_results
from tillhouse.scratch import ScratchDir
from tillhouse.session import create_local_df, run_concurrently
from tillhouse.sources.csv import SchemalessCsv
from tillhouse.sources.files import Paths, read_files
from tillhouse.sources.layout import Feed, column_names
from tillhouse.tables.namespace import Namespace

CATALOG_SCHEMA = "table_name string, header string, column_no int, column_name string, stored_name string, stored_type string"
VALUE_TYPES = (*STORED_TYPES, "string")
MAX_CONCURRENT_TABLES = 8


def land_undeclared_feeds(
    raw: Namespace,
    locations: Mapping[str, Paths],
    clock: datetime,
    delimiter: str = ",",
) -> None:
    """Land each named feed, overwriting one table per layout found at its location.

    Each column gets the narrowest type that fits all its values. Files without a readable header are rejected.
    Malformed lines and repeated headers are skipped and logged, and the rest of the file is loaded.
    """
    layout = SchemalessCsv(delimiter)
    feeds = {
        Feed(name, layout, max_bad_lines=None): paths
        for name, paths in locations.items()
    }
    run_concurrently(
        raw.spark,
        *(partial(_land, raw, feed, paths, clock) for feed, paths in feeds.items()),
    )


def profile_layouts(raw: Namespace, feed_name: str) -> DataFrame:
    """Profile each column of a feed's tables: row, non-null and distinct counts, and the maximum value by type."""
    catalog_df = raw.table(f"{feed_name}_columns").read()
    key_cols = ["table_name", "column_no"]
    cell_schema = ", ".join(
        [
            "table_name string",
            "column_no int",
            *(f"{name} {name}" for name in VALUE_TYPES),
        ]
    )
    table_names = [
        name for (name,) in catalog_df.select("table_name").distinct().collect()
    ]
    cells = union_all(
        [
            create_local_df(raw.spark, [], cell_schema),
            *(_unpivot_values(raw, name) for name in table_names),
        ]
    )
    has_value = F.greatest(*map(F.isnotnull, VALUE_TYPES))
    count_metrics = {
        "row_count": F.sum("count"),
        "value_count": F.sum(F.when(has_value, F.col("count"))),
        "distinct_count": F.count_if(has_value),
    }
    metrics = count_metrics | {f"max_{name}": F.max(name) for name in VALUE_TYPES}
    value_counts = cells.groupBy(*key_cols, *VALUE_TYPES).count()
    stats_df = value_counts.groupBy(*key_cols).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    profile_df = catalog_df.join(stats_df, key_cols, "left").fillna(
        0, list(count_metrics)
    )
    return profile_df.select(
        "header", "column_no", "column_name", "stored_type", *metrics
    )


def _land(raw: Namespace, feed: Feed, paths: Paths, clock: datetime) -> None:
    with ScratchDir(raw.spark) as scratch:
        validation_result = read_files(raw.spark, paths, feed, scratch)
        records = scratch.stage_by(validation_result.rows(), "layout")
        raw_values = records.select("layout", F.posexplode("fields"))
        types = raw_values.groupBy("layout", "pos").agg(
            inferred_type(F.col("col"), STORED_TYPES).alias("type")
        )
        headers = validation_result.headers().select("record.*", "line").distinct()
        fields = headers.select(
            "layout", "line", F.posexplode("fields").alias("pos", "name")
        )
        fields_by_layout = defaultdict(list)
        for field in (
            fields.join(types, ["layout", "pos"], "left")
            .fillna("string", ["type"])
            .orderBy("pos")
            .collect()
        ):
            fields_by_layout[field.layout].append(field)

        def write_layout_table(layout: str, fields: list[Row]) -> list[tuple]:
            table_name = f"{feed.name}_{layout}"
            names = column_names(
                [field.name or f"column_{field.pos + 1}" for field in fields], ()
            )
            typed_cols = [
                parse_value(F.get("fields", field.pos), field.type) for field in fields
            ]
            raw.table(table_name).replace(
                records.filter(F.col("layout") == layout)
                .select(*typed_cols)
                .toDF(*names)
            )
            return [
                (
                    table_name,
                    field.line,
                    field.pos + 1,
                    field.name or None,
                    name,
                    field.type,
                )
                for field, name in zip(fields, names, strict=True)
            ]

        catalog_rows = []
        for batch in batched(fields_by_layout.items(), MAX_CONCURRENT_TABLES):
            for table_columns in run_concurrently(
                raw.spark, *(partial(write_layout_table, *layout) for layout in batch)
            ):
                catalog_rows += table_columns
        raw.table(f"{feed.name}_columns").replace(
            create_local_df(raw.spark, catalog_rows, CATALOG_SCHEMA)
        )
        log_validation_results(raw, validation_result, clock)


def _unpivot_values(raw: Namespace, table_name: str) -> DataFrame:
    """Unpivot a table to one row per cell, placing each value in the column named after its type."""
    df = raw.table(table_name).read()
    cells = [
        F.struct(
            F.lit(column_no).alias("column_no"),
            *(
                (df[column] if name == dtype else F.lit(None).cast(name)).alias(name)
                for name in VALUE_TYPES
            ),
        )
        for column_no, (column, dtype) in enumerate(df.dtypes, 1)
    ]
    return df.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*cells)))
