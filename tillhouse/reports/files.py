"""Pre-load audits and profiles of pending files. All reports except ``waiting_customers`` take a line archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.cleansing.customers import curated_extract
from tillhouse.functions.values import inferred_type
from tillhouse.operators.reshape import union_all, with_column_once
from tillhouse.scratch import ScratchDir
from tillhouse.sources.archive import (
    extract_file_headers,
    filter_non_blank_lines,
    validate_archive,
    get_data_lines,
)
from tillhouse.sources.csv import split_fields, unquote
from tillhouse.sources.json import parse_objects
from tillhouse.sources.layout import Feed


def waiting_customers(pending_extracts: DataFrame) -> DataFrame:
    """Count rows and customers per business date and profession in an inbox view created by ``register_files``."""
    grouped = curated_extract(pending_extracts).groupBy("datadt", "profession")
    return grouped.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("custno").alias("customer_count"),
    )


def audit_files(archive: DataFrame, feed: Feed) -> DataFrame:
    """Report each file's valid and malformed line counts, first malformed line and validation status."""
    validated_lines = validate_archive(archive, feed.layout).select(
        "uri", "line_no", "fault"
    )
    all_files = archive.select("uri").distinct()
    counts = (
        union_all([validated_lines, all_files])
        .groupBy("uri")
        .agg(
            (F.count("line_no") - F.count("fault")).alias("good_lines"),
            F.count("fault").alias("bad_lines"),
            F.expr("min(line_no) FILTER (WHERE fault IS NOT NULL)").alias(
                "first_bad_line"
            ),
        )
    )
    return counts.withColumn("status", feed.status(F.col("uri"), F.col("bad_lines")))


def bad_lines(archive: DataFrame, feed: Feed) -> DataFrame:
    """Return every malformed line with its file URI, line number and failure ``reason``."""
    malformed_lines = validate_archive(archive, feed.layout).filter("fault IS NOT NULL")
    return malformed_lines.select(
        "uri", "line_no", F.col("fault").alias("reason"), "line"
    )


def profile_csv_columns(archive: DataFrame) -> DataFrame:
    """Profile each column of each CSV file: name, inferred type, and non-empty and empty value counts.

    Lines with malformed quoting or a field count different from the header's cannot be mapped to columns
    and are skipped.
    """
    headers = extract_file_headers(archive, split_fields(F.col("line")))
    header_widths = headers.select(
        "uri", "header_no", F.array_size("header").alias("width")
    )
    parsed_lines = with_column_once(
        get_data_lines(archive, header_widths), "fields", split_fields(F.col("line"))
    )
    fields = parsed_lines.filter("array_size(fields) = width").select(
        "uri", F.posexplode("fields")
    )
    text = F.col("text")
    column_stats = (
        with_column_once(fields, "text", F.coalesce(unquote(F.col("col")), F.lit("")))
        .groupBy("uri", "pos")
        .agg(
            inferred_type(text).alias("type"),
            F.count_if(text != "").alias("values"),
            F.count("*").alias("lines"),
        )
    )
    return (
        headers.select("uri", F.posexplode("header"))
        .join(column_stats, ["uri", "pos"], "left")
        .select(
            "uri",
            (F.col("pos") + 1).alias("column_no"),
            F.nullif(unquote(F.col("col")), F.lit("")).alias("column_name"),
            F.coalesce("type", F.lit("string")).alias("inferred_type"),
            F.zeroifnull("values").alias("value_count"),
            F.zeroifnull(F.col("lines") - F.col("values")).alias("empty_count"),
        )
    )


def profile_json_fields(archive: DataFrame) -> DataFrame:
    """Count values and files per JSON ``path`` and value type (``kind``), at any nesting depth.

    Traversal is breadth-first: each pass explodes the objects and arrays found at the previous level.
    """
    spark = archive.sparkSession
    scratch = ScratchDir(spark)
    path = F.when(F.isnull("key"), F.concat("path", F.lit("[]"))).otherwise(
        F.concat_ws(".", "path", "key")
    )
    is_container = F.col("kind").isin("object", "array")
    parents = parse_objects(filter_non_blank_lines(archive), "parent").withColumn(
        "path", F.lit(None).cast("string")
    )
    levels = []
    while not levels or not parents.isEmpty():
        children = parents.lateralJoin(
            spark.tvf.variant_explode(F.col("parent").outer())
        )
        children = children.select(
            "uri",
            path.alias("path"),
            _infer_json_type(F.col("value")).alias("kind"),
            "value",
        )
        levels.append(
            scratch.stage(
                children.select(
                    "uri",
                    "path",
                    "kind",
                    F.when(is_container, F.col("value")).alias("parent"),
                )
            )
        )
        parents = levels[-1].filter(is_container)
    counts_by_file = (
        union_all(level.drop("parent") for level in levels)
        .groupBy("path", "kind", "uri")
        .count()
    )
    return counts_by_file.groupBy("path", "kind").agg(
        F.sum("count").alias("value_count"), F.count("*").alias("file_count")
    )


def _infer_json_type(value: Column) -> Column:
    scalar_types = {
        "STRING": "string",
        "BIGINT": "integer",
        "BOOLEAN": "boolean",
        "VOID": "null",
    }
    type_map = F.create_map(
        *(F.lit(type_name) for pair in scalar_types.items() for type_name in pair)
    )
    return (
        F.when(value.try_cast("struct<>").isNotNull(), "object")
        .when(value.try_cast("array<variant>").isNotNull(), "array")
        .otherwise(
            F.coalesce(
                F.try_element_at(type_map, F.schema_of_variant(value)), F.lit("float")
            )
        )
    )
