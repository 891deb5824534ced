"""Text files archived as a table of ``uri``, ``line_no`` and ``line``.

An archive can be validated in place or restored to files for a loader to read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import is_blank
from tillhouse.operators.joins import lookup
from tillhouse.scratch import stage
from tillhouse.sources.layout import Layout
from tillhouse.sources.parts import (
    FOLDER,
    NAMES,
    escape_line,
    hash_file_name,
    encode_name_entry,
)


def restore_files(archive: DataFrame, folder: str) -> str:
    """Append the archived files to ``folder`` in the format defined by ``parts``, and return ``folder``."""
    lines = archive.repartitionByRange("uri", "line_no").select(
        hash_file_name("uri"), "line_no", escape_line("line")
    )
    name_entries = (
        archive.select("uri")
        .distinct()
        .select(F.lit(NAMES), F.lit(0), encode_name_entry("uri"))
    )
    sorted_lines = (
        lines.union(name_entries)
        .toDF(FOLDER, "line_no", "line")
        .sortWithinPartitions(FOLDER, "line_no")
    )
    sorted_lines.drop("line_no").write.mode("append").partitionBy(FOLDER).text(folder)
    return folder


def filter_non_blank_lines(archive: DataFrame) -> DataFrame:
    """Return the archive's non-blank lines."""
    return archive.filter(~is_blank("line"))


def extract_file_headers(archive: DataFrame, header: Column | None = None) -> DataFrame:
    """Return the first non-blank line number (``header_no``) per ``uri`` and, optionally, its parsed ``header``.

    The result is staged so that Spark has size statistics when deciding whether to broadcast it.
    """
    first_lines = filter_non_blank_lines(archive).groupBy("uri")
    first_lines = first_lines.agg(
        F.min("line_no").alias("header_no"), F.min_by("line", "line_no").alias("line")
    )
    return stage(
        (
            first_lines if header is None else first_lines.withColumn("header", header)
        ).drop("line")
    )


def get_data_lines(archive: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the non-blank lines after each file's header, with the columns from ``extract_file_headers``."""
    return lookup(
        filter_non_blank_lines(archive),
        headers,
        ["uri"],
        "inner",
        F.expr("line_no > header_no"),
    )


def validate_archive(archive: DataFrame, layout: Layout) -> DataFrame:
    """Parse and validate each data line, returning ``uri``, ``line_no``, ``line``, ``record`` and ``fault``."""
    if layout.has_header:
        lines = get_data_lines(
            archive, extract_file_headers(archive, layout.read_header(F.col("line")))
        )
    else:
        lines = filter_non_blank_lines(archive)
    return layout.judge(lines).select(
        "uri", "line_no", "line", "record", F.explode(F.array("fault")).alias("fault")
    )
