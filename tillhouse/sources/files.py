"""Read source text files in place and validate each file before loading.

Large files are read in parallel as splits. File-level information (header, line numbers and bad line count)
is derived from one summary row per split, so the lines themselves are never shuffled.

A leading byte-order mark is excluded from a file's first line. Multi-part files are supported; see ``parts``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.errors import InvalidInputError
from tillhouse.filesystem import FileSystem
from tillhouse.functions.dates import parse_file_business_date
from tillhouse.functions.text import is_blank
from tillhouse.operators.skew import stage_summary
from tillhouse.scratch import ScratchDir
from tillhouse.session import create_local_df
from tillhouse.sources.layout import ACCEPTED, QUOTING_ERROR, HIDDEN, REFUSED, Feed
from tillhouse.sources.parts import (
    NAMES,
    hash_file_name,
    extract_folder_digest,
    decode_line_and_name,
)

Paths = str | Sequence[str]
SPLIT_KEY_COLUMNS = ["path", "offset"]

# Approximate total input size per micro-batch, which limits each batch to a few thousand tasks.
BATCH_BYTES = 256 * 2**30


@dataclass(frozen=True)
class FileValidationResult:
    """Validation results for a feed's files. Readable only while the backing scratch directory exists."""

    feed: Feed
    _lines: DataFrame
    _splits: DataFrame

    def files(self) -> DataFrame:
        """Return ``uri``, ``good_lines``, ``bad_lines`` and ``status`` for each file."""
        return self._splits.filter("opens_file").select(
            "uri", "good_lines", "bad_lines", "status"
        )

    def bad_lines(self) -> DataFrame:
        """Return ``uri``, ``line_no``, ``reason`` and ``line`` for each bad line, including those in accepted files."""
        line_no = F.col("line_shift") + F.col("seq")
        invalid_df = self._data_lines(self._splits).filter("fault IS NOT NULL")
        return invalid_df.select(
            "uri", line_no.alias("line_no"), F.col("fault").alias("reason"), "line"
        )

    def records(self, **file_columns: Column) -> DataFrame:
        """Return ``uri`` and ``record`` for valid lines in accepted files, plus ``file_columns`` computed per file."""
        accepted_df = self._splits.filter(F.col("status") == ACCEPTED).withColumns(
            file_columns
        )
        return (
            self._data_lines(accepted_df)
            .filter("fault IS NULL")
            .select("uri", "record", *file_columns)
        )

    def headers(self) -> DataFrame:
        """Return each accepted file's header as ``uri``, ``record`` and ``line`` (set only if invalid as data)."""
        accepted_df = self._splits.filter(F.col("status") == ACCEPTED)
        return (
            self._lines.join(accepted_df, SPLIT_KEY_COLUMNS)
            .filter("seq = header_seq")
            .select("uri", "record", "line")
        )

    def rows(self) -> DataFrame:
        """Return the rows to load into the raw table."""
        return self.feed.layout.to_rows(self.records())

    def require_accepted(self) -> None:
        """Raise ``InvalidInputError`` unless every file was accepted."""
        count, first_uri = (
            self.files()
            .filter(F.col("status") != ACCEPTED)
            .select(F.count("*"), F.min("uri"))
            .first()
        )
        if count:
            raise InvalidInputError(
                f"{count} file(s) of {self.feed.name} cannot be loaded, the first being {first_uri}."
            )

    def _data_lines(self, splits: DataFrame) -> DataFrame:
        return (
            self._lines.filter("filled")
            .join(splits, SPLIT_KEY_COLUMNS)
            .filter("NOT seq <=> header_seq")
        )


def read_files(
    spark: SparkSession, paths: Paths, feed: Feed, scratch: ScratchDir
) -> FileValidationResult:
    """Read and validate ``paths``, which may be files, directories or globs on any storage Spark supports.

    Files whose names start with ``_`` or ``.``, or indicate an incomplete upload, get the status ``hidden``.
    """
    text_df = _scan_text(spark, paths)
    hidden_paths = [
        path
        for pattern in _to_path_list(paths)
        for path in FileSystem(spark, pattern).hidden_files(pattern)
    ]
    listing = [
        *((path, False) for path in text_df.inputFiles()),
        *((path, True) for path in hidden_paths),
    ]
    return validate_lines(with_split_metadata(text_df), feed, scratch, listing)


def register_files(spark: SparkSession, name: str, paths: Paths, feed: Feed) -> None:
    """Create or replace the temporary view ``name`` over the files at ``paths``, without reading or copying them.

    Each query rereads and revalidates the files. The view exposes the valid rows of accepted files with their ``uri``
    and, for dated feeds, ``datadt``. Run ``REFRESH TABLE`` to update the file listing after files change.
    """
    lines = _parse_lines(
        with_split_metadata(_scan_text(spark, paths)), feed, lambda headers: headers
    )
    splits = _summarize_splits(lines, feed, ())
    date_columns = {"datadt": parse_file_business_date("uri")} if feed.dated else {}
    records = FileValidationResult(feed, lines, splits).records(**date_columns)
    feed.layout.unpacked(records, "uri", *date_columns).createOrReplaceTempView(name)


def stream_lines(
    spark: SparkSession, input_dir: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream lines from files arriving in ``input_dir``, in micro-batches of whole files for ``validate_lines``."""
    options = {} if batch_bytes is None else {"maxBytesPerTrigger": batch_bytes}
    return with_split_metadata(
        spark.readStream.options(**options).text(input_dir, recursiveFileLookup=True)
    )


def with_split_metadata(text_df: DataFrame) -> DataFrame:
    """Return each ``line`` of a text scan with the ``path`` and byte ``offset`` of its split."""
    raw_lines = text_df.selectExpr(
        "_metadata.file_path AS path", "_metadata.file_block_start AS offset", "value"
    )
    return raw_lines.select(
        *SPLIT_KEY_COLUMNS, *decode_line_and_name(F.col("value"), F.col("path"))
    )


def validate_lines(
    lines: DataFrame,
    feed: Feed,
    scratch: ScratchDir,
    listing: Sequence[tuple[str, bool]] = (),
) -> FileValidationResult:
    """Parse the output of ``with_split_metadata`` once, stage it in ``scratch`` and validate each file.

    ``listing`` holds ``(path, is_hidden)`` pairs, so that files with no lines also get a status.
    Staging with small Parquet pages lets scans for bad lines and extra fields skip most other lines.
    """
    parsed_df = _parse_lines(
        lines, feed, lambda headers: stage_summary(headers, scratch)
    )
    staged_df = scratch.stage(parsed_df, short_pages=True)
    return FileValidationResult(
        feed,
        staged_df,
        stage_summary(_summarize_splits(staged_df, feed, listing), scratch),
    )


def _to_path_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _scan_text(spark: SparkSession, paths: Paths) -> DataFrame:
    return spark.read.text(_to_path_list(paths), recursiveFileLookup=True)


def _parse_lines(
    lines: DataFrame, feed: Feed, prepare_headers: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    lines = lines.withColumns(
        {"seq": F.monotonically_increasing_id(), "filled": ~is_blank("line")}
    )
    header = feed.layout.read_header(F.col("line"))
    if header is not None:
        lines = lines.join(
            prepare_headers(
                _get_first_lines(lines).select("path", header.alias("header"))
            ),
            "path",
            "left",
        )
    parsed_df = feed.layout.judge(lines).withColumn(
        "fault", F.when(F.col("filled"), F.col("fault"))
    )
    bad_line = F.when(F.isnotnull("fault"), F.col("line")).alias("line")
    return parsed_df.select(
        *SPLIT_KEY_COLUMNS, "name", "seq", "filled", "fault", "record", bad_line
    )


def _get_first_lines(lines: DataFrame) -> DataFrame:
    """Return, for each ``path``, the first non-blank ``line`` of its logical file."""
    first_lines = (
        lines.filter("filled")
        .groupBy(*SPLIT_KEY_COLUMNS)
        .agg(F.min_by("line", "seq").alias("line"))
    )
    keyed_df = first_lines.withColumn("file", _get_file_key(F.col("path")))
    return keyed_df.select(
        "file", "path", F.first("line").over(_file_order_window()).alias("line")
    ).distinct()


def _summarize_splits(
    parsed_df: DataFrame, feed: Feed, listing: Sequence[tuple[str, bool]]
) -> DataFrame:
    splits = (
        parsed_df.select(*SPLIT_KEY_COLUMNS, "name", "seq", "filled", "fault")
        .unionByName(
            create_local_df(
                parsed_df.sparkSession, listing, "path string, hidden boolean"
            ),
            allowMissingColumns=True,
        )
        .groupBy(*SPLIT_KEY_COLUMNS, "name", "hidden")
        .agg(
            F.expr("count(seq) FILTER (WHERE name IS NULL)").alias("lines"),
            F.count_if("filled").alias("filled"),
            F.count("fault").alias("faults"),
            F.min("seq").alias("first_seq"),
            F.expr("min(seq) FILTER (WHERE filled)").alias("first_filled"),
            F.expr("min(seq) FILTER (WHERE fault IS NOT NULL)").alias("first_fault"),
            F.expr(f"min(seq) FILTER (WHERE fault = '{QUOTING_ERROR}')").alias(
                "first_broken"
            ),
        )
        .withColumn(
            "file", F.coalesce(hash_file_name("name"), _get_file_key(F.col("path")))
        )
    )
    running_window = _file_order_window()
    file_window = Window.partitionBy("file")
    contains_header = F.lit(feed.layout.has_header) & (
        F.sum("filled").over(running_window) == F.col("filled")
    )
    numbered_splits = splits.withColumns(
        {
            "header_seq": F.when(contains_header, F.col("first_filled")),
            "line_shift": F.sum("lines").over(running_window)
            - F.expr("lines + first_seq - 1"),
            "opens_file": (F.row_number().over(running_window) == 1)
            & (F.col("file") != NAMES),
        }
    )
    data_line_count = F.sum(F.expr("filled - int(header_seq IS NOT NULL)")).over(
        file_window
    )
    bad_line_count = F.sum(F.expr("faults - if(header_seq = first_fault, 1, 0)")).over(
        file_window
    )
    summary_df = numbered_splits.withColumns(
        {
            "uri": F.coalesce(F.max("name").over(file_window), "file"),
            "good_lines": data_line_count - bad_line_count,
            "bad_lines": bad_line_count,
            "headed": F.count(F.nullif("header_seq", "first_broken")).over(file_window)
            > 0,
        }
    )
    status = (
        F.when(F.col("hidden"), HIDDEN)
        .when(F.lit(feed.layout.needs_header) & ~F.col("headed"), REFUSED)
        .otherwise(feed.status(F.col("uri"), F.col("bad_lines")))
    )
    summary_columns = (
        "uri",
        "header_seq",
        "line_shift",
        "opens_file",
        "good_lines",
        "bad_lines",
    )
    return summary_df.select(
        *SPLIT_KEY_COLUMNS, *summary_columns, status.alias("status")
    )


def _file_order_window() -> WindowSpec:
    window = Window.partitionBy("file").orderBy(F.length("path"), *SPLIT_KEY_COLUMNS)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _get_file_key(path: Column) -> Column:
    """Return the logical file's digest for a part file, else the decoded path (Spark percent-encodes paths)."""
    normalized = F.regexp_replace(path, ":///", ":/")
    return F.coalesce(
        extract_folder_digest(path),
        F.try_url_decode(F.replace(normalized, F.lit("+"), F.lit("%2B"))),
        normalized,
    )
