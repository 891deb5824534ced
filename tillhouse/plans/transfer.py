"""Export and import the customer archive as delimited text, for exchange with other systems."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.plans.landing import land_feed
from tillhouse.session import run_concurrently
from tillhouse.sources.csv import PositionalCsv
from tillhouse.sources.feeds import CUSTOMER_FIELDS
from tillhouse.sources.files import Paths
from tillhouse.sources.layout import Feed
from tillhouse.tables.namespace import Namespace
from tillhouse.tables.table import Table, TableSpec

ARCHIVE_FIELDS = f"{CUSTOMER_FIELDS}, datadt date, arrived date"
EXPORT = "customer_archive_export"
IMPORT = "customer_archive_import"
EXPORT_QUARANTINE = TableSpec(
    "customer_archive_quarantine",
    comment="Extract rows that a line of text cannot hold",
)

# Spark's CSV writer receives preformatted lines in a single column whose name is the header line of each file.
# It must not quote or trim them, and its separator is set to a character that never occurs in a line.
VERBATIM_CSV_OPTIONS = (
    ("header", "true"),
    ("sep", "\\r"),
    ("quote", ""),
    ("escapeQuotes", "false"),
    ("ignoreLeadingWhiteSpace", "false"),
    ("ignoreTrailingWhiteSpace", "false"),
)


def export_extracts(namespace: Namespace, extracts: DataFrame, delimiter: str) -> str:
    """Overwrite the exported files, partitioned by business date, and return their location.

    Rows that cannot be serialized as a delimited line are quarantined. A failed export leaves existing files intact.
    """
    layout = PositionalCsv(ARCHIVE_FIELDS, has_header=True, delimiter=delimiter)
    export_table = namespace.table(
        TableSpec(
            EXPORT,
            partition_by=("datadt",),
            file_format="csv",
            options=VERBATIM_CSV_OPTIONS,
        )
    )
    lines = extracts.filter(layout.can_write()).select(
        layout.write_line().alias(layout.header()), "datadt"
    )
    run_concurrently(
        namespace.spark,
        lambda: export_table.replace(lines),
        lambda: namespace.table(EXPORT_QUARANTINE).replace(
            extracts.filter(~layout.can_write())
        ),
    )
    return export_table.location()


def import_extracts(
    raw: Namespace, paths: Paths, delimiter: str, clock: datetime
) -> Table:
    """Overwrite the import table from exported files, keeping each row's raw ``line``. Fails on any malformed line."""
    layout = PositionalCsv(
        ARCHIVE_FIELDS, has_header=True, delimiter=delimiter, keep_line=True
    )
    return land_feed(raw, Feed(IMPORT, layout), paths, clock, strict=True)
