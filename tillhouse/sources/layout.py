"""Feed configuration and record layouts used by the file readers."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.dates import parse_file_business_date

ACCEPTED = "accepted"
REFUSED = "refused"
BAD_NAME = "bad_name"
HIDDEN = "hidden"
QUOTING_ERROR = "quoting"


class Layout(ABC):
    """A line format with a DDL schema. If ``needs_header`` is set, files without a header are rejected."""

    has_header = False
    needs_header = False

    def __init__(self, schema: str):
        self.ddl = schema

    @property
    def schema(self) -> StructType:
        """The declared schema, parsed from DDL."""
        return StructType.fromDDL(self.ddl)

    def read_header(self, line: Column) -> Column | None:
        """Parse a header line into the ``header`` column used by ``judge``, or return None if it is not needed."""
        return None

    @abstractmethod
    def judge(self, lines: DataFrame) -> DataFrame:
        """Validate each ``line``, adding ``fault`` (the error reason, or null) and ``record`` (the parsed content)."""

    def unpacked(self, records: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Expand ``record`` into top-level columns, followed by ``passthrough_columns``."""
        return records.select("record.*", *passthrough_columns)

    def to_rows(self, records: DataFrame) -> DataFrame:
        """Convert the ``record`` column of all lines being loaded into raw table rows."""
        return self.unpacked(records)


@dataclass(frozen=True)
class Feed:
    """Configuration for a recurring file feed. A ``dated`` feed's file names end in their business date.

    Files that exceed ``max_bad_lines`` are rejected; None disables the limit.
    """

    name: str
    layout: Layout
    max_bad_lines: int | None = 0
    dated: bool = False

    def status(self, uri: Column, bad_line_count: Column) -> Column:
        """Return a file's status: ``ACCEPTED``, ``REFUSED`` (too many bad lines) or ``BAD_NAME`` (no date in name)."""
        content_status = F.when(
            bad_line_count > F.lit(self.max_bad_lines), REFUSED
        ).otherwise(ACCEPTED)
        return (
            F.when(parse_file_business_date(uri).isNull(), BAD_NAME).otherwise(
                content_status
            )
            if self.dated
            else content_status
        )


def column_names(
    extra_fields: Iterable[str], declared_names: Collection[str]
) -> list[str]:
    """Sanitize extra field names into column names of ASCII word characters that are case-insensitively unique."""
    used_names = {name.lower() for name in declared_names}
    names = []
    for field in extra_fields:
        name = re.sub(r"\W", "_", field, flags=re.ASCII) or "unnamed"
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names.append(name)
    return names
