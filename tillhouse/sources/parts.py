"""Multi-part files of any name and size, written in parallel and read as single logical files.

A file's parts are stored under ``restored=<file name digest>`` and ordered by part name. The original names are
kept in a manifest under ``restored=names``, so they cannot exceed storage limits or cause Spark to skip the file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDER, NAMES = "restored", "names"

# Readers strip a byte-order mark at the start of a part file, so lines that begin with one are escaped on write.
BYTE_ORDER_MARK, ESCAPE = "\ufeff", "\ufffe"
NAME_ENTRY_PREFIX = f"{ESCAPE}="


def hash_file_name(name: Column | str) -> Column:
    """Return the SHA-224 digest of a file name, used to name the directory of its parts."""
    return F.sha2(name, 224)


def extract_folder_digest(path: Column) -> Column:
    """Return the directory digest for a part file, ``NAMES`` for the manifest, or null for a regular file."""
    return F.nullif(
        F.regexp_extract(path, f"/{FOLDER}=([0-9a-f]{{56}}|{NAMES})/[^/]+$", 1),
        F.lit(""),
    )


def escape_line(line_column: str) -> Column:
    """Escape a leading byte-order mark or escape character before the line is written to a part file."""
    needs_escape = F.col(line_column).startswith(BYTE_ORDER_MARK) | F.col(
        line_column
    ).startswith(ESCAPE)
    return F.when(needs_escape, F.concat(F.lit(ESCAPE), line_column)).otherwise(
        F.col(line_column)
    )


def encode_name_entry(name_column: str) -> Column:
    """Encode a file name as a manifest entry."""
    return F.concat(F.lit(NAME_ENTRY_PREFIX), F.url_encode(name_column))


def decode_line_and_name(text: Column, path: Column) -> list[Column]:
    """Unescape ``text`` into ``line``. A manifest entry decodes to an empty line with its ``name`` set."""
    is_escaped = text.startswith(ESCAPE) & extract_folder_digest(path).isNotNull()
    is_name_entry = is_escaped & text.startswith(NAME_ENTRY_PREFIX)
    line = (
        F.when(is_name_entry, "")
        .when(is_escaped, F.substr(text, F.lit(len(ESCAPE) + 1)))
        .otherwise(text)
    )
    return [
        line.alias("line"),
        F.when(
            is_name_entry,
            F.url_decode(F.substr(text, F.lit(len(NAME_ENTRY_PREFIX) + 1))),
        ).alias("name"),
    ]
