"""Two-step loading that stages data as text before casting, so a failed cast rejects one row instead of its file."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.casts import cast_columns, uncastable_columns
from tillhouse.operators.reshape import with_column_once
from tillhouse.session import run_concurrently
from tillhouse.sources.archive import validate_archive
from tillhouse.sources.csv import NamedCsv
from tillhouse.tables.namespace import Namespace


class TextToTypedLoad:
    """Loader for the ``<name>_text``, ``<name>_unstaged``, ``<name>_typed`` and ``<name>_misfits`` tables."""

    def __init__(self, raw: Namespace, name: str):
        self._spark = raw.spark
        self.text = raw.table(f"{name}_text")
        self.unstaged = raw.table(f"{name}_unstaged")
        self.typed = raw.table(f"{name}_typed")
        self.misfits = raw.table(f"{name}_misfits")

    def stage(self, archive: DataFrame, fields: Sequence[str]) -> None:
        """Overwrite the text table with ``fields`` from archived CSV files. Malformed lines go to ``unstaged``."""
        lines = validate_archive(
            archive, NamedCsv(", ".join(f"{name} string" for name in fields))
        )
        text_df = lines.filter("fault IS NULL").select(
            "uri", "line_no", *(f"record.{name}" for name in fields)
        )
        malformed_df = lines.filter("fault IS NOT NULL").select(
            "uri", "line_no", F.col("fault").alias("reason"), "line"
        )
        run_concurrently(
            self._spark,
            lambda: self.text.replace(text_df),
            lambda: self.unstaged.replace(malformed_df),
        )

    def convert(self, column_types: Mapping[str, str]) -> None:
        """Rebuild the typed table from staged text. Uncastable rows go to ``misfits`` as text, with ``bad_columns``."""
        text_df = self.text.read()
        validated_df = with_column_once(
            text_df, "bad_columns", uncastable_columns(text_df, column_types)
        )
        valid_df = validated_df.filter("bad_columns IS NULL").drop("bad_columns")
        run_concurrently(
            self._spark,
            lambda: self.typed.replace(
                cast_columns(valid_df, column_types, strict=False)
            ),
            lambda: self.misfits.replace(
                validated_df.filter("bad_columns IS NOT NULL")
            ),
        )
