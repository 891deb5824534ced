"""Strict CSV parsing, one record per line.

Spark's CSV reader repairs malformed quotes, accepts numbers such as ``NaN`` or ``1d``, validates only the
columns a query uses, and applies one file's header to all files. That is too permissive for loads that must
reject invalid files, so files are read as text, then split and cast by the expressions in this module.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from tillhouse.functions.text import matches
from tillhouse.functions.values import (
    STORED_TYPES,
    first_compatible_type,
    compatible_type_mask,
    parse_value,
)
from tillhouse.operators.reshape import with_column_once
from tillhouse.operators.skew import stage_summary
from tillhouse.scratch import ScratchDir
from tillhouse.sources.layout import QUOTING_ERROR, Layout


def split_fields(line: Column, delimiter: str = ",") -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    if len(delimiter) != 1 or delimiter in '"\r\n':
        raise ValueError(
            f"{delimiter!r} is not a single character that can separate fields."
        )
    delimiter_pattern = (
        delimiter if delimiter in ",;\t" else f"\\x{{{ord(delimiter):x}}}"
    )
    # Possessive quantifiers prevent backtracking and stack overflows on long fields.
    field_pattern = f'"[^"]*+(?:""[^"]*+)*+"|(?!")[^{delimiter_pattern}]*+'
    extracted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(delimiter)), F.lit(f"({field_pattern}){delimiter_pattern}")
    )
    is_well_formed = matches(
        line, f"(?:{field_pattern})(?:{delimiter_pattern}(?:{field_pattern}))*+"
    )
    return F.when(~line.contains('"'), F.split(line, delimiter_pattern)).when(
        is_well_formed, extracted_fields
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled ones. An unquoted empty field becomes null."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).when(field != "", field)


class PositionalCsv(Layout):
    """CSV layout that maps fields to the schema by position. A header is skipped without validation.

    With ``keep_line``, each row also includes its raw source ``line``.
    """

    def __init__(
        self,
        schema: str,
        has_header: bool = False,
        delimiter: str = ",",
        keep_line: bool = False,
    ):
        super().__init__(schema)
        self.has_header = has_header
        self.delimiter = delimiter
        self.keep_line = keep_line

    def judge(self, lines: DataFrame) -> DataFrame:
        field_indices = {name: index for index, name in enumerate(self.schema.names)}
        return _parse_fields(
            self,
            lines,
            len(field_indices),
            field_indices,
            *([F.col("line")] if self.keep_line else []),
        )

    def header(self) -> str:
        """Return the header line for the schema."""
        return self.delimiter.join(self.schema.names)

    def can_write(self) -> Column:
        """Check that a row can be serialized: no string has a line break, and no date is outside years 1 to 9999."""
        line_break_checks = [
            F.col(field.name).rlike(r"[\r\n]")
            for field in self.schema
            if field.dataType == StringType()
        ]
        invalid_date_checks = [
            ~F.year(field.name).between(1, date.max.year)
            for field in self.schema
            if field.dataType == DateType()
        ]
        return ~F.array_contains(
            F.array(F.lit(False), *line_break_checks, *invalid_date_checks), True
        ).eqNullSafe(True)

    def write_line(self) -> Column:
        """Serialize a row as a CSV line, quoting only values that are empty or contain a quote or the delimiter."""

        def quote_if_needed(text: Column) -> Column:
            quoted = F.concat(
                F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
            )
            return F.when(
                (text == "") | text.contains('"') | text.contains(self.delimiter),
                quoted,
            ).otherwise(text)

        fields = [
            quote_if_needed(F.col(name).cast("string")) for name in self.schema.names
        ]
        return F.array_join(F.array(*fields), self.delimiter, "")


class NamedCsv(Layout):
    """CSV layout that maps fields by exact name using each file's header. Duplicate names use the last occurrence.

    A file may reorder or omit schema fields. Any extra fields are stored by name in the ``added_fields`` map.
    Each is a variant whose type is inferred from all values of that field. Times of day remain strings.
    """

    has_header = True

    def __init__(self, schema: str, delimiter: str = ","):
        super().__init__(schema)
        self.delimiter = delimiter

    def read_header(self, line: Column) -> Column:
        schema_names = self.schema.names

        def build_header_struct(names: Column) -> Column:
            def find_last_index(name: Column) -> Column:
                return (
                    F.size(names)
                    - F.nullif(F.array_position(F.reverse(names), name), F.lit(0))
                ).cast("int")

            added_names = F.array_except(names, F.lit(schema_names))
            return F.struct(
                F.array_size(names).alias("width"),
                F.transform(F.lit(schema_names), find_last_index).alias("places"),
                added_names.alias("added_names"),
                F.transform(added_names, find_last_index).alias("added_places"),
            )

        def resolve_column_name(field: Column, index: Column) -> Column:
            return F.coalesce(
                F.nullif(unquote(field), F.lit("")),
                F.format_string("column_%d", index + 1),
            )

        return F.transform(
            F.array(
                F.transform(split_fields(line, self.delimiter), resolve_column_name)
            ),
            build_header_struct,
        )[0]

    def judge(self, lines: DataFrame) -> DataFrame:
        field_indices = {
            name: F.get("header.places", index)
            for index, name in enumerate(self.schema.names)
        }
        added_values = F.transform(
            "header.added_places", lambda index: unquote(F.get("_fields", index))
        )
        added_fields = F.map_from_arrays("header.added_names", added_values).alias(
            "added_fields"
        )
        # Parquet supports predicate pushdown on a numeric column, but not on the size of a map.
        names_hash = F.when(
            F.size("header.added_names") > 0, F.xxhash64("header.added_names")
        ).alias("_names")
        return _parse_fields(
            self, lines, F.col("header.width"), field_indices, added_fields, names_hash
        )

    def unpacked(self, records: DataFrame, *passthrough_cols: str) -> DataFrame:
        return super().unpacked(records, *passthrough_cols).drop("_names")

    def to_rows(self, records: DataFrame) -> DataFrame:
        """Cast added fields to types inferred only from rows that have them, joined once per list of added names."""
        df = super().unpacked(records)
        with_added_fields = df.filter(F.isnotnull("_names"))
        grouped_values = with_added_fields.select(
            "_names", F.posexplode("added_fields")
        ).groupBy("_names", "pos", "key")
        type_masks = grouped_values.agg(
            F.bit_and(compatible_type_mask(F.col("value"), STORED_TYPES)).alias(
                "fitting"
            )
        )
        inferred_type = first_compatible_type(
            F.bit_and("fitting").over(Window.partitionBy("key")), STORED_TYPES
        )
        ordered_types = F.sort_array(F.collect_list(F.struct("pos", "type")))["type"]
        types = (
            type_masks.withColumn("type", inferred_type)
            .groupBy("_names")
            .agg(ordered_types.alias("_types"))
        )
        types = stage_summary(types, ScratchDir(records.sparkSession))

        def parse_as_variant(text: Column, type_name: Column) -> Column:
            parsed_by_type = {
                name: parse_value(text, name).cast("variant")
                for name in (*STORED_TYPES, "string")
            }
            return F.coalesce(
                *(
                    F.when(type_name == name, value)
                    for name, value in parsed_by_type.items()
                )
            )

        values = F.zip_with(
            F.map_values("added_fields"),
            F.coalesce("_types", F.array()),
            parse_as_variant,
        )
        added_fields = F.map_from_arrays(F.map_keys("added_fields"), values).alias(
            "added_fields"
        )
        return df.join(types, "_names", "left").select(*self.schema.names, added_fields)


class SchemalessCsv(Layout):
    """CSV layout with no predefined schema. Each record holds its string ``fields`` and its header's ``layout`` id."""

    has_header = needs_header = True

    def __init__(self, delimiter: str = ","):
        super().__init__("fields array<string>, layout string")
        self.delimiter = delimiter

    def read_header(self, line: Column) -> Column:
        layout_id = F.concat(F.lit("layout_"), F.left(F.sha2(line, 256), F.lit(24)))
        field_count = F.array_size(split_fields(line, self.delimiter))
        return F.struct(
            line.alias("text"), field_count.alias("width"), layout_id.alias("layout")
        )

    def judge(self, lines: DataFrame) -> DataFrame:
        split_lines = with_column_once(
            lines, "_fields", split_fields(F.col("line"), self.delimiter)
        )
        error = _detect_structure_error(F.col("header.width")).when(
            F.col("line") == F.col("header.text"), "repeated_header"
        )
        record = F.struct(
            F.transform("_fields", unquote).alias("fields"), "header.layout"
        )
        return split_lines.select(
            *lines.columns, error.alias("fault"), record.alias("record")
        )


def _detect_structure_error(field_count: Column | int) -> Column:
    has_expected_count = F.array_size("_fields") == field_count
    return F.when(has_expected_count.isNull(), QUOTING_ERROR).when(
        ~has_expected_count, "field_count"
    )


def _parse_fields(
    layout: PositionalCsv | NamedCsv,
    lines: DataFrame,
    field_count: Column | int,
    field_indices: dict[str, Column | int],
    *extra_cols: Column,
) -> DataFrame:
    """Split, unquote and cast the fields in three steps, so that each is evaluated once per line."""
    types = {field.name: field.dataType.simpleString() for field in layout.schema}
    raw_values = {name: F.col(f"_text_{name}") for name in types}
    split_lines = with_column_once(
        lines, "_fields", split_fields(F.col("line"), layout.delimiter)
    )
    unquoted = split_lines.withColumns(
        {
            f"_text_{name}": unquote(F.get("_fields", field_indices[name]))
            for name in types
        }
    )
    parsed = unquoted.withColumns(
        {f"_value_{name}": parse_value(raw_values[name], types[name]) for name in types}
    )

    type_mismatches = [
        F.isnull(f"_value_{name}") & (raw_values[name] != "")
        for name in types
        if types[name] != "string"
    ]
    error = _detect_structure_error(field_count)
    for mismatch in type_mismatches:
        error = error.when(mismatch, "type")
    record = F.struct(
        *(F.col(f"_value_{name}").alias(name) for name in types), *extra_cols
    )
    return parsed.select(*lines.columns, error.alias("fault"), record.alias("record"))
