"""Strict JSON Lines parsing, with one object per line.

Lines are parsed into Spark's ``variant`` type, which preserves each value's source type. Spark's JSON reader
would coerce numbers in string fields to strings and ignore trailing content after the first object.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from tillhouse.functions.numbers import is_finite
from tillhouse.operators.reshape import with_column_once
from tillhouse.sources.layout import Layout

EXTRA_FIELDS_COLUMN = "added_members"

# These can only be set per session. Allow duplicate keys (the last value is kept) and disable variant
# shredding, because shredding into typed Parquet columns converts some integers to decimals.
VARIANT_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.variant.inferShreddingSchema": "false",
}


def parse_objects(lines: DataFrame, output_column: str) -> DataFrame:
    """Parse each ``line`` into the variant ``output_column``, or null unless it is exactly one JSON object.

    The parser stops after one value, so each line is wrapped in an array with its own hash as a sentinel.
    The sentinel is the second and last element only if the object has no trailing content. Applies
    ``VARIANT_SETTINGS`` to the session.
    """
    for setting, value in VARIANT_SETTINGS.items():
        lines.sparkSession.conf.set(setting, value)
    sentinel = F.xxhash64("line")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "line", F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    payload = F.get("_sealed", 0)
    trailer = F.get("_sealed", 1)
    is_single_object = (
        (F.size("_sealed") == 2)
        & (trailer.try_cast("bigint") == sentinel)
        & F.rlike("line", F.lit(r"\A\s*\{"))
    )
    parsed_df = with_column_once(lines, "_sealed", wrapped.try_cast("array<variant>"))
    return with_column_once(
        parsed_df, output_column, F.when(is_single_object, payload)
    ).drop("_sealed")


def has_type(value: Column, expected_type: DataType) -> Column:
    """Check whether a variant is missing, null or of ``expected_type``. Extra fields are ignored."""
    if isinstance(expected_type, ArrayType):
        elements = value.try_cast("array<variant>")
        type_matches = F.forall(
            elements, lambda element: has_type(element, expected_type.elementType)
        )
    elif isinstance(expected_type, StructType):
        fields = value.try_cast(
            StructType(
                [StructField(name, VariantType()) for name in expected_type.names]
            )
        )
        type_matches = F.forall(
            F.array(fields), lambda record: _has_valid_fields(record, expected_type)
        )
    else:
        type_matches = _infer_scalar_type(value) == expected_type.simpleString().upper()
    return type_matches.eqNullSafe(True) | value.isNull() | F.is_variant_null(value)


def extract_scalar(value: Column, type_name: str) -> Column:
    """Cast a variant to ``type_name`` if its source type matches, else null. Any finite number matches double."""
    source_type = _infer_scalar_type(value)
    converted = value.try_cast(type_name)
    if type_name == "double":
        return F.when(
            source_type.rlike("BIGINT|DECIMAL|DOUBLE") & is_finite(converted), converted
        )
    return F.when(source_type == type_name.upper(), converted)


def cast_variant(value: Column, target_type: DataType) -> Column:
    """Cast a variant validated by ``has_type``, keeping each object's extra fields in its ``added_members`` map."""
    if isinstance(target_type, ArrayType):
        return F.transform(
            value.cast("array<variant>"),
            lambda element: cast_variant(element, target_type.elementType),
        )
    if not isinstance(target_type, StructType):
        return value.cast(target_type)

    def build_struct(fields: Column) -> Column:
        declared_fields = [
            cast_variant(fields[field.name], field.dataType).alias(field.name)
            for field in target_type
        ]
        extra_fields = F.map_filter(
            fields, lambda name, _: ~name.isin(target_type.names)
        )
        return F.when(
            fields.isNotNull(),
            F.struct(*declared_fields, extra_fields.alias(EXTRA_FIELDS_COLUMN)),
        )

    return F.transform(F.array(value.cast("map<string, variant>")), build_struct)[0]


class JsonLines(Layout):
    """JSON Lines layout that enforces the types of declared fields.

    Extra fields are stored as variants keyed by name, preserving their source nesting and types. The table schema
    is therefore independent of the number and depth of extra fields.
    """

    def judge(self, lines: DataFrame) -> DataFrame:
        record = F.col("record")
        error_reason = F.when(record.isNull(), "syntax").when(
            ~has_type(record, self.schema), "type"
        )
        return parse_objects(lines, "record").withColumn("fault", error_reason)

    def unpacked(self, records: DataFrame, *passthrough_columns: str) -> DataFrame:
        return records.select(
            F.inline(F.array(cast_variant(F.col("record"), self.schema))),
            *passthrough_columns,
        )


def _has_valid_fields(record: Column, schema: StructType) -> Column:
    return reduce(
        and_,
        (has_type(record[field.name], field.dataType) for field in schema),
        record.isNotNull(),
    )


def _infer_scalar_type(value: Column) -> Column:
    """Return a scalar variant's type name, or null for arrays and objects, whose schemas can be arbitrarily large."""
    is_scalar = (
        value.try_cast("array<variant>").isNull() & value.try_cast("struct<>").isNull()
    )
    return F.when(is_scalar, F.schema_of_variant(value))
