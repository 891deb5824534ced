"""Align a batch's columns to a table schema without silent type coercion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    NullType,
    StructType,
)

from tillhouse.errors import SchemaMismatchError

# Number of decimal digits in each integer type's maximum value.
INTEGER_DIGITS = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}


def is_lossless_cast(source: DataType, target: DataType) -> bool:
    """Check whether every value of type ``source`` can be cast to ``target`` without loss."""
    if source.simpleString() == target.simpleString() or isinstance(source, NullType):
        return True
    digits = INTEGER_DIGITS.get(source.simpleString())
    if isinstance(target, DecimalType):
        source = DecimalType(digits, 0) if digits else source
        return (
            isinstance(source, DecimalType)
            and source.scale <= target.scale
            and source.precision - source.scale <= target.precision - target.scale
        )
    if digits:
        return digits <= INTEGER_DIGITS.get(target.simpleString(), 0)
    return isinstance(source, FloatType) and isinstance(target, DoubleType)


def align_to_schema(
    df: DataFrame, schema: StructType, by_name: bool = True
) -> DataFrame:
    """Return ``df`` with the column names, order and types of ``schema``.

    Raises ``SchemaMismatchError`` before reading any data if a column is missing, is unexpected or requires
    a cast other than type widening.
    """
    if len(df.columns) != len(schema) or (
        by_name and set(df.columns) != set(schema.names)
    ):
        raise SchemaMismatchError(
            f"The batch has the columns {df.columns}, the table {schema.names}."
        )
    aligned_df = df.select(*schema.names) if by_name else df.toDF(*schema.names)
    casts = {}
    for source_field, target_field in zip(aligned_df.schema, schema, strict=True):
        if not is_lossless_cast(source_field.dataType, target_field.dataType):
            type_names = (
                source_field.dataType.simpleString(),
                target_field.dataType.simpleString(),
            )
            raise SchemaMismatchError(
                f"Column {target_field.name} is {type_names[0]} in the batch and {type_names[1]} in the table."
            )
        if source_field.dataType != target_field.dataType:
            casts[target_field.name] = F.col(target_field.name).cast(
                target_field.dataType
            )
    return aligned_df.withColumns(casts)


def map_insert_columns(
    df: DataFrame, columns: Sequence[str], schema: StructType
) -> DataFrame:
    """Rename the columns of ``df`` to ``columns`` by position and add the remaining ``schema`` columns as nulls.

    Raises ``SchemaMismatchError`` if ``columns`` has unknown or duplicate names, or the column counts differ.
    """
    if len(set(columns) & set(schema.names)) != len(columns):
        raise SchemaMismatchError(
            f"{list(columns)} are not distinct columns of a table that has {schema.names}."
        )
    if len(columns) != len(df.columns):
        raise SchemaMismatchError(
            f"The batch has {len(df.columns)} columns for the list {list(columns)}."
        )
    return df.toDF(*columns).withColumns(
        {name: F.lit(None) for name in schema.names if name not in columns}
    )
