"""Cleansing rules for point-of-sale (POS) transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    HOUR_AND_MINUTE,
    MONTH_DAY_YEAR_PATTERN,
    SECOND,
    parse_month_day_year,
)
from tillhouse.functions.text import fill_default, matches
from tillhouse.operators.reshape import select_except, with_column_once

FEED_COLUMNS = (
    "txnno",
    "txndt",
    "custno",
    "amt",
    "category",
    "product",
    "city",
    "state",
    "spendby",
)

# Default for sales with a null product.
DEFAULT_PRODUCT = "NA"

# A row is late if it arrives more than this many days after its transaction date.
LATE_AFTER_DAYS = 31

# Alternative POS date patterns and their month-day-year replacements. Day-first order is never inferred.
FALLBACK_DATE_FORMATS = {
    "([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})": "$1-$2-$3",
    "([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})": "$2-$3-$1",
    f"({MONTH_DAY_YEAR_PATTERN}) {HOUR_AND_MINUTE}(?:{SECOND})?": "$1",
}


def sale_date() -> Column:
    """Parse ``txndt`` as a date, returning null if it is null or invalid."""
    return parse_month_day_year("txndt")


def has_invalid_date() -> Column:
    """Check whether ``txndt`` is non-null but cannot be parsed as a date."""
    return F.isnotnull("txndt") & sale_date().isNull()


def normalize_date_format() -> Column:
    """Return ``txndt`` as month-day-year if it fully matches one of ``FALLBACK_DATE_FORMATS``, otherwise null."""
    candidates = (
        F.when(
            matches("txndt", pattern),
            F.regexp_replace("txndt", rf"{pattern}\z", replacement),
        )
        for pattern, replacement in FALLBACK_DATE_FORMATS.items()
    )
    return F.coalesce(*candidates)


def with_sale_date(sales: DataFrame) -> DataFrame:
    """Parse ``txndt`` as a date, preserving unparseable values in ``bad_txndt``."""
    parsed_df = with_column_once(sales, "_date", sale_date())
    invalid_text = F.when(F.isnull("_date"), F.col("txndt"))
    return parsed_df.withColumns(
        {"txndt": F.col("_date"), "bad_txndt": invalid_text}
    ).drop("_date")


def filter_valid_date_sales(sales: DataFrame) -> DataFrame:
    """Parse ``txndt`` and keep only sales with a valid date."""
    return with_sale_date(sales).filter("txndt IS NOT NULL").drop("bad_txndt")


def standardize_sales(sales: DataFrame) -> DataFrame:
    """Convert all sales to the curated schema, with ``bad_txndt`` flagging rows to quarantine."""
    renamed_df = with_sale_date(sales).withColumnRenamed("amt", "amount")
    return renamed_df.withColumn("product", fill_default("product", DEFAULT_PRODUCT))


def build_curated_sales(sales: DataFrame) -> DataFrame:
    """Standardize sales and drop rows with an unparseable date. Rows with a null date are kept."""
    return standardize_sales(sales).filter("bad_txndt IS NULL").drop("bad_txndt")


def to_legacy_column_order(curated_df: DataFrame) -> DataFrame:
    """Move the converted columns to the front, so that ``product`` precedes ``category``."""
    leading_columns = ["txnno", "txndt", "custno", "amount", "product"]
    return select_except(curated_df, leading_columns, leading_columns)
