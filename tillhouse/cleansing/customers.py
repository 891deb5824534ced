"""Cleansing rules for the customer master and the daily customer extracts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import lookup_date, year_of_birth
from tillhouse.functions.text import fill_default, full_name
from tillhouse.operators.ranking import dedup_top_row

# Name separator and default profession for each of the two customer feeds.
MASTER_NAME_SEPARATOR = " "
MASTER_NO_PROFESSION = "not provided"
EXTRACT_NAME_SEPARATOR = ","
EXTRACT_NO_PROFESSION = "na"

ATTRIBUTE_COLUMNS = ("name", "age", "profession")
MAX_PLAUSIBLE_AGE = 119


def plausible_age() -> Column:
    """Return ``age``, or null for out-of-range values such as the sentinels -1 and 999."""
    return F.when(F.col("age").between(0, MAX_PLAUSIBLE_AGE), F.col("age"))


def master_dedup_order() -> list[Column]:
    """Return the deduplication order for master rows: highest age first, then deterministic tie-breakers."""
    return [
        F.desc_nulls_last("age"),
        *map(F.asc_nulls_last, ("firstname", "lastname", "profession")),
    ]


def extract_dedup_order() -> list[Column]:
    """Return the deduplication order for extract rows within a business date: latest arrival first."""
    return [F.desc("arrived"), *master_dedup_order()]


def deduplicate_master(consumers: DataFrame) -> DataFrame:
    """Deduplicate master rows by ``custno``, treating nulls as a single key."""
    return dedup_top_row(consumers, ["custno"], master_dedup_order())


def build_curated_consumers(consumers: DataFrame, today: date) -> DataFrame:
    """Deduplicate customers, derive full name and year of birth, and fill in missing professions."""
    return deduplicate_master(consumers).select(
        "custno",
        full_name("firstname", "lastname", MASTER_NAME_SEPARATOR).alias("fullname"),
        "age",
        year_of_birth("age", today).alias("yearofbirth"),
        fill_default("profession", MASTER_NO_PROFESSION).alias("profession"),
    )


def curated_extract(extracts: DataFrame, *carried: Column | str) -> DataFrame:
    """Project extracts to the curated schema: ``custno``, ``ATTRIBUTE_COLUMNS``, ``datadt`` and ``carried``."""
    return extracts.select(
        "custno",
        full_name("firstname", "lastname", EXTRACT_NAME_SEPARATOR).alias("name"),
        "age",
        fill_default("profession", EXTRACT_NO_PROFESSION).alias("profession"),
        "datadt",
        *carried,
    )


def deduplicate_daily_extracts(extracts: DataFrame) -> DataFrame:
    """Deduplicate extracts by customer and business date, dropping rows with a null ``custno``."""
    return dedup_top_row(
        extracts.filter("custno IS NOT NULL"),
        ["custno", "datadt"],
        extract_dedup_order(),
    )


def get_latest_extracts(extracts: DataFrame) -> DataFrame:
    """Return each customer's latest extract row by business date, dropping rows with a null ``custno``."""
    return dedup_top_row(
        extracts.filter("custno IS NOT NULL"),
        ["custno"],
        [F.desc("datadt"), *extract_dedup_order()],
    )


def get_latest_arrival_dates(extracts: DataFrame) -> dict[date, date]:
    """Map each business date to its latest arrival date."""
    return dict(extracts.groupBy("datadt").agg(F.max("arrived")).collect())


def filter_by_arrival_date(
    extracts: DataFrame, arrival_dates: Mapping[date, date]
) -> DataFrame:
    """Keep rows whose arrival date matches the ``arrival_dates`` entry for their business date."""
    return extracts.filter(F.col("arrived") == lookup_date("datadt", arrival_dates))
