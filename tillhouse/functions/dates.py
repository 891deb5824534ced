"""Strict date and time parsing, and load timestamp helpers.

The parsers return null for invalid input, so that a job can quarantine the row rather than fail.
Timestamps are computed in UTC regardless of the session time zone.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import matches

YEAR_PATTERN = "(?!0000)[0-9]{4}"
MONTH_DAY_YEAR_PATTERN = "[0-9]{1,2}-[0-9]{1,2}-" + YEAR_PATTERN
ISO_DATE_PATTERN = YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"
COMPACT_DATE_PATTERN = YEAR_PATTERN + "[0-9]{4}"
HOUR_AND_MINUTE = "(?:2[0-3]|[01]?[0-9]):[0-5]?[0-9]"
SECOND = ":[0-5]?[0-9]"
TIME_OF_DAY_PATTERN = HOUR_AND_MINUTE + SECOND

PARTITION_MONTH_BOUNDS = (date(2000, 1, 1), date(2100, 1, 1))


def parse_month_day_year(text: Column | str) -> Column:
    """Parse a month-day-year date such as ``6-26-2011`` or ``06-26-2011``."""
    year_first = F.concat_ws(
        "-", F.substring_index(text, "-", -1), F.substring_index(text, "-", 2)
    )
    return F.when(matches(text, MONTH_DAY_YEAR_PATTERN), year_first).try_cast("date")


def parse_iso_date(text: Column) -> Column:
    """Parse an ISO date such as ``2011-06-26``."""
    return F.when(matches(text, ISO_DATE_PATTERN), text).try_cast("date")


def parse_file_business_date(uri: Column | str) -> Column:
    """Parse the business date from the last eight characters of a file name (``yyyyMMdd``)."""
    suffix = F.right(uri, F.lit(8))
    iso_text = F.regexp_replace(suffix, "(....)(..)(..)", "$1-$2-$3")
    return F.when(matches(suffix, COMPACT_DATE_PATTERN), iso_text).try_cast("date")


def is_time_of_day(text: Column | str) -> Column:
    """Check whether ``text`` is hours:minutes:seconds, with optional zero padding. Return null for null input."""
    return matches(text, TIME_OF_DAY_PATTERN)


def combine_date_time(day: Column | str, time_of_day: Column | str) -> Column:
    """Combine ``day`` and ``time_of_day`` into a UTC timestamp, or return null if the time is invalid."""
    epoch_time = F.when(
        is_time_of_day(time_of_day),
        F.concat(F.lit("1970-01-01 "), time_of_day, F.lit("Z")),
    )
    return F.timestamp_seconds(
        F.unix_date(day).cast("bigint") * 86400
        + F.unix_seconds(epoch_time.cast("timestamp"))
    )


def start_of_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour in UTC."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3600) * 3600)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def clamp_future_date(day: Column, today: date | Column) -> Column:
    """Clamp future dates to ``today``. Unlike ``least``, this preserves nulls."""
    return F.when(day > today, F.lit(today)).otherwise(day)


def in_year(day: Column, year: int) -> Column:
    """Check whether ``day`` is in ``year``, using a range predicate so that the scan can skip row groups."""
    return day.between(date(year, 1, 1), date(year, 12, 31))


def partition_month(day: Column | str) -> Column:
    """Truncate ``day`` to the month, for partitioning by a user-entered date.

    Null and out-of-range dates are clamped to ``PARTITION_MONTH_BOUNDS`` to limit the number of partitions.
    """
    min_month, max_month = map(F.lit, PARTITION_MONTH_BOUNDS)
    return F.least(F.greatest(F.trunc(day, "month"), min_month), max_month)


def date_literal(day: date) -> Column:
    """Build a date literal for any year. ``lit`` fails on dates before the year 1000."""
    return F.expr(f"DATE '{day}'")


def lookup_date(day: Column | str, mapping: Mapping[date, date]) -> Column:
    """Look up ``day`` in ``mapping``, returning null if absent. The map is inlined in the plan to avoid a join."""
    keys, values = (
        F.lit(list(dates)).cast("array<date>") for dates in (mapping, mapping.values())
    )
    return F.try_element_at(F.map_from_arrays(keys, values), day)


def year_of_birth(age: Column | str, today: date) -> Column:
    """Subtract ``age`` from the year of ``today``, returning null on overflow."""
    return F.try_subtract(F.lit(today.year).cast("bigint"), age)


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def load_date(load_ts: datetime) -> date:
    """Return a run's load date: the UTC date of ``load_ts``."""
    return as_utc(load_ts).date()


def audit_columns(load_ts: datetime) -> dict[str, Column]:
    """Return ``loadts`` and ``loaddt`` for ``withColumns``. Literals keep them consistent across a run's tables."""
    return {"loadts": F.lit(as_utc(load_ts)), "loaddt": F.lit(load_date(load_ts))}


def is_loaded_at(load_ts: datetime) -> Column:
    """Check whether a row's ``audit_columns`` match ``load_ts``."""
    return (F.col("loaddt") == load_date(load_ts)) & (
        F.col("loadts") == as_utc(load_ts)
    )
