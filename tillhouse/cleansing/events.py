"""Cleansing and routing rules for mobile app events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    clamp_future_date,
    combine_date_time,
    is_time_of_day,
)
from tillhouse.functions.geo import geo_point, is_valid_position

DETAIL_COLUMNS = ("net", "provider", "activity", "postal_code", "town_name")
FEED_COLUMNS = ("txnno", "dt", "hour", "long", "lat", *DETAIL_COLUMNS)

# Earliest year with an events table.
FIRST_YEAR = 2021
NO_ROUTE = 0

REJECTED = "rejected"
NO_DATE = "no_date"
CLAMPED = "clamped"
TOO_OLD = "too_old"
ROUTED = "routed"


def get_table_years(today: date) -> range:
    """Return the years that have an events table as of ``today``."""
    return range(FIRST_YEAR, today.year + 1)


def has_invalid_hour() -> Column:
    """Check whether ``hour`` is non-null but not a valid time of day."""
    return is_time_of_day("hour").eqNullSafe(False)


def has_invalid_coordinates() -> Column:
    """Check whether ``long`` or ``lat`` is non-null but invalid."""
    return is_valid_position("long", "lat").eqNullSafe(False)


def is_rejected() -> Column:
    """Check whether the event must be quarantined."""
    return has_invalid_coordinates() | has_invalid_hour()


def routing_outcome(today: date | Column) -> Column:
    """Return an event's routing outcome. Only ``clamped`` and ``routed`` events are loaded into a yearly table."""
    event_date = F.col("dt")
    return (
        F.when(is_rejected(), REJECTED)
        .when(event_date.isNull(), NO_DATE)
        .when(clamp_future_date(event_date, today) < date(FIRST_YEAR, 1, 1), TOO_OLD)
        .when(event_date > today, CLAMPED)
        .otherwise(ROUTED)
    )


def is_routable_after_coordinate_swap(today: date | Column) -> Column:
    """Check whether ``lat`` is only valid as a longitude and swapping it with ``long`` makes the event routable."""
    is_swapped = (
        (F.abs("lat") > 90) & (F.abs("lat") <= 180) & is_valid_position("lat", "long")
    )
    return (
        is_swapped
        & ~has_invalid_hour()
        & (clamp_future_date(F.col("dt"), today) >= date(FIRST_YEAR, 1, 1))
    )


def with_route(
    events: DataFrame, today: date | Column, *carried: Column | str
) -> DataFrame:
    """Classify each event once, adding ``reason`` and ``route`` (the target table's year, or ``NO_ROUTE``).

    Routed events with a future date are clamped to ``today`` and routed to its year. Other events are unchanged.
    """
    clamped_date = clamp_future_date(F.col("dt"), today)
    is_routed = F.col("reason").isin(CLAMPED, ROUTED)
    routing_columns = {
        "route": F.when(is_routed, F.year(clamped_date)).otherwise(NO_ROUTE),
        "dt": F.when(is_routed, clamped_date).otherwise(F.col("dt")),
    }
    classified = events.withColumn("reason", routing_outcome(today))
    return classified.withColumns(routing_columns).select(
        *FEED_COLUMNS, "reason", *carried, "route"
    )


def get_events_for_year(
    classified: DataFrame, year: int, *carried: Column | str
) -> DataFrame:
    """Return the curated events for ``year`` from the output of ``with_route``."""
    return classified.filter(F.col("route") == year).select(
        F.col("txnno").cast("decimal(38,9)"),
        "dt",
        combine_date_time("dt", "hour").alias("ts"),
        geo_point(F.col("long"), F.col("lat")).alias("geo_coordinate"),
        *DETAIL_COLUMNS,
        *carried,
    )


def get_unrouted_events(classified: DataFrame, *carried: Column | str) -> DataFrame:
    """Return the unrouted events and their ``reason`` from the output of ``with_route``."""
    return classified.filter(F.col("route") == NO_ROUTE).select(
        *FEED_COLUMNS, "reason", *carried
    )
