"""Geospatial helpers. Points are structs of longitude and latitude in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.numbers import is_finite


def is_valid_position(lon: Column | str, lat: Column | str) -> Column:
    """Check that ``lon`` is finite and ``lat`` is in [-90, 90]. Return null if a null makes this indeterminate."""
    return is_finite(lon) & (F.abs(lat) <= 90)


def wrap_longitude(lon: Column) -> Column:
    """Wrap ``lon`` into [-180, 180) without loss of precision."""
    angle = lon % 360
    return (
        F.when(angle >= 180, angle - 360)
        .when(angle < -180, angle + 360)
        .otherwise(angle + 0.0)
    )


def geo_point(lon: Column, lat: Column) -> Column:
    """Return ``struct(lon, lat)``, or null for invalid coordinates. Longitudes outside [-180, 180] are wrapped."""
    longitude = F.when(F.abs(lon) <= 180, lon).otherwise(wrap_longitude(lon))
    return F.when(
        is_valid_position(lon, lat), F.struct(longitude.alias("lon"), lat.alias("lat"))
    )


def grid_cell(lon: Column, lat: Column, cells_per_degree: int) -> list[Column]:
    """Return the ``cell_x`` and ``cell_y`` indices of the square grid cell containing a point."""
    return [
        F.floor(wrap_longitude(lon) * cells_per_degree).cast("int").alias("cell_x"),
        F.floor(lat * cells_per_degree).cast("int").alias("cell_y"),
    ]
