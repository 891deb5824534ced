"""Geospatial reports on mobile app events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.geo import grid_cell, is_valid_position
from tillhouse.functions.text import is_blank
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.operators.nearest import find_nearest_sites
from tillhouse.operators.ranking import most_frequent
from tillhouse.scratch import stage

# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))

MILLIMETRE = 0.001


def build_map_grid(
    events: DataFrame, resolutions: Sequence[int] = (1, 8, 64)
) -> DataFrame:
    """Return event count, distinct transactions and top activity per grid cell at each resolution (cells per degree)."""
    lon, lat = F.col("long"), F.col("lat")
    cells = [
        F.struct(F.lit(res).alias("cells_per_degree"), *grid_cell(lon, lat, res))
        for res in resolutions
    ]
    cell_events = events.filter(is_valid_position(lon, lat)).select(
        F.inline(F.array(*cells)), "txnno", "activity"
    )
    cell_keys = ["cells_per_degree", "cell_x", "cell_y"]
    txn_counts = cell_events.groupBy(*cell_keys).agg(
        F.count_distinct("txnno").alias("txn_count")
    )
    activity_stats = (
        cell_events.groupBy(*cell_keys, "activity")
        .count()
        .groupBy(*cell_keys)
        .agg(
            F.sum("count").alias("row_count"),
            most_frequent(F.col("activity"), "count").alias("top_activity"),
        )
    )
    return activity_stats.join(txn_counts, cell_keys).select(
        *cell_keys, "row_count", "txn_count", "top_activity"
    )


def find_hotspots(
    events: DataFrame, cells_per_degree: int = 64, min_rows: int = 5
) -> DataFrame:
    """Assign each dense grid cell to a hotspot, a connected component of adjacent dense cells.

    Adjacency wraps across the antimeridian. All cells in a 2x2 block are adjacent, so the graph is built on
    blocks and has a quarter of the nodes.
    """
    grid_width = 360 * cells_per_degree
    x, y = F.col("cell_x"), F.col("cell_y")
    block_id = F.shiftright(x, 1).cast("bigint") * grid_width + F.shiftright(y, 1)
    cells = events.filter(is_valid_position("long", "lat")).groupBy(
        *grid_cell(F.col("long"), F.col("lat"), cells_per_degree)
    )
    counts = cells.agg(F.count("*").alias("row_count"))
    dense_cells = stage(
        counts.filter(F.col("row_count") >= min_rows).withColumn("node", block_id)
    )

    components = connected_components(_find_adjacent_blocks(dense_cells, grid_width))
    labelled = stage(
        dense_cells.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    hotspots = labelled.groupBy("component").agg(
        F.min(F.struct(x.alias("hotspot_x"), y.alias("hotspot_y"))).alias("corner"),
        F.count("*").alias("hotspot_cells"),
        F.sum("row_count").alias("hotspot_rows"),
    )
    return lookup(labelled, hotspots, ["component"]).select(
        x, y, "row_count", "corner.*", "hotspot_cells", "hotspot_rows"
    )


def find_nearest_towns(events: DataFrame) -> DataFrame:
    """For each geolocated event without a town, return the town and distance of the nearest event that has one.

    Distances are great-circle distances in metres. Those within a millimetre are tied, and the lowest name is used.
    """
    geolocated = events.filter(is_valid_position("long", "lat")).withColumn(
        "lon", F.col("long")
    )
    has_town = is_blank("town_name").eqNullSafe(False)
    missing_town = geolocated.filter(~has_town).select(
        "txnno", "dt", "hour", "long", "lat", "lon"
    )
    nearest = find_nearest_sites(
        missing_town,
        geolocated.filter(has_town).withColumnRenamed("town_name", "label"),
        MILLIMETRE,
    )
    distance = F.when(F.col("distance") < MILLIMETRE, 0.0).otherwise(F.col("distance"))
    joined = lookup(missing_town, nearest, ["lon", "lat"])
    return joined.select(
        *missing_town.columns[:-1],
        F.col("label").alias("nearest_town"),
        distance.alias("distance_m"),
    )


def _find_adjacent_blocks(dense_cells: DataFrame, grid_width: int) -> DataFrame:
    """Return edges (``a``, ``b``) between the blocks of adjacent cells. The grid wraps after ``grid_width`` columns."""

    def get_neighbour(dx: int, dy: int) -> Column:
        wrapped_x = (
            F.pmod(F.col("cell_x") + (dx + grid_width // 2), F.lit(grid_width))
            - grid_width // 2
        )
        return F.struct(
            wrapped_x.alias("cell_x"), (F.col("cell_y") + dy).alias("cell_y")
        )

    neighbours = F.array(
        *(get_neighbour(*offset) for offset in FORWARD_NEIGHBOUR_OFFSETS)
    )
    candidates = dense_cells.select(F.col("node").alias("a"), F.inline(neighbours))
    return candidates.join(dense_cells, ["cell_x", "cell_y"]).select(
        "a", F.col("node").alias("b")
    )
