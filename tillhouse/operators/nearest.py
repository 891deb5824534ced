"""Exact nearest neighbour search on a sphere, using branch and bound over a grid of unit vectors.

Unit vectors avoid special cases at the date line and the poles. Each query point descends through successively finer
cubes, keeping only those that could contain its nearest site, so it is never compared with every site in a dense
cluster, however distant. Pruned candidates are dropped within the join task and are never shuffled or stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.geo import wrap_longitude
from tillhouse.operators.joins import lookup, bloom_prefilter
from tillhouse.operators.reshape import union_all
from tillhouse.operators.skew import fits_broadcast, find_hot_keys
from tillhouse.scratch import ScratchDir, stage

EARTH_RADIUS_M = 6_371_008.8
AXES = ("x", "y", "z")
COORDINATE_COLUMNS = ("lon", "lat")

# Each level splits a cube's edge into eight. At the last level, cubes are under a millimetre wide on the Earth.
SPLITS, LEVELS = 8, 11

# A cube is subdivided only if its site count exceeds the maximum number of child cubes.
SITES_PER_LEAF = SPLITS ** len(AXES)

# Euclidean distances between unit vectors may differ by this much from rounding error alone.
ROUNDING_TOLERANCE = 1e-14


def find_nearest_sites(
    queries: DataFrame,
    sites: DataFrame,
    tolerance: float,
    radius: float = EARTH_RADIUS_M,
) -> DataFrame:
    """Return the nearest site's ``label`` and ``distance`` for each distinct ``lon``, ``lat`` in ``queries``.

    Sites within ``tolerance`` of the minimum distance are tied, and ties go to the lowest label. Coordinates must
    be valid. The result is empty if ``sites`` is empty.
    """
    margin = 2 * tolerance / radius + ROUNDING_TOLERANCE
    with ScratchDir(queries.sparkSession) as scratch:
        distinct_sites = sites.groupBy(*COORDINATE_COLUMNS).agg(
            F.min("label").alias("label")
        )
        points = scratch.stage(
            distinct_sites.select(_unit_vector().alias("site"), "label")
        )
        frontier, leaves = (
            scratch.stage(
                queries.select(*COORDINATE_COLUMNS)
                .distinct()
                .withColumn("cube", _cube_id(0))
            ),
            [],
        )
        for level in range(1, LEVELS + 1):
            boxes = scratch.stage(
                _bounding_boxes(
                    _filter_visited_points(points, _cube_id(level - 1), frontier), level
                )
            )
            candidate_boxes = _prune_candidates(
                frontier, boxes, _distance_to_box(), margin
            )
            child_cubes = scratch.stage(
                candidate_boxes.select(
                    *COORDINATE_COLUMNS, F.col("part").alias("cube"), "sites"
                )
            )
            should_split = (F.col("sites") > SITES_PER_LEAF) & F.lit(level < LEVELS)
            leaves.append(child_cubes.filter(~should_split).drop("sites"))
            frontier = child_cubes.filter(should_split).drop("sites")
            if frontier.isEmpty():
                break
        leaf_cubes = union_all(leaves)
        cube_ids = F.explode(F.array(*map(_cube_id, range(1, level + 1))))
        chord = _distance_to_site(-1)
        antipodal_chord = _distance_to_site(1)
        candidates = _prune_candidates(
            leaf_cubes,
            scratch.stage(_filter_visited_points(points, cube_ids, leaf_cubes)),
            chord,
            margin,
        )
        distances = candidates.select(
            *COORDINATE_COLUMNS,
            "label",
            (2 * radius * F.atan2(chord, antipodal_chord)).alias("distance"),
        )
        min_distance = F.min("distance").over(Window.partitionBy(*COORDINATE_COLUMNS))
        nearest = (
            distances.withColumn("tied", F.col("distance") <= min_distance + tolerance)
            .filter("tied")
            .groupBy(*COORDINATE_COLUMNS)
        )
        return stage(
            nearest.agg(
                F.min("label").alias("label"), F.min("distance").alias("distance")
            )
        )


def _prune_candidates(
    query_cubes: DataFrame, candidates: DataFrame, lower_bound: Column, margin: float
) -> DataFrame:
    """Join each query point to the ``candidates`` in its cubes that may be, or contain, its nearest site.

    Each candidate has a representative ``site`` and contains nothing nearer than ``lower_bound``. The first join
    computes only an upper bound per query point: the distance to its nearest representative. The second keeps the
    candidates whose lower bound is at most that upper bound plus ``margin``.
    """
    hot_keys = (
        None if fits_broadcast(candidates) else find_hot_keys(query_cubes, "cube")
    )

    def join_candidates(queries: DataFrame) -> DataFrame:
        return lookup(
            queries.withColumn("probe", _unit_vector()),
            candidates,
            ["cube"],
            "inner",
            hot=hot_keys,
        )

    upper_bounds = (
        join_candidates(query_cubes)
        .groupBy(*COORDINATE_COLUMNS)
        .agg((F.min(_distance_to_site(-1)) + margin).alias("limit"))
    )
    return join_candidates(
        query_cubes.join(upper_bounds, list(COORDINATE_COLUMNS))
    ).filter(lower_bound <= F.col("limit"))


def _filter_visited_points(
    points: DataFrame, cube_id: Column, query_cubes: DataFrame
) -> DataFrame:
    """Return the points whose ``cube_id`` occurs in ``query_cubes``, plus some Bloom filter false positives."""
    return bloom_prefilter(points.withColumn("cube", cube_id), query_cubes, ["cube"])


def _unit_vector() -> Column:
    lon = F.radians(wrap_longitude(F.col("lon")))
    lat = F.radians("lat")
    return F.struct(
        (F.cos(lat) * F.cos(lon)).alias("x"),
        (F.cos(lat) * F.sin(lon)).alias("y"),
        F.sin(lat).alias("z"),
    )


def _cube_id(level: int) -> Column:
    """Return the hashed ID of a site's cube. Collisions are harmless: the query just visits both cubes."""
    return F.xxhash64(
        F.lit(level),
        *(F.floor(F.col("site")[axis] * SPLITS**level) for axis in AXES if level),
    )


def _bounding_boxes(points: DataFrame, level: int) -> DataFrame:
    """Return the site count, bounding box and an arbitrary ``site`` for each child (``part``) of each ``cube``."""
    min_corner, max_corner, representative = (
        F.struct(*(agg_func(F.col("site")[axis]).alias(axis) for axis in AXES))
        for agg_func in (F.min, F.max, F.first)
    )
    child_cubes = points.groupBy("cube", _cube_id(level).alias("part"))
    return child_cubes.agg(
        F.count("*").alias("sites"),
        min_corner.alias("low"),
        max_corner.alias("high"),
        representative.alias("site"),
    )


def _distance_to_box() -> Column:
    """Return the Euclidean distance from a query point to the nearest point of a bounding box."""
    axis_gaps = [
        (
            F.col("low")[axis] - F.col("probe")[axis],
            F.col("probe")[axis] - F.col("high")[axis],
        )
        for axis in AXES
    ]
    return _euclidean_norm(
        [F.greatest(below, above, F.lit(0.0)) for below, above in axis_gaps]
    )


def _distance_to_site(sign: int) -> Column:
    """Return the Euclidean distance from a query point to a site (``sign=-1``) or to its antipode (``sign=1``)."""
    return _euclidean_norm(
        [F.col("probe")[axis] + sign * F.col("site")[axis] for axis in AXES]
    )


def _euclidean_norm(components: list[Column]) -> Column:
    return F.sqrt(sum(component * component for component in components))
