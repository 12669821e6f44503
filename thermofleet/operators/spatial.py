"""Geospatial proximity search that avoids all-pairs comparisons, even in dense areas.

Each point has a ``place`` struct of ``lat`` and ``lon``. Points are binned into a 3D grid of cubes,
so the antimeridian and the poles need no special handling. Each grid level halves the side length,
and dense areas are searched at finer levels.
"""

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.functions.geo import EARTH_RADIUS_KM, cartesian_km, great_circle_km
from thermofleet.operators.components import with_component
from thermofleet.operators.ordering import top_per_group
from thermofleet.plans.joins import salted_join
from thermofleet.plans.workspace import materialize

_AXES = ("x", "y", "z")
_UNIT_CUBE_DIAGONAL = math.sqrt(3)

# Neighbour search refines down to millimetre-scale cubes, and linking down to double precision.
_SEARCH_LEVELS = 24
_LINK_LEVELS = 48

# Cubes with at most this many locations are compared pairwise; denser cubes are subdivided.
_PLACES_PER_CUBE = 16


def nearest_neighbours(
    points: DataFrame, key: str, k: int, radius_km: float
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours within ``radius_km``, returning one row per pair.

    Adds ``neighbour_rank``, ``distance_km`` and ``neighbour``, a struct of the neighbour's columns.
    Ties are broken by ascending ``key``, which must be unique. ``points`` is read more than once.
    """
    non_key_cols = [name for name in points.columns if name != key]
    # Among points at the same location, only the first k + 1 can be a neighbour of any point.
    candidates = materialize(
        top_per_group(points, ["place"], [key], k + 1, "_rank")
        .select(F.struct(key, *non_key_cols).alias("neighbour"))
        .withColumns(cartesian_km(F.col("neighbour.place")))
    )
    gridded = candidates.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(_SEARCH_LEVELS)))
    ).select(
        "neighbour",
        "level",
        _cube_index(_side(radius_km, F.col("level"))).alias("cube"),
    )

    # Force a sort-merge join: Spark's size estimates ignore the explode, so it might broadcast.
    search_cubes = _candidate_cubes(gridded, k, radius_km).hint("merge")
    pairs = salted_join(gridded, search_cubes, ["level", "cube"])
    distance = great_circle_km(F.col("place"), F.col("neighbour.place"))
    in_radius = pairs.withColumn("distance_km", distance).filter(
        F.col("distance_km") <= radius_km
    )
    nearest = (
        top_per_group(
            in_radius, ["place"], ["distance_km", f"neighbour.{key}"], k + 1, "_rank"
        )
        .groupBy("place")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance_km", "neighbour"))).alias(
                "nearest"
            )
        )
    )

    without_self = F.filter(
        "nearest", lambda candidate: candidate["neighbour"][key] != F.col(key)
    )
    ranked = salted_join(points, nearest, ["place"]).select(
        *points.columns,
        F.posexplode(F.slice(without_self, 1, k)).alias("index", "near"),
    )
    return ranked.select(
        *points.columns, (F.col("index") + 1).alias("neighbour_rank"), "near.*"
    )


def _candidate_cubes(gridded: DataFrame, k: int, radius_km: float) -> DataFrame:
    """Return up to 27 same-level cubes per location that must contain its nearest neighbours.

    The search is bounded by the diagonal of the finest enclosing cube with more than ``k`` points.
    """
    level = F.col("level")
    members = gridded.select("level", "cube", "neighbour.place")
    counted = top_per_group(
        members, ["level", "cube"], ["place"], k + 1, "_rank"
    ).withColumn("members", F.count("*").over(Window.partitionBy("level", "cube")))
    parent_levels = counted.filter(F.col("members") <= k).select(
        "place", (level - 1).alias("level")
    )
    finest = members.filter(level == _SEARCH_LEVELS).select("place", "level")
    dense_levels = (
        parent_levels.union(finest).groupBy("place").agg(F.min(level).alias("level"))
    )

    searches = dense_levels.select(
        "place",
        F.least(F.lit(radius_km), _UNIT_CUBE_DIAGONAL * _side(radius_km, level)).alias(
            "reach"
        ),
        F.greatest(level - 1, F.lit(0)).alias("level"),
    )
    for axis, centre in cartesian_km(F.col("place")).items():
        bounds = (
            F.floor((centre + s * F.col("reach")) / _side(radius_km, level))
            for s in (-1, 1)
        )
        searches = searches.withColumn(axis, F.explode(F.sequence(*bounds)))
    return searches.select("place", "level", F.struct(*_AXES).alias("cube"))


def with_cluster(points: DataFrame, link_km: float) -> DataFrame:
    """Add ``component``, the single-linkage cluster of points connected by edges up to ``link_km``.

    Top-level cubes are small enough that all points in one are connected, so only edges between
    cubes need to be computed.
    """
    chord = 2 * EARTH_RADIUS_KM * math.sin(link_km / (2 * EARTH_RADIUS_KM))
    side = 0.999 * chord / _UNIT_CUBE_DIAGONAL
    cartesian_points = points.withColumns(cartesian_km(F.col("place")))
    binned = materialize(
        cartesian_points.withColumn("home", _cube_index(side).cast("string"))
    )
    locations = binned.select("place", "home", *_AXES).distinct()

    links, unresolved = [], None
    for level in range(_LINK_LEVELS):
        cubes = _summarize_cubes(locations, side / 2**level)
        pairs = (
            _adjacent_pairs(cubes)
            if unresolved is None
            else _subdivide_pairs(unresolved, cubes)
        )
        classified = materialize(_classify_pairs(pairs, link_km))
        links.append(classified.filter("linked").select("home_a", "home_b"))
        unresolved = classified.filter("NOT linked").join(
            links[-1], ["home_a", "home_b"], "left_anti"
        )
        if unresolved.isEmpty():
            break
    edges = reduce(DataFrame.union, links).toDF("a", "b")
    return with_component(binned, "home", edges).drop("home", *_AXES)


def _summarize_cubes(locations: DataFrame, side: float) -> DataFrame:
    """Return the location count, bounding box and first few locations of each non-empty cube."""
    binned = locations.withColumn("cube", _cube_index(side))
    bounding_boxes = binned.groupBy("cube", "home").agg(
        F.count("*").alias("size"),
        F.struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        F.struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
    )
    first_locations = (
        top_per_group(binned, ["cube"], ["place"], _PLACES_PER_CUBE, "_rank")
        .groupBy("cube")
        .agg(F.collect_list("place").alias("places"))
    )
    return materialize(bounding_boxes.join(first_locations, "cube"))


def _adjacent_pairs(cubes: DataFrame) -> DataFrame:
    """Return the unique pairs of top-level cubes close enough to contain linked locations."""
    offsets = [
        list(offset) for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
    ]
    exploded = _nest_as_struct(cubes, "a").withColumn("step", F.explode(F.lit(offsets)))
    adjacent_cube = F.struct(
        *(
            (F.col("a.cube")[axis] + F.col("step")[i]).alias(axis)
            for i, axis in enumerate(_AXES)
        )
    )
    return exploded.join(_nest_as_struct(cubes, "b"), adjacent_cube == F.col("b.cube"))


def _subdivide_pairs(unresolved: DataFrame, cubes: DataFrame) -> DataFrame:
    """Expand each unresolved pair of cubes into the pairs of their child cubes."""
    pairs = unresolved.select("cube_a", "cube_b")
    for alias in ("a", "b"):
        parent = F.struct(
            *(F.shiftright(f"{alias}.cube.{axis}", 1).alias(axis) for axis in _AXES)
        )
        pairs = pairs.join(
            _nest_as_struct(cubes, alias), parent == F.col(f"cube_{alias}")
        )
    return pairs


def _classify_pairs(pairs: DataFrame, link_km: float) -> DataFrame:
    """Keep the pairs that are ``linked`` or could be linked by locations not yet compared."""
    a, b = F.col("a"), F.col("b")
    gaps = [
        F.greatest(
            a["low"][axis] - b["high"][axis],
            b["low"][axis] - a["high"][axis],
            F.lit(0.0),
        )
        for axis in _AXES
    ]
    is_linked = F.exists(
        a["places"],
        lambda p: F.exists(b["places"], lambda q: great_circle_km(p, q) <= link_km),
    )
    classified = pairs.filter(sum(gap * gap for gap in gaps) <= link_km**2).select(
        a["home"].alias("home_a"),
        b["home"].alias("home_b"),
        a["cube"].alias("cube_a"),
        b["cube"].alias("cube_b"),
        is_linked.alias("linked"),
        (F.greatest(a["size"], b["size"]) > _PLACES_PER_CUBE).alias("has_unseen"),
    )
    return classified.filter("linked OR has_unseen")


def _nest_as_struct(cubes: DataFrame, alias: str) -> DataFrame:
    return cubes.select(F.struct(*cubes.columns).alias(alias))


def _side(top_level_side: float, level: Column) -> Column:
    return top_level_side / F.pow(F.lit(2.0), level)


def _cube_index(side: Column | float) -> Column:
    return F.struct(*(F.floor(F.col(axis) / side).alias(axis) for axis in _AXES))
