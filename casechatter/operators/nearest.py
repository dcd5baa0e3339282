"""Exact nearest-neighbour search on a sphere, at any distance or point density.

A *point* is a unit vector: a struct of ``x``, ``y`` and ``z``. Sites are indexed in a hierarchical grid of
cubic cells. Each query descends from the root cell, and at each level prunes the cells whose bounding
box is farther away than the nearest site seen so far. Only a few cells remain per query and level, so
the search needs a few equi-joins and no cross join.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casechatter.operators.joins import salted_join
from casechatter.storage.scratch import materialize, materialized

_AXES = "xyz"
_CELLS_PER_EDGE = 8
# Cell width at this level approaches floating-point precision, so deeper levels use one cell per site.
_MAX_GRID_LEVEL = 16


def to_unit_vector(latitude: Column, longitude: Column) -> Column:
    """Convert degrees to a unit vector, normalizing longitude at the poles and treating -180 as 180."""
    lon = (
        F.when(F.abs(latitude) == 90, 0)
        .when(longitude == -180, 180)
        .otherwise(longitude)
    )
    lat = F.radians(latitude.cast("double"))
    lon = F.radians(lon.cast("double"))
    components = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return F.struct(
        *((component + 0.0).alias(axis) for component, axis in zip(components, _AXES))
    )


def angular_distance(left: Column, right: Column) -> Column:
    """Return the great-circle distance in radians, numerically stable for close and antipodal points."""
    return 2 * F.atan2(
        _chord_distance(left, right),
        _euclidean_norm([left[axis] + right[axis] for axis in _AXES]),
    )


def find_nearest_sites(
    queries: DataFrame, sites: DataFrame, tolerance: float
) -> DataFrame:
    """Return the nearest ``site`` to each ``query`` other than itself, including ties within ``tolerance`` radians.

    Both inputs must have a single column of distinct points. Queries with no other site are omitted.
    """
    query = F.col("query")
    first_site = F.col("first")
    last_site = F.col("last")
    sites = sites.toDF("site")
    query_window = Window.partitionBy("query")
    bbox_offsets = [
        F.greatest(
            F.col(f"min_{a}") - query[a], query[a] - F.col(f"max_{a}"), F.lit(0.0)
        )
        for a in _AXES
    ]
    upper_bound = F.min(
        F.least(
            *(
                F.when(site != query, _chord_distance(query, site))
                for site in (first_site, last_site)
            )
        )
    )

    frontier = queries.toDF("query").withColumn("parent", _cell_index(0))
    matches = []
    for level in count(1):
        with materialized(_build_grid_cells(sites, level)) as cells:
            # Joining twice is cheaper than shuffling all child cells of each query once.
            children = salted_join(frontier, cells, ["parent"], spread_by="query")
            search_radii = children.groupBy("query").agg(
                (upper_bound + 2 * tolerance).alias("reach")
            )
            children = salted_join(
                frontier.join(search_radii, "query"),
                cells,
                ["parent"],
                spread_by="query",
            )
            candidates = children.filter(
                ((first_site != query) | (last_site != query))
                & (_euclidean_norm(bbox_offsets) <= F.col("reach"))
            )
            is_resolved = (
                F.bool_and(first_site == last_site).over(query_window).alias("settled")
            )
            candidates = materialize(
                candidates.select("query", "cell", "first", is_resolved)
            )
        matches.append(
            candidates.filter("settled").select("query", first_site.alias("site"))
        )
        frontier = candidates.filter("NOT settled").select(
            "query", F.col("cell").alias("parent")
        )
        if frontier.isEmpty():
            break
    pairs = reduce(DataFrame.union, matches).withColumn(
        "angle", angular_distance(query, F.col("site"))
    )
    return (
        pairs.withColumn("least", F.min("angle").over(query_window))
        .filter(f"angle <= least + {tolerance}D")
        .drop("least")
    )


def _build_grid_cells(sites: DataFrame, level: int) -> DataFrame:
    """Return each non-empty ``cell`` with its ``parent``, ``first`` and ``last`` site, and its sites' bounding box."""
    bbox_aggs = [
        F.expr(f"{bound}(site.{axis}) AS {bound}_{axis}")
        for bound in ("min", "max")
        for axis in _AXES
    ]
    cells = sites.groupBy(
        _cell_index(level - 1).alias("parent"), _cell_index(level).alias("cell")
    )
    return cells.agg(
        F.min("site").alias("first"), F.max("site").alias("last"), *bbox_aggs
    )


def _cell_index(level: int) -> Column:
    def quantize(coordinate: Column) -> Column:
        if level > _MAX_GRID_LEVEL:
            return coordinate
        return (
            F.floor(coordinate * (_CELLS_PER_EDGE**level / 2)).cast("double")
            if level
            else F.lit(0.0)
        )

    return F.struct(*(quantize(F.col("site")[axis]).alias(axis) for axis in _AXES))


def _chord_distance(left: Column, right: Column) -> Column:
    return _euclidean_norm([left[axis] - right[axis] for axis in _AXES])


def _euclidean_norm(components: list[Column]) -> Column:
    return F.sqrt(sum(component * component for component in components))
