"""Geospatial analysis: grid aggregation, outbreak clustering and nearest-neighbour checks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casechatter.functions.dates import REPORT_DATE_COLUMNS, report_date
from casechatter.operators.graph import connected_components
from casechatter.operators.joins import salted_join
from casechatter.operators.nearest import find_nearest_sites, to_unit_vector
from casechatter.operators.ranking import collect_in_rank_order, top_k
from casechatter.plans.cases import build_sum_aggregates
from casechatter.plans.places import pivot_counts_by_day
from casechatter.storage.scratch import materialize

# These four offsets generate each pair of adjacent cells, including diagonals, exactly once.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))

EARTH_RADIUS_KM = 6371
# Distances within this tolerance are treated as equal.
DISTANCE_TOLERANCE_KM = 1e-6


def has_valid_coordinates() -> Column:
    """Check that the coordinates are in range and not (0, 0), the publishers' placeholder for unknown."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def compute_grid_totals(
    stats: DataFrame, cell_sizes: Sequence[int] = (1, 4, 16)
) -> DataFrame:
    """Compute daily totals per grid cell for each size in whole degrees, keyed by the south-west corner.

    The input is aggregated once into one-degree cells, which are then rolled up to coarser resolutions.
    """
    corner_cols = {
        "south": F.floor("latitude").cast("int"),
        "west": F.floor("longitude").cast("int"),
    }
    base_grid = (
        stats.filter(has_valid_coordinates())
        .withColumns(corner_cols)
        .groupBy(*REPORT_DATE_COLUMNS, *corner_cols)
        .agg(
            F.count("*").alias("row_count"),
            *build_sum_aggregates("confirmed", "deaths"),
        )
    )
    return (
        base_grid.withColumn("cell_degrees", F.explode(F.lit(list(cell_sizes))))
        .withColumns(
            {name: F.col(name) - F.pmod(name, "cell_degrees") for name in corner_cols}
        )
        .groupBy(report_date().alias("day"), "cell_degrees", *corner_cols)
        .agg(*build_sum_aggregates("row_count", "confirmed", "deaths"))
    )


def outbreak_clusters(
    stats: DataFrame, end: date, cells_per_degree: int = 2, min_growth_percent: int = 5
) -> DataFrame:
    """Cluster adjacent grid cells whose cases grew by at least ``min_growth_percent`` in the week up to ``end``.

    Each cluster is identified by its minimum cell and may span country borders.
    """
    start_count = F.col("counts")[0]
    end_count = F.col("counts")[1]
    cell = F.struct(
        F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("row"),
        F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("col"),
    )
    cells = (
        pivot_counts_by_day(
            stats.filter(has_valid_coordinates()), [end - timedelta(days=7), end]
        )
        .filter(start_count.isNotNull() & end_count.isNotNull())
        .groupBy(cell.alias("cell"))
        .agg(
            F.sum(end_count - start_count).alias("new_cases"),
            F.sum(start_count).alias("earlier"),
        )
    )
    is_hotspot = (F.col("new_cases") > 0) & (
        100 * F.col("new_cases") >= min_growth_percent * F.col("earlier")
    )
    hotspots = materialize(cells.filter(is_hotspot).drop("earlier"))

    neighbours = [
        F.struct(
            (F.col("cell.row") + row_offset).alias("row"),
            (F.col("cell.col") + col_offset).alias("col"),
        )
        for row_offset, col_offset in _FORWARD_NEIGHBOUR_OFFSETS
    ]
    candidate_edges = hotspots.select(
        F.col("cell").alias("src"), F.explode(F.array(*neighbours)).alias("dst")
    )
    clusters = connected_components(
        candidate_edges.join(hotspots.select(F.col("cell").alias("dst")), "dst", "semi")
    )
    cluster_id = F.coalesce("component", "cell")
    return hotspots.join(
        clusters.withColumnRenamed("vertex", "cell"), "cell", "left"
    ).select(
        F.col("cell.row").alias("cell_row"),
        F.col("cell.col").alias("cell_col"),
        "new_cases",
        cluster_id.getField("row").alias("cluster_row"),
        cluster_id.getField("col").alias("cluster_col"),
        F.coalesce("component_size", F.lit(1)).alias("cluster_cells"),
    )


def check_nearest_neighbour_country(
    stats: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return each geolocated place with the country and distance of the nearest other place with a country code.

    The ``verdict`` is 'alone' if there is no such neighbour, 'uncoded' if the place itself has no code, and
    otherwise 'agrees' or 'differs' depending on whether the countries match. Distance ties go to the smallest
    country code. Coordinates are deduplicated before the search.
    """
    place_cols = ["country", "state", "latitude", "longitude"]
    codes = countries.select(
        F.col("alpha_2").alias("country"), F.lit(True).alias("is_coded")
    ).distinct()
    places = (
        stats.filter(has_valid_coordinates())
        .select(*place_cols)
        .distinct()
        .join(codes, "country", "left")
        .fillna(False)
    )
    places = materialize(
        places.withColumn(
            "point", to_unit_vector(F.col("latitude"), F.col("longitude"))
        )
    )
    # A place cannot be its own neighbour, so keep the countries of the first two places at each point.
    top_two_places = top_k(places.filter("is_coded"), ["point"], ["country"], 2)
    sites = materialize(
        top_two_places.groupBy("point").agg(
            collect_in_rank_order("country").alias("countries")
        )
    )

    nearest_sites = find_nearest_sites(
        places.select("point").distinct(),
        sites.select("point"),
        DISTANCE_TOLERANCE_KM / EARTH_RADIUS_KM,
    )
    distance_km = F.col("angle") * EARTH_RADIUS_KM
    first_country = F.get("countries", 0)
    neighbours = salted_join(
        nearest_sites,
        sites.withColumnRenamed("point", "site"),
        ["site"],
        spread_by="query",
    )
    neighbours = neighbours.groupBy(F.col("query").alias("point")).agg(
        F.min(distance_km).alias("km"),
        F.min(first_country).alias("far_country"),
        F.min(F.when(distance_km < DISTANCE_TOLERANCE_KM, first_country)).alias(
            "touching_country"
        ),
    )

    is_first_at_point = F.col("is_coded") & (F.col("country") == first_country)
    colocated_country = F.least(
        F.get("countries", is_first_at_point.cast("int")), "touching_country"
    )
    nearest_country = F.coalesce(colocated_country, "far_country")
    verdict = (
        F.when(nearest_country.isNull(), "alone")
        .when(~F.col("is_coded"), "uncoded")
        .when(nearest_country == F.col("country"), "agrees")
        .otherwise("differs")
    )
    point_lookup = materialize(neighbours.join(sites, "point", "full"))
    return salted_join(
        places, point_lookup, ["point"], F.struct("country", "state"), "left"
    ).select(
        *place_cols,
        nearest_country.alias("nearest_country"),
        F.when(colocated_country.isNotNull(), 0.0)
        .otherwise(F.col("km"))
        .alias("distance_km"),
        verdict.alias("verdict"),
    )
