"""Collision hotspots on a configurable spatial grid, computed from the feature table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number

from safetylake.analytics.patterns import IS_KSI
from safetylake.domain import HOTSPOT_GRID_DEGREES
from safetylake.functions import geo
from safetylake.functions.numbers import percent
from safetylake.functions.sql import named_columns
from safetylake.operators.proximity import explode_nearby_grid_points

MIN_COLLISIONS = 10
TOP_HOTSPOTS = 15

_GRID_KEY = ["lat_step", "lon_step"]


def find_hotspots(
    collisions: DataFrame,
    grid_degrees: float = HOTSPOT_GRID_DEGREES,
    min_collisions: int = MIN_COLLISIONS,
) -> DataFrame:
    """Snap collisions to the nearest grid point and return points with at least ``min_collisions`` collisions.

    The hotspot mart aggregates by the cells between grid lines, so its grid is offset by half a cell.
    """
    grid_cols = named_columns(
        lat_step=geo.nearest_grid_index("latitude", grid_degrees),
        lon_step=geo.nearest_grid_index("longitude", grid_degrees),
    )
    counts_df = collisions.groupBy(*grid_cols).agg(
        *named_columns(collisions="count(*)", ksi=f"count_if({IS_KSI})")
    )
    return counts_df.filter(f"collisions >= {min_collisions}").select(
        *_GRID_KEY,
        *named_columns(
            cell_lat=geo.grid_index_to_degrees("lat_step", grid_degrees),
            cell_lon=geo.grid_index_to_degrees("lon_step", grid_degrees),
        ),
        "collisions",
        "ksi",
        *named_columns(ksi_rate_pct=percent("ksi", "collisions", 1)),
    )


def rank_hotspots(points: DataFrame, top_n: int = TOP_HOTSPOTS) -> DataFrame:
    """Return the ``top_n`` points ranked by collision count, breaking ties by ascending latitude, then longitude."""
    sort_cols = [desc("collisions"), *_GRID_KEY]
    top_df = points.orderBy(*sort_cols).limit(top_n)
    return top_df.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("position"), "*"
    )


def aggregate_within_radius(
    points: DataFrame,
    collisions: DataFrame,
    radius_km: float,
    grid_degrees: float = HOTSPOT_GRID_DEGREES,
) -> DataFrame:
    """Count collisions, KSI collisions and casualties within ``radius_km`` of each point in a single query."""
    agg_exprs = {
        "nearby_collisions": "count(*)",
        "nearby_ksi": f"count_if({IS_KSI})",
        "nearby_casualties": "sum(number_of_casualties)",
    }
    nearby_counts_df = (
        explode_nearby_grid_points(collisions, grid_degrees, radius_km)
        .groupBy(*_GRID_KEY)
        .agg(*named_columns(**agg_exprs))
    )
    return (
        points.select(*_GRID_KEY)
        .join(nearby_counts_df, _GRID_KEY, "left")
        .fillna(0, list(agg_exprs))
    )
