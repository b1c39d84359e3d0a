"""Radius searches over rows with ``latitude`` and ``longitude``. The region must not cross the antimeridian."""

from pyspark.sql import DataFrame

from safetylake.functions import geo
from safetylake.functions.sql import add_columns, literal


def filter_within_radius(
    points_df: DataFrame, latitude: float, longitude: float, radius_km: float
) -> DataFrame:
    """Return the rows within ``radius_km`` of the given coordinates, with a ``distance_km`` column.

    A bounding box filter is applied first, because it can be pushed down to the file scan.
    """
    lat = literal(float(latitude))
    lon = literal(float(longitude))
    lat_delta = geo.max_latitude_delta(radius_km)
    lon_delta = geo.max_longitude_delta(lat, radius_km)
    candidates_df = points_df.filter(
        f"latitude >= {lat} - {lat_delta} AND latitude <= {lat} + {lat_delta}"
        f" AND longitude >= {lon} - {lon_delta} AND longitude <= {lon} + {lon_delta}"
    )
    with_distance_df = add_columns(
        candidates_df, distance_km=geo.distance_km(lat, lon, "latitude", "longitude")
    )
    return with_distance_df.filter(f"distance_km <= {literal(float(radius_km))}")


def explode_nearby_grid_points(
    points_df: DataFrame, grid_size: float, radius_km: float
) -> DataFrame:
    """Explode each row into one row per grid point (``lat_step``, ``lon_step``) within ``radius_km``.

    Nearby grid points are derived from the row's coordinates, so no join is needed, and the fan-out
    depends only on the radius and grid size, not on point density.
    """

    def explode_indices(degrees: str, delta: str) -> str:
        lower = geo.floor_grid_index(f"{degrees} - {delta}", grid_size)
        upper = geo.floor_grid_index(f"{degrees} + {delta}", grid_size)
        return f"explode(IF({lower} < {upper}, sequence({lower} + 1, {upper}), NULL))"

    exploded_df = points_df.selectExpr(
        "*",
        f"{explode_indices('latitude', geo.max_latitude_delta(radius_km))} AS lat_step",
    )
    exploded_df = exploded_df.selectExpr(
        "*",
        f"{explode_indices('longitude', geo.max_longitude_delta('latitude', radius_km))} AS lon_step",
    )
    grid_point = geo.grid_index_to_degrees(
        "lat_step", grid_size
    ), geo.grid_index_to_degrees("lon_step", grid_size)
    return exploded_df.filter(
        f"{geo.distance_km(*grid_point, 'latitude', 'longitude')} <= {literal(float(radius_km))}"
    )
