"""SQL expressions for latitude/longitude grids and distances on a spherical Earth."""

import math

from safetylake.functions.numbers import round_half_even
from safetylake.functions.sql import literal

EARTH_RADIUS_KM = 6371.0
# Pad bounding boxes by about 10 cm so that rounding errors cannot exclude a point exactly at the search radius.
_BOX_MARGIN_DEGREES = 1e-6


def _grid_size_literal(grid_size: float) -> str:
    if not grid_size > 0:
        raise ValueError(f"the grid size must be positive, not {grid_size}")
    return literal(float(grid_size))


def nearest_grid_index(degrees: str, grid_size: float) -> str:
    """Return the index of the nearest grid line, rounding ties to the even index."""
    return f"int(rint({degrees} / {_grid_size_literal(grid_size)}))"


def floor_grid_index(degrees: str, grid_size: float) -> str:
    """Return the index of the grid line at or below the coordinate, which identifies the containing cell."""
    return f"int(floor(({degrees}) / {_grid_size_literal(grid_size)}))"


def grid_index_to_degrees(index: str, grid_size: float) -> str:
    return f"({index} * {_grid_size_literal(grid_size)})"


def nearest_grid_line(degrees: str, grid_size: float) -> str:
    return grid_index_to_degrees(nearest_grid_index(degrees, grid_size), grid_size)


def cell_centre(index: str, grid_size: float) -> str:
    """Return the centre coordinate of the cell that starts at grid line ``index``."""
    return round_half_even(
        f"{grid_index_to_degrees(index, grid_size)} + {literal(grid_size / 2)}", 4
    )


def point_id(latitude: str, longitude: str, scale: int) -> str:
    """Format coordinates as a key such as '52.00_-1.00'. Casting to decimal avoids '-0.00'."""
    return f"concat(CAST({latitude} AS DECIMAL(9, {scale})), '_', CAST({longitude} AS DECIMAL(9, {scale})))"


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Compute the great-circle distance using the haversine formula."""
    lat_term = f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
    lon_term = f"cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    half_angle = f"nanvl(asin(sqrt({lat_term} + {lon_term})), pi() / 2)"
    return f"({literal(2 * EARTH_RADIUS_KM)} * {half_angle})"


def max_latitude_delta(radius_km: float) -> str:
    """Return the maximum latitude offset, in degrees, within ``radius_km`` of a point."""
    return literal(math.degrees(radius_km / EARTH_RADIUS_KM) + _BOX_MARGIN_DEGREES)


def max_longitude_delta(latitude: str, radius_km: float) -> str:
    """Return the maximum longitude offset, in degrees, of a circle at ``latitude``, or 360 if it covers a pole."""
    sin_radius = math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi / 2))
    delta = f"degrees(asin({literal(sin_radius)} / cos(radians({latitude}))))"
    return f"(nanvl({delta}, 360D) + {literal(_BOX_MARGIN_DEGREES)})"
