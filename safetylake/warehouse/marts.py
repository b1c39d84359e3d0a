"""The six dashboard marts. Inputs can come from any source that has the columns of the joined star schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from safetylake.domain import HOTSPOT_GRID_DEGREES, UNKNOWN
from safetylake.functions import geo
from safetylake.functions.numbers import round_half_even
from safetylake.functions.sql import add_columns, named_columns
from safetylake.operators.frames import stack_levels
from safetylake.operators.lookup import LookupTable
from safetylake.session import run_in_parallel
from safetylake.warehouse.schema import MARTS
from safetylake.warehouse.star import StarSchema

# Maps each contributing factor's name in the condition impact mart to the column that holds its level.
CONDITION_FACTORS = {
    "Weather condition (police)": "weather_conditions_label",
    "Road surface": "road_surface_label",
    "Light conditions": "light_conditions_label",
    "Precipitation (measured)": "precipitation_band",
    "Temperature (measured)": "temperature_band",
    "Wind (measured)": "wind_band",
    "Speed limit": "speed_limit_label",
    "Urban / rural": "urban_rural_label",
    "Junction": "junction_detail_label",
    "Time band": "time_band",
}
VEHICLE_KEY = ("collision_index", "vehicle_reference")

_COUNTS = {
    "accidents": "count(*)",
    "fatal": "count_if(severity_key = 1)",
    "serious": "count_if(severity_key = 2)",
    "slight": "count_if(severity_key = 3)",
    "casualties": "sum(number_of_casualties)",
}
_KSI_RATE = round_half_even("(fatal + serious) / accidents", 4)


def aggregate_severity(
    collisions: DataFrame, *group_cols: str | Column, **extra_aggs: str
) -> DataFrame:
    """Compute total and per-severity collision counts, casualties and the KSI rate for each group."""
    return add_columns(
        collisions.groupBy(*group_cols).agg(*named_columns(**_COUNTS, **extra_aggs)),
        ksi_rate=_KSI_RATE,
    )


def aggregate_accidents_by_hour(collisions: DataFrame) -> DataFrame:
    return aggregate_severity(
        collisions, "year", "weekday_num", "weekday_name", "hour_key"
    )


def aggregate_accidents_by_day(collisions: DataFrame) -> DataFrame:
    """Aggregate severity by day. Weather averages reflect conditions at the collisions, not over the whole day."""
    daily_stats = aggregate_severity(
        collisions,
        "full_date",
        "year",
        "weekday_name",
        "is_weekend",
        mean_temperature_c="avg(temperature_c)",
        mean_precipitation_mm="avg(precipitation_mm)",
    )
    return daily_stats.select(*MARTS["agg_accidents_by_day"].columns)


def aggregate_accidents_by_road(collisions: DataFrame) -> DataFrame:
    return aggregate_severity(collisions, *MARTS["agg_accidents_by_road"].key)


def aggregate_condition_impact(collisions: DataFrame) -> DataFrame:
    """Aggregate severity by factor and level, covering all ten factors in one scan and one shuffle."""
    unpivoted = stack_levels(
        collisions,
        "factor",
        CONDITION_FACTORS,
        keep=["severity_key", "number_of_casualties"],
    )
    return aggregate_severity(unpivoted, "factor", "level")


def aggregate_location_hotspots(
    collisions: DataFrame, grid: float = HOTSPOT_GRID_DEGREES
) -> DataFrame:
    """Aggregate severity per grid cell and pick the police force with the most reports, breaking ties alphabetically."""
    grid_cols = named_columns(
        lat_step=geo.floor_grid_index("latitude", grid),
        lon_step=geo.floor_grid_index("longitude", grid),
    )
    force_stats = aggregate_severity(collisions, *grid_cols, "police_force_name")
    cell_stats = force_stats.groupBy("lat_step", "lon_step").agg(
        *named_columns(
            **{name: f"sum({name})" for name in _COUNTS},
            police_force_name="min(struct(-accidents, police_force_name)).police_force_name",
        )
    )
    latitude = geo.cell_centre("lat_step", grid)
    longitude = geo.cell_centre("lon_step", grid)
    hotspots = add_columns(
        cell_stats,
        hotspot_id=geo.point_id(latitude, longitude, 3),
        hotspot_lat=latitude,
        hotspot_lon=longitude,
        ksi_rate=_KSI_RATE,
    )
    return hotspots.select(*MARTS["mart_location_hotspots"].columns)


def with_vehicle_category(
    casualties: DataFrame, stored_vehicles: DataFrame
) -> DataFrame:
    """Add the category of the vehicle each casualty rode in or was hit by, defaulting to 'Unknown'."""
    category_lookup = LookupTable(
        stored_vehicles.select(*VEHICLE_KEY, "vehicle_category"), VEHICLE_KEY
    )
    return category_lookup.attach(casualties, spread_by=["casualty_reference"]).fillna(
        {"vehicle_category": UNKNOWN}
    )


def aggregate_vehicle_casualties(casualties: DataFrame) -> DataFrame:
    """Count casualties by vehicle category, role and severity. Expects the output of :func:`with_vehicle_category`."""
    return casualties.groupBy(*MARTS["agg_vehicle_casualty"].key).agg(
        *named_columns(casualties="count(*)")
    )


def build_marts(
    tables: Mapping[str, DataFrame], hotspot_grid: float = HOTSPOT_GRID_DEGREES
) -> dict[str, DataFrame]:
    """Build the marts from a stored star schema. Each mart joins only the dimensions it groups by."""
    star, casualties = run_in_parallel(
        tables["fact_accident"].sparkSession,
        lambda: StarSchema(tables),
        lambda: with_vehicle_category(tables["fact_casualty"], tables["fact_vehicle"]),
    )
    return {
        "agg_accidents_by_hour": aggregate_accidents_by_hour(
            star.joined_to("dim_date")
        ),
        "agg_accidents_by_day": aggregate_accidents_by_day(star.joined_to("dim_date")),
        "agg_accidents_by_road": aggregate_accidents_by_road(
            star.joined_to("dim_road", "dim_location")
        ),
        "agg_condition_impact": aggregate_condition_impact(
            star.joined_to("dim_time", "dim_road", "dim_location", "dim_weather")
        ),
        "mart_location_hotspots": aggregate_location_hotspots(
            star.joined_to("dim_location"), hotspot_grid
        ),
        "agg_vehicle_casualty": aggregate_vehicle_casualties(casualties),
    }
