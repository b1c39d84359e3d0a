"""Enrich clean collisions for reporting with labels, calendar attributes, weather and road user aggregates."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from safetylake import domain
from safetylake.functions import calendar
from safetylake.functions.sql import (
    add_columns,
    is_in,
    literal,
    named_columns,
    nth,
    fill_null,
)
from safetylake.operators.frames import disable_broadcast, require_unique
from safetylake.operators.lookup import CodeMapper, LookupTable
from safetylake.session import run_in_parallel, materialize
from safetylake.sources.weather import READING_KEY, weather_cell_id

# Label column -> (code column, code list used to decode it).
COLLISION_LABELS = {
    "first_road_class_label": ("first_road_class", "first_road_class"),
    "road_type_label": ("road_type", "road_type"),
    "junction_detail_label": ("junction_detail", "junction_detail"),
    "junction_control_label": ("junction_control", "junction_control"),
    "light_conditions_label": ("light_conditions", "light_conditions"),
    "weather_conditions_label": ("weather_conditions", "weather_conditions"),
    "road_surface_label": ("road_surface_conditions", "road_surface_conditions"),
    "special_conditions_label": (
        "special_conditions_at_site",
        "special_conditions_at_site",
    ),
    "carriageway_hazards_label": ("carriageway_hazards", "carriageway_hazards"),
    "urban_rural_label": ("urban_or_rural_area", "urban_or_rural_area"),
    "police_attended_label": (
        "did_police_officer_attend_scene_of_accident",
        "police_attended",
    ),
    "police_force_name": ("police_force", "police_force"),
    "nation": ("police_force", "nation"),
}
VEHICLE_CATEGORY_LABEL = {"vehicle_category": ("vehicle_type", "vehicle_category")}

# Flag column -> vehicle category that sets it.
VEHICLE_FLAGS = {
    "involves_pedal_cycle": "Pedal cycle",
    "involves_motorcycle": "Motorcycle",
    "involves_car": "Car",
    "involves_bus": "Bus",
    "involves_goods_vehicle": "Goods vehicle",
}
DRIVER_AGES = {
    "mean_driver_age": "avg(age_of_driver)",
    "youngest_driver_age": "double(min(age_of_driver))",
}
# Count column -> predicate selecting the casualties to count.
CASUALTY_COUNTS = {
    "n_pedestrian_casualties": "casualty_class = 3",
    "n_fatal_casualties": "casualty_severity = 1",
    "n_serious_casualties": "casualty_severity = 2",
    "n_child_casualties": "age_of_casualty < 16",
}
BANDED_MEASURES = ("temperature_2m", "precipitation", "wind_speed_10m")
WEATHER_BANDS = {
    "temperature_band": domain.TEMPERATURE_BANDS.label("temperature_c"),
    "precipitation_band": domain.PRECIPITATION_BANDS.label("precipitation_mm"),
    "wind_band": domain.WIND_BANDS.label("wind_speed_kmh"),
}

# Staging columns that no warehouse table exposes.
_NON_REPORTING_COLUMNS = """row_id source_file collision_year location_easting_osgr location_northing_osgr date day_of_week
    time local_authority_highway first_road_number second_road_class trunk_road_flag""".split()


class CodeBook:
    """Maps codes to labels using (code_list, code, label) rows. Unmapped codes get a fallback label, not an error."""

    def __init__(self, code_labels: DataFrame) -> None:
        self._lists = CodeMapper(code_labels, "code_list", "code", "label")

    def label(
        self, df: DataFrame, label_specs: Mapping[str, tuple[str, str]]
    ) -> DataFrame:
        """Add label columns, using 'Unknown' for null codes and 'Unknown (code N)' for unmapped codes."""
        label_exprs = {
            label_col: f"coalesce({label_col}, concat('{domain.UNKNOWN} (code ', {code_col}, ')'), '{domain.UNKNOWN}')"
            for label_col, (code_col, _) in label_specs.items()
        }
        return add_columns(self._lists.translate(df, label_specs), **label_exprs)


def day_attributes(day: str) -> dict[str, str]:
    """Return SQL expressions for the date dimension columns."""
    return {
        "date_key": calendar.date_key(day),
        "full_date": day,
        "year": f"year({day})",
        "quarter": f"quarter({day})",
        "month": f"month({day})",
        "month_name": f"date_format({day}, 'MMMM')",
        "day_of_month": f"day({day})",
        "weekday_num": calendar.weekday_number(day),
        "weekday_name": calendar.weekday_name(day),
        "is_weekend": f"{calendar.weekday_number(day)} >= 6",
        "season": calendar.season(day),
    }


def hour_attributes(hour: str) -> dict[str, str]:
    """Return SQL expressions for the time dimension columns."""
    return {
        "hour_key": hour,
        "hour_label": f"concat(lpad(string({hour}), 2, '0'), ':00')",
        "time_band": domain.TIME_BANDS.label(hour),
        "is_peak_hour": is_in(hour, domain.PEAK_HOURS),
    }


def severity_attributes(code: str) -> dict[str, str]:
    """Return SQL expressions for the severity dimension columns."""
    return {
        "severity_key": code,
        "severity_label": nth(code, domain.SEVERITIES),
        "is_ksi": f"{code} <= 2",
        "severity_rank": code,
    }


def with_time_and_severity(collisions: DataFrame) -> DataFrame:
    """Add ``collision_datetime`` and the date, time and severity dimension attributes."""
    return add_columns(
        collisions,
        collision_datetime=calendar.at_clock_time(
            "collision_date", "collision_hour", "collision_minute"
        ),
        **day_attributes("collision_date"),
        **hour_attributes("collision_hour"),
        **severity_attributes("collision_severity"),
    )


def with_labels(collisions: DataFrame, codes: CodeBook) -> DataFrame:
    return add_columns(
        codes.label(collisions, COLLISION_LABELS),
        speed_limit_label=fill_null("string(speed_limit)", domain.UNKNOWN),
        police_force_code=fill_null("string(police_force)", domain.UNKNOWN),
    )


def with_weather_key(
    collisions: DataFrame, grid_degrees: float = domain.WEATHER_GRID_DEGREES
) -> DataFrame:
    """Add the weather join key: the collision's grid cell and hour."""
    return add_columns(
        collisions,
        weather_cell_id=weather_cell_id(grid_degrees),
        weather_time=calendar.at_clock_time("collision_date", "collision_hour"),
    )


def build_weather_lookup(materialized_readings: DataFrame) -> LookupTable:
    """Build a lookup of clean readings by cell and hour. Raise on duplicate keys, which would fan out the join."""
    join_keys = list(READING_KEY)
    lookup, _ = run_in_parallel(
        materialized_readings.sparkSession,
        lambda: LookupTable(
            materialized_readings.withColumnsRenamed(domain.WEATHER_MEASURES), join_keys
        ),
        lambda: require_unique(materialized_readings, join_keys, "the hourly weather"),
    )
    return lookup


def with_weather(
    collisions: DataFrame, weather: LookupTable, keys_of: DataFrame | None = None
) -> DataFrame:
    """Left join weather readings on the exact grid cell and hour, and add the weather bands.

    If ``collisions`` is expensive to compute, pass a cheaper DataFrame as ``keys_of`` to detect skewed keys.
    """
    joined = weather.attach(collisions, spread_by=["collision_index"], keys_of=keys_of)
    return add_columns(
        joined, weather_matched="temperature_c IS NOT NULL", **WEATHER_BANDS
    )


def with_road_users(
    collisions: DataFrame, vehicles: DataFrame, casualties: DataFrame, codes: CodeBook
) -> DataFrame:
    """Add vehicle category flags, driver ages and casualty counts, aggregating both child tables before joining."""
    flags = {
        name: f"bool_or(vehicle_category = {literal(category)})"
        for name, category in VEHICLE_FLAGS.items()
    }
    counts = {
        name: f"int(count_if({predicate}))"
        for name, predicate in CASUALTY_COUNTS.items()
    }
    categorised = codes.label(vehicles, VEHICLE_CATEGORY_LABEL)
    vehicle_aggs = disable_broadcast(
        categorised.groupBy("collision_index").agg(
            *named_columns(**flags, **DRIVER_AGES)
        )
    )
    casualty_aggs = disable_broadcast(
        casualties.groupBy("collision_index").agg(*named_columns(**counts))
    )
    joined = collisions.join(vehicle_aggs, "collision_index", "left").join(
        casualty_aggs, "collision_index", "left"
    )
    return joined.fillna(dict.fromkeys(flags, False) | dict.fromkeys(counts, 0))


def select_reporting_columns(collisions: DataFrame) -> DataFrame:
    return collisions.drop(*_NON_REPORTING_COLUMNS)


def enrich(
    collisions: DataFrame,
    vehicles: DataFrame,
    casualties: DataFrame,
    weather: LookupTable,
    codes: CodeBook,
    grid_degrees: float = domain.WEATHER_GRID_DEGREES,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Enrich clean collisions with every column the star schema needs. The result is cheap to read repeatedly.

    The joins run once and are materialized. Labels are added afterwards, so the joins carry codes instead of text.
    Weather is joined last to keep its measures out of the shuffle for the road user joins.
    """
    keyed = with_weather_key(
        with_road_users(
            select_reporting_columns(collisions), vehicles, casualties, codes
        ),
        grid_degrees,
    )
    joined = with_weather(
        keyed, weather, keys_of=with_weather_key(collisions, grid_degrees)
    ).drop(*WEATHER_BANDS)
    return with_time_and_severity(
        with_labels(add_columns(store(joined), **WEATHER_BANDS), codes)
    )
