"""Model inputs: 35 raw features cast to consistent types, plus 17 derived features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from safetylake.domain import (
    CATEGORY_FEATURES,
    FLAG_FEATURES,
    NUMERIC_FEATURES,
    UNKNOWN,
)
from safetylake.functions.sql import add_columns, map_lookup, named_columns, fill_null
from safetylake.operators.frames import stack_levels

# Comparisons propagate null measurements so that the imputer can flag the result as missing.
DERIVED_FEATURES = {
    "hour_sin": "sin(2 * pi() * hour / 24)",
    "hour_cos": "cos(2 * pi() * hour / 24)",
    "month_sin": "sin(2 * pi() * month / 12)",
    "month_cos": "cos(2 * pi() * month / 12)",
    "is_weekend": "weekday IN ('Saturday', 'Sunday')",
    "is_dark": "startswith(light_conditions, 'Darkness')",
    "is_dark_unlit": "light_conditions IN ('Darkness - lights unlit', 'Darkness - no lighting')",
    "is_wet_or_icy": "road_surface_conditions IN ('Wet or damp', 'Snow', 'Frost or ice', 'Flood over 3cm deep')",
    "measured_rain": "precipitation_mm > 0.1D",
    "is_freezing": "temperature_c <= 0",
    "high_speed_road": "speed_limit >= 60",
    "at_junction": "junction_detail NOT IN ('Not at junction', 'Unknown')",
    "single_vehicle": "number_of_vehicles <=> 1",
    "young_driver": "youngest_driver_age < 25",
    "vulnerable_road_user": "greatest(involves_pedal_cycle, involves_motorcycle, pedestrian_involved)",
    "speed_x_vehicles": "speed_limit * number_of_vehicles",
    "casualties_per_vehicle": "number_of_casualties / IF(number_of_vehicles < 1, 1, number_of_vehicles)",
}
NUMERIC_INPUTS = (*NUMERIC_FEATURES, *FLAG_FEATURES, *DERIVED_FEATURES)

# Inputs that are nullable in the model-ready table. In other datasets, any input can be null.
NULLABLE_INPUTS = (
    "speed_limit",
    "temperature_c",
    "precipitation_mm",
    "snowfall_cm",
    "wind_speed_kmh",
    "wind_gusts_kmh",
    "cloud_cover_pct",
    "humidity_pct",
    "mean_driver_age",
    "youngest_driver_age",
    "measured_rain",
    "is_freezing",
    "high_speed_road",
    "young_driver",
    "speed_x_vehicles",
)

_BOOLEAN_STRINGS = {"true": True, "True": True, "false": False, "False": False}


def level_expr(feature: str) -> str:
    """Return SQL for a category or flag as a string. Flags become 'True' or 'False', and null becomes 'Unknown'."""
    expr = (
        f"CASE {feature} WHEN TRUE THEN 'True' WHEN FALSE THEN 'False' END"
        if feature in FLAG_FEATURES
        else feature
    )
    return fill_null(expr, UNKNOWN)


def count_levels(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return (feature, level, row_count) for categorical and flag features in a single scan."""
    levels_df = stack_levels(
        df, "feature", {name: level_expr(name) for name in features}, keep=[]
    )
    return levels_df.groupBy("feature", "level").agg(
        *named_columns(row_count="count(*)")
    )


def engineer_features(df: DataFrame) -> DataFrame:
    """Cast numerics and flags to double, fill null categories with 'Unknown', and add the derived features.

    Raw features missing from ``df`` are treated as null. This is the first step of both training and scoring.
    """
    dtypes = dict(df.dtypes)

    def raw_expr(name: str) -> str:
        if name not in dtypes:
            return "NULL"
        return (
            map_lookup(name, _BOOLEAN_STRINGS)
            if name in FLAG_FEATURES and dtypes[name] == "string"
            else name
        )

    typed_df = add_columns(
        df,
        **{
            name: fill_null(f"string({raw_expr(name)})", UNKNOWN)
            for name in CATEGORY_FEATURES
        },
        **{
            name: f"nanvl(try_cast({raw_expr(name)} AS DOUBLE), NULL)"
            for name in NUMERIC_FEATURES + FLAG_FEATURES
        },
    )
    return add_columns(
        typed_df, **{name: f"double({expr})" for name, expr in DERIVED_FEATURES.items()}
    )
