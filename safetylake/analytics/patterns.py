"""Collision severity by time, road and weather factors, computed from the feature table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from safetylake.domain import (
    PRECIPITATION_BANDS,
    SEVERITIES,
    TEMPERATURE_BANDS,
    UNKNOWN,
    WIND_BANDS,
)
from safetylake.functions.calendar import WEEKDAYS, month_start
from safetylake.functions.numbers import percent
from safetylake.functions.sql import (
    add_columns,
    literal,
    named_columns,
    explode_structs,
    position_in,
    struct,
)
from safetylake.operators.frames import create_local_df, stack_levels
from safetylake.operators.ordering import add_row_numbers

IS_KSI = "severity IN (1, 2)"
MIN_ACCIDENTS_FOR_RATE = 30

FILTER_COLUMNS = ("year", "nation", "urban_or_rural", "police_force")
# Maps each factor's dashboard display name to the SQL expression for its level.
FACTORS = {
    "Police-recorded weather": "weather_conditions",
    "Measured precipitation": PRECIPITATION_BANDS.label("precipitation_mm"),
    "Measured temperature": TEMPERATURE_BANDS.label("temperature_c"),
    "Measured wind": WIND_BANDS.label("wind_speed_kmh"),
    "Road surface": "road_surface_conditions",
    "Light conditions": "light_conditions",
    "Speed limit": "bigint(speed_limit)",
    "Road type": "road_type",
    "Road class": "first_road_class",
    "Junction": "junction_detail",
}


def ksi_summary(collisions: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Compute the collision count, KSI count and KSI percentage for each group."""
    counts_df = collisions.groupBy(*group_cols).agg(
        *named_columns(accidents="count(*)", ksi=f"count_if({IS_KSI})")
    )
    return add_columns(counts_df, ksi_rate_pct=percent("ksi", "accidents", 2))


def filter_options(collisions: DataFrame) -> DataFrame:
    """Return the distinct values for each filter, numbered in ascending order."""
    options_df = stack_levels(
        collisions, "filter_name", {name: name for name in FILTER_COLUMNS}, keep=[]
    ).distinct()
    sort_cols = [expr("IF(filter_name = 'year', int(level), NULL)"), "level"]
    return add_row_numbers(
        options_df, "position", sort_cols, within=["filter_name"]
    ).withColumnRenamed("level", "option_value")


def severity_shares(collisions: DataFrame) -> DataFrame:
    """Return the count and percentage of each severity present in the data, most severe first."""
    counts_df = collisions.agg(
        *named_columns(
            total="count(*)",
            **{name: f"count_if(severity_label = '{name}')" for name in SEVERITIES},
        )
    )
    severity_structs = (
        struct(
            severity_label=literal(name),
            position=literal(position),
            collisions=name,
            share_pct=percent(name, "total", 2),
        )
        for position, name in enumerate(SEVERITIES, start=1)
    )
    return counts_df.selectExpr(explode_structs(severity_structs)).filter(
        "collisions > 0"
    )


def monthly_trend(collisions: DataFrame) -> DataFrame:
    by_month = collisions.groupBy(
        *named_columns(month_start=month_start("collision_datetime")), "severity_label"
    )
    return by_month.agg(*named_columns(collisions="count(*)"))


def weekday_hour_grid(collisions: DataFrame) -> DataFrame:
    """Pivot collision counts into seven weekday rows and columns h00 to h23. Empty hours are null to render as gaps."""
    cells_df = collisions.select(
        "weekday", *named_columns(cell="concat('h', lpad(string(hour), 2, '0'))")
    )
    pivoted_df = (
        cells_df.groupBy("weekday")
        .pivot("cell", [f"h{hour:02d}" for hour in range(24)])
        .count()
    )
    weekday_rows = (
        {"weekday": name, "weekday_num": number}
        for number, name in enumerate(WEEKDAYS, start=1)
    )
    return create_local_df(
        collisions.sparkSession, weekday_rows, "weekday string, weekday_num int"
    ).join(pivoted_df, "weekday", "left")


def ksi_by_hour_and_weekday(collisions: DataFrame) -> DataFrame:
    levels = stack_levels(
        collisions, "axis", {"hour": "hour", "weekday": "weekday"}, keep=["severity"]
    )
    position_expr = f"IF(axis = 'hour', int(level), {position_in('level', WEEKDAYS)})"
    return ksi_summary(levels, "axis", "level").select(
        "axis",
        "level",
        *named_columns(position=position_expr),
        "accidents",
        "ksi",
        "ksi_rate_pct",
    )


def factor_impact(
    collisions: DataFrame, min_accidents: int = MIN_ACCIDENTS_FOR_RATE
) -> DataFrame:
    """Rank each factor's levels by collision count. Samples under ``min_accidents`` are noisy and get a null KSI rate."""
    levels = stack_levels(collisions, "factor", FACTORS, keep=["severity"]).fillna(
        {"level": UNKNOWN}
    )
    rate_expr = f"IF(accidents >= {min_accidents}, ksi_rate_pct, NULL)"
    summary_df = add_columns(
        ksi_summary(levels, "factor", "level"), ksi_rate_pct=rate_expr
    )
    return add_row_numbers(
        summary_df, "position", [desc("accidents"), "level"], within=["factor"]
    )


def ksi_by_speed_and_area(collisions: DataFrame) -> DataFrame:
    known_limit_df = collisions.filter("speed_limit IS NOT NULL")
    return ksi_summary(
        known_limit_df, *named_columns(speed_limit="int(speed_limit)"), "urban_or_rural"
    )
