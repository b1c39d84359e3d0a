"""Dashboard queries over a data directory. Most accept an optional :class:`Selection`."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from safetylake.analytics import headlines, hotspots, patterns
from safetylake.analytics.selection import SELECT_ALL, Selection
from safetylake.domain import HOTSPOT_GRID_DEGREES
from safetylake.operators.proximity import filter_within_radius
from safetylake.sources.tables import read_table
from safetylake.warehouse.direct import RawData

CITY_CENTRE = (51.5072, -0.1276)
SEARCH_RADIUS_KM = 2.0
STANDARD_SELECTIONS = {
    "all": SELECT_ALL,
    "regional": Selection(years=[2024], nations=["Wales", "Scotland"], areas=["Rural"]),
    "force": Selection(forces=["Capital Ring"], severities=["Fatal", "Serious"]),
}


def _read_collisions(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    return selection.apply(read_table(spark, data_dir, "collision_features"))


def filtered_kpis(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, Selection] = STANDARD_SELECTIONS,
) -> DataFrame:
    """Return total, fatal and serious collisions, casualties, KSI rate and weather match rate per named selection."""
    collisions = RawData(spark, data_dir).collisions(
        labels=True, weather=["temperature_2m"]
    )
    return headlines.compute_kpis(collisions, selections)


def casualty_breakdown(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Count casualties by injury severity for each vehicle category, casualty class and age band."""
    raw_data = RawData(spark, data_dir)
    casualties = raw_data.casualties_with_vehicle_category()
    if selection != SELECT_ALL:
        casualties = headlines.filter_casualties(
            casualties, raw_data.collisions(labels=True), selection
        )
    return headlines.casualty_breakdown(casualties)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values for the year, nation, area and police force filters."""
    return patterns.filter_options(_read_collisions(spark, data_dir))


def severity_shares(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the distribution of collisions across the three severities."""
    return patterns.severity_shares(_read_collisions(spark, data_dir, selection))


def monthly_severity_trend(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Count collisions by calendar month and severity."""
    return patterns.monthly_trend(_read_collisions(spark, data_dir, selection))


def weekday_hour_heatmap(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return collision counts with one row per weekday and one column per hour."""
    return patterns.weekday_hour_grid(_read_collisions(spark, data_dir, selection))


def ksi_by_hour_and_weekday(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the KSI rate by hour of day and by weekday."""
    return patterns.ksi_by_hour_and_weekday(
        _read_collisions(spark, data_dir, selection)
    )


def factor_impact(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the levels of ten road and weather factors with their KSI rates, ranked by collision count."""
    return patterns.factor_impact(_read_collisions(spark, data_dir, selection))


def ksi_by_speed_and_area(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return KSI rates grouped by speed limit and urban or rural area."""
    return patterns.ksi_by_speed_and_area(_read_collisions(spark, data_dir, selection))


def hotspot_map_cells(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    grid_degrees: float = HOTSPOT_GRID_DEGREES,
    min_collisions: int = hotspots.MIN_COLLISIONS,
) -> DataFrame:
    """Return the hotspot grid points to plot on the map."""
    return hotspots.find_hotspots(
        _read_collisions(spark, data_dir, selection), grid_degrees, min_collisions
    )


def top_hotspots(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the top 15 hotspots by collision count."""
    return hotspots.rank_hotspots(hotspot_map_cells(spark, data_dir, selection))


def radius_search(
    spark: SparkSession,
    data_dir: str,
    point: tuple[float, float] = CITY_CENTRE,
    radius_km: float = SEARCH_RADIUS_KM,
) -> DataFrame:
    """Return collisions within ``radius_km`` of a (latitude, longitude) point, with their distances."""
    nearby_df = filter_within_radius(
        _read_collisions(spark, data_dir), *point, radius_km
    )
    return nearby_df.select(
        "collision_index", "latitude", "longitude", "severity_label", "distance_km"
    )


def hotspot_radius_counts(
    spark: SparkSession, data_dir: str, radius_km: float = SEARCH_RADIUS_KM
) -> DataFrame:
    """Count collisions, KSI collisions and casualties within ``radius_km`` of each hotspot."""
    collisions = _read_collisions(spark, data_dir)
    return hotspots.aggregate_within_radius(
        hotspots.find_hotspots(collisions), collisions, radius_km
    )
