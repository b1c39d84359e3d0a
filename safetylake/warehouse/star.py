"""Build and join the star schema: six dimensions, three fact tables and the model feature table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from safetylake.domain import SEVERITIES, UNKNOWN
from safetylake.functions import calendar
from safetylake.functions.sql import named_columns, nth
from safetylake.operators.lookup import LookupTable
from safetylake.operators.ordering import add_row_numbers
from safetylake.session import parallel_map
from safetylake.warehouse import enrichment
from safetylake.warehouse.enrichment import CodeBook
from safetylake.warehouse.schema import ANALYTICS_TABLES, DIMENSIONS, MODEL_TABLE

# Dimensions built from the distinct attribute combinations in the collisions.
JUNK_DIMENSIONS = ("dim_location", "dim_road", "dim_weather")

VIEW_COLUMNS = """collision_index latitude longitude number_of_casualties number_of_vehicles temperature_c
    precipitation_mm wind_speed_kmh weather_matched full_date year month weekday_name weekday_num is_weekend season
    hour_key hour_label time_band is_peak_hour police_force_name nation urban_rural_label first_road_class_label
    road_type_label speed_limit_label junction_detail_label weather_conditions_label road_surface_label
    light_conditions_label temperature_band precipitation_band wind_band severity_label is_ksi""".split()

_PEDESTRIAN_TYPE = 0


def _conform_to_schema(
    rows: DataFrame, table: str, /, **column_exprs: str
) -> DataFrame:
    """Select and cast the table's columns in schema order. Columns not in ``column_exprs`` are selected by name."""
    column_types = ANALYTICS_TABLES[table].types.items()
    return rows.selectExpr(
        *(
            f"CAST({column_exprs.get(name, name)} AS {dtype}) AS {name}"
            for name, dtype in column_types
        )
    )


def _get_attribute_columns(dimension: str) -> list[str]:
    spec = DIMENSIONS[dimension]
    return [name for name in spec.columns if name not in spec.key]


def build_date_dimension(collisions: DataFrame) -> DataFrame:
    """Build one row per day from the first to the last collision, so days without collisions show as report gaps."""
    date_range_df = collisions.agg(
        *named_columns(first_day="min(collision_date)", last_day="max(collision_date)")
    )
    days_df = date_range_df.selectExpr("explode(sequence(first_day, last_day)) AS day")
    return days_df.select(*named_columns(**enrichment.day_attributes("day")))


def build_time_dimension(spark: SparkSession) -> DataFrame:
    return spark.range(0, 24, numPartitions=1).select(
        *named_columns(**enrichment.hour_attributes("int(id)"))
    )


def build_severity_dimension(spark: SparkSession) -> DataFrame:
    codes_df = spark.range(1, len(SEVERITIES) + 1, numPartitions=1)
    return codes_df.select(*named_columns(**enrichment.severity_attributes("int(id)")))


def build_junk_dimension(collisions: DataFrame, dimension: str) -> DataFrame:
    """Assign surrogate keys to the distinct attribute combinations, sorted so keys don't depend on row order."""
    attributes = _get_attribute_columns(dimension)
    members_df = collisions.select(*attributes).fillna(UNKNOWN).distinct()
    return _conform_to_schema(
        add_row_numbers(members_df, DIMENSIONS[dimension].key[0], attributes), dimension
    )


def build_dimension(collisions: DataFrame, dimension: str) -> DataFrame:
    """Build the named dimension from enriched collisions."""
    match dimension:
        case "dim_date":
            return build_date_dimension(collisions)
        case "dim_time":
            return build_time_dimension(collisions.sparkSession)
        case "dim_severity":
            return build_severity_dimension(collisions.sparkSession)
        case _:
            return build_junk_dimension(collisions, dimension)


def accident_fact(
    collisions: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Build ``fact_accident`` from fully enriched collisions, replacing dimension attributes with surrogate keys."""
    lookups = parallel_map(
        collisions.sparkSession,
        JUNK_DIMENSIONS,
        lambda name: LookupTable(dimensions[name], _get_attribute_columns(name)),
    )
    filled_df = collisions.fillna(
        UNKNOWN, [column for name in lookups for column in _get_attribute_columns(name)]
    )
    keyed_df = filled_df
    for lookup in lookups.values():
        keyed_df = lookup.attach(
            keyed_df, spread_by=["collision_index"], keys_of=filled_df
        )
    return _conform_to_schema(
        keyed_df, "fact_accident", lsoa_code="lsoa_of_accident_location"
    )


def vehicle_fact(vehicles: DataFrame, codebook: CodeBook) -> DataFrame:
    """Build ``fact_vehicle`` from cleaned vehicles that include their collision's date and severity."""
    labels = {
        "type_label": ("vehicle_type", "vehicle_type"),
        "sex_label": ("sex_of_driver", "sex"),
        "age_band_label": ("age_band_of_driver", "age_band"),
    }
    return _conform_to_schema(
        codebook.label(vehicles, labels | enrichment.VEHICLE_CATEGORY_LABEL),
        "fact_vehicle",
        date_key=calendar.date_key("collision_date"),
        collision_severity_key="collision_severity",
        vehicle_type="type_label",
        sex_of_driver="sex_label",
        age_band_of_driver="age_band_label",
        engine_capacity_cc="IF(engine_capacity_cc > 0, engine_capacity_cc, NULL)",
        age_of_vehicle="IF(age_of_vehicle >= 0, age_of_vehicle, NULL)",
    )


def casualty_fact(casualties: DataFrame, codebook: CodeBook) -> DataFrame:
    """Build ``fact_casualty`` from cleaned casualties that include their collision's date."""
    labels = {
        "class_label": ("casualty_class", "casualty_class"),
        "type_label": ("casualty_type", "vehicle_category"),
        "sex_label": ("sex_of_casualty", "sex"),
        "age_band_label": ("age_band_of_casualty", "age_band"),
    }
    return _conform_to_schema(
        codebook.label(casualties, labels),
        "fact_casualty",
        date_key=calendar.date_key("collision_date"),
        casualty_severity_key="casualty_severity",
        casualty_severity=nth("casualty_severity", SEVERITIES),
        casualty_class="class_label",
        casualty_type_group=f"IF(casualty_type = {_PEDESTRIAN_TYPE}, 'Pedestrian', type_label)",
        sex_of_casualty="sex_label",
        age_band_of_casualty="age_band_label",
    )


def build_model_table(stored_collisions: DataFrame) -> DataFrame:
    """Select the model's features and label, sorted by time so that time-range queries can skip files.

    Police attendance and casualty injuries depend on the severity, so they are excluded to avoid target leakage.
    """
    features_df = _conform_to_schema(
        stored_collisions,
        MODEL_TABLE,
        weekday="weekday_name",
        hour="collision_hour",
        police_force="police_force_name",
        urban_or_rural="urban_rural_label",
        first_road_class="first_road_class_label",
        road_type="road_type_label",
        junction_detail="junction_detail_label",
        junction_control="junction_control_label",
        light_conditions="light_conditions_label",
        weather_conditions="weather_conditions_label",
        road_surface_conditions="road_surface_label",
        special_conditions_at_site="special_conditions_label",
        carriageway_hazards="carriageway_hazards_label",
        pedestrian_involved="n_pedestrian_casualties > 0",
        severity="collision_severity",
    )
    # The secondary sort key avoids partition skew when many rows share a timestamp.
    return features_df.orderBy("collision_datetime", "collision_index")


class StarSchema:
    """Joins the stored accident fact to its dimensions, each sized once to decide whether to broadcast it."""

    def __init__(self, tables: Mapping[str, DataFrame]) -> None:
        self._fact = tables["fact_accident"]
        self._dimensions = parallel_map(
            self._fact.sparkSession,
            DIMENSIONS,
            lambda name: LookupTable(tables[name], DIMENSIONS[name].key),
        )

    def joined_to(self, *dimensions: str) -> DataFrame:
        """Join the fact table to the named dimensions only."""
        joined_df = self._fact
        for name in dimensions:
            joined_df = self._dimensions[name].attach(
                joined_df, ["collision_index"], "inner", keys_of=self._fact
            )
        return joined_df

    def accident_view(self) -> DataFrame:
        """Return the denormalized accident view for analysts."""
        return self.joined_to(*DIMENSIONS).select(*VIEW_COLUMNS)
