"""Warehouse schema: the single source of truth for creating, loading, validating and documenting tables."""

from dataclasses import dataclass

from safetylake.domain import WEATHER_MEASURES
from safetylake.functions.sql import literal
from safetylake.operators.integrity import ForeignKey

# Column name -> (data type, comment). A column has the same definition in every table that uses it.
COLUMN_DEFINITIONS = {
    # Date and time
    "date_key": ("int", "The day as the number yyyymmdd"),
    "full_date": ("date", "The day"),
    "year": ("int", "Year of the day"),
    "quarter": ("int", "Quarter of the year, 1 to 4"),
    "month": ("int", "Month of the year, 1 to 12"),
    "month_name": ("string", "The month in English"),
    "day_of_month": ("int", "Day of the month, 1 to 31"),
    "weekday_num": ("int", "1 for Monday to 7 for Sunday"),
    "weekday_name": ("string", "The weekday in English"),
    "weekday": ("string", "The weekday in English"),
    "is_weekend": ("boolean", "Whether the day is a Saturday or a Sunday"),
    "season": ("string", "Season by whole months; winter starts in December"),
    "hour_key": ("int", "Hour on the local clock, 0 to 23"),
    "hour": ("int", "Hour on the local clock, 0 to 23"),
    "hour_label": ("string", "Start of the hour, such as 07:00"),
    "time_band": ("string", "Part of the day, named with its hours"),
    "is_peak_hour": ("boolean", "Whether the hour is one of 7 to 9 and 16 to 18"),
    "collision_datetime": (
        "timestamp_ntz",
        "When the collision happened, on the local clock",
    ),
    # Location
    "location_key": ("int", "Number of the location within one load"),
    "police_force_code": ("string", "Code of the force that took the report"),
    "police_force_name": (
        "string",
        "Name of the force that took the report; for a hotspot, the commonest",
    ),
    "police_force": ("string", "Name of the force that took the report"),
    "nation": ("string", "Nation in which that force works"),
    "local_authority_ons_district": ("string", "Statistical code of the district"),
    "urban_rural_label": ("string", "Kind of area"),
    "urban_or_rural": ("string", "Kind of area"),
    "weather_cell_id": (
        "string",
        "Nearest point of the weather grid, as latitude_longitude",
    ),
    "latitude": ("double", "Degrees north"),
    "longitude": ("double", "Degrees east"),
    "lsoa_code": ("string", "Statistical code of the neighbourhood"),
    "hotspot_id": ("string", "Centre of the grid cell, as latitude_longitude"),
    "hotspot_lat": ("double", "Centre of the grid cell, degrees north"),
    "hotspot_lon": ("double", "Centre of the grid cell, degrees east"),
    # Road
    "road_key": ("int", "Number of the kind of road within one load"),
    "first_road_class_label": ("string", "Class of the main road"),
    "first_road_class": ("string", "Class of the main road"),
    "road_type_label": ("string", "Layout of the road"),
    "road_type": ("string", "Layout of the road"),
    "speed_limit_label": ("string", "Signed limit in miles per hour, or Unknown"),
    "speed_limit": ("double", "Signed limit in miles per hour"),
    "junction_detail_label": ("string", "Kind of junction, if any"),
    "junction_detail": ("string", "Kind of junction, if any"),
    "junction_control_label": ("string", "What regulates the junction"),
    "junction_control": ("string", "What regulates the junction"),
    "special_conditions_at_site": ("string", "Works or defects at the site"),
    "carriageway_hazards": ("string", "Obstacles on the road"),
    # Weather and light
    "weather_key": ("int", "Number of the combination of conditions within one load"),
    "weather_conditions_label": ("string", "Weather as the report states it"),
    "weather_conditions": ("string", "Weather as the report states it"),
    "road_surface_label": ("string", "State of the surface as the report states it"),
    "road_surface_conditions": (
        "string",
        "State of the surface as the report states it",
    ),
    "light_conditions_label": ("string", "Daylight or street lighting"),
    "light_conditions": ("string", "Daylight or street lighting"),
    "temperature_band": ("string", "Band of the measured temperature"),
    "precipitation_band": ("string", "Band of the measured precipitation"),
    "wind_band": ("string", "Band of the measured wind speed"),
    "weather_matched": (
        "boolean",
        "Whether a temperature was measured in that cell and hour",
    ),
    "temperature_c": ("double", "Measured air temperature in degrees Celsius"),
    "precipitation_mm": ("double", "Measured precipitation of the hour in millimetres"),
    "rain_mm": ("double", "Measured rain of the hour in millimetres"),
    "snowfall_cm": ("double", "Measured snowfall of the hour in centimetres"),
    "wind_speed_kmh": ("double", "Measured wind speed in kilometres per hour"),
    "wind_gusts_kmh": ("double", "Measured gusts in kilometres per hour"),
    "cloud_cover_pct": ("double", "Measured share of the sky under cloud, in per cent"),
    "humidity_pct": ("double", "Measured relative humidity in per cent"),
    "wmo_weather_code": ("double", "Kind of weather by the international code table"),
    # Collision
    "collision_index": ("string", "The source's identifier of the collision"),
    "severity_key": ("int", "Worst injury: 1 fatal, 2 serious, 3 slight"),
    "severity": (
        "int",
        "What the model learns, the worst injury: 1 fatal, 2 serious, 3 slight",
    ),
    "collision_severity_key": ("int", "Worst injury in the vehicle's collision"),
    "severity_label": ("string", "Name of the severity"),
    "is_ksi": ("boolean", "Whether someone was killed or seriously injured"),
    "severity_rank": ("int", "Order for reports, worst first"),
    "police_attended_label": ("string", "Whether an officer came to the scene"),
    "number_of_vehicles": ("int", "Vehicles as the report counts them"),
    "number_of_casualties": ("int", "Casualties as the report counts them"),
    "n_pedestrian_casualties": ("int", "Casualty records of people on foot"),
    "n_fatal_casualties": ("int", "Casualty records of people killed"),
    "n_serious_casualties": ("int", "Casualty records of people seriously injured"),
    "n_child_casualties": ("int", "Casualty records of people younger than 16"),
    "pedestrian_involved": ("boolean", "Whether someone on foot was hurt"),
    "involves_pedal_cycle": ("boolean", "Whether one of the vehicles is a pedal cycle"),
    "involves_motorcycle": ("boolean", "Whether one of the vehicles is a motorcycle"),
    "involves_car": ("boolean", "Whether one of the vehicles is a car"),
    "involves_bus": ("boolean", "Whether one of the vehicles is a bus"),
    "involves_goods_vehicle": ("boolean", "Whether one of the vehicles carries goods"),
    "mean_driver_age": ("double", "Mean of the drivers' known ages"),
    "youngest_driver_age": ("double", "Least of the drivers' known ages"),
    # Vehicles and casualties
    "vehicle_reference": ("int", "Number of the vehicle in its collision"),
    "vehicle_type": ("string", "Kind of vehicle in full detail"),
    "vehicle_category": ("string", "Broad kind of vehicle"),
    "sex_of_driver": ("string", "The driver's sex"),
    "age_of_driver": ("double", "The driver's age in years"),
    "age_band_of_driver": ("string", "The driver's age band as reported"),
    "engine_capacity_cc": ("double", "Engine size in cubic centimetres"),
    "age_of_vehicle": ("double", "The vehicle's age in years"),
    "casualty_reference": ("int", "Number of the casualty in their collision"),
    "casualty_severity_key": (
        "int",
        "The casualty's own injury: 1 fatal, 2 serious, 3 slight",
    ),
    "casualty_severity": ("string", "Name of the casualty's own injury"),
    "casualty_class": ("string", "Whether the casualty drove, rode along or walked"),
    "casualty_type_group": (
        "string",
        "Pedestrian, or the broad kind of the casualty's vehicle",
    ),
    "sex_of_casualty": ("string", "The casualty's sex"),
    "age_of_casualty": ("double", "The casualty's age in years"),
    "age_band_of_casualty": ("string", "The casualty's age band as reported"),
    # Data mart measures
    "factor": ("string", "The circumstance by which collisions are grouped"),
    "level": ("string", "One value of the factor"),
    "accidents": ("bigint", "Collisions in the group"),
    "fatal": ("bigint", "Of these, the ones in which someone died"),
    "serious": ("bigint", "Of these, the ones whose worst injury was serious"),
    "slight": ("bigint", "Of these, the ones whose worst injury was slight"),
    "casualties": ("bigint", "People hurt in the group"),
    "ksi_rate": ("double", "Share of the collisions that were fatal or serious"),
    "mean_temperature_c": ("double", "Mean temperature at the day's collisions"),
    "mean_precipitation_mm": ("double", "Mean precipitation at the day's collisions"),
    # Audit
    "run_id": ("string", "The refresh that wrote the row"),
    "line_no": ("bigint", "Order of the entries in the log"),
    "step": ("string", "Step of the refresh"),
    "status": ("string", "Outcome"),
    "started_at_utc": ("string", "When the attempt began"),
    "finished_at_utc": ("string", "When the attempt ended"),
    "duration_s": ("double", "Length of the attempt in seconds"),
    "rows_in": ("bigint", "Rows that the step read"),
    "rows_out": ("bigint", "Rows that the step wrote"),
    "message": ("string", "Remark or error"),
    "source": ("string", "Who supplied the file"),
    "dataset": ("string", "What the file holds"),
    "url": ("string", "Where the file came from"),
    "extracted_at_utc": ("string", "When the file was landed"),
    "http_status": ("string", "Answer of the server, if the file was downloaded"),
    "row_count": ("bigint", "Lines after the header, or hours of a weather response"),
    "bytes": ("bigint", "Size of the landed file"),
    "sha256": ("string", "Checksum of the landed file"),
    "local_path": ("string", "Where the file lies in the raw layer"),
    "table_name": ("string", "Staged table of the record"),
    "record_id": ("string", "The record's key columns, joined by a bar"),
    "rule_id": ("string", "The broken rule"),
    "action": ("string", "REJECT dropped the row; NULLIFY blanked the value"),
    "field": ("string", "Column that the rule looks at"),
    "value": ("string", "What that column held"),
    "description": ("string", "What is wrong"),
    "source_file": ("string", "File from which the record came"),
}


@dataclass(frozen=True)
class TableSpec:
    """Table definition: its comment, columns in storage order, and primary key columns."""

    comment: str
    columns: tuple[str, ...]
    key: tuple[str, ...]

    @property
    def types(self) -> dict[str, str]:
        return {name: COLUMN_DEFINITIONS[name][0] for name in self.columns}

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {dtype} COMMENT {literal(COLUMN_DEFINITIONS[name][1])}"
            for name, dtype in self.types.items()
        )


def _table(comment: str, columns: str, key: str = "") -> TableSpec:
    return TableSpec(comment, tuple(columns.split()), tuple(key.split()))


_VEHICLE_FLAGS = "involves_pedal_cycle involves_motorcycle involves_car involves_bus involves_goods_vehicle"
_SEVERITY_COUNTS = "accidents fatal serious slight casualties ksi_rate"

DIMENSIONS = {
    "dim_date": _table(
        "Every day from the first to the last collision",
        "date_key full_date year quarter month month_name day_of_month weekday_num weekday_name is_weekend season",
        key="date_key",
    ),
    "dim_time": _table(
        "The 24 hours of the day",
        "hour_key hour_label time_band is_peak_hour",
        key="hour_key",
    ),
    "dim_location": _table(
        "The combinations of force, district, kind of area and weather cell that occur",
        """location_key police_force_code police_force_name nation local_authority_ons_district
        urban_rural_label weather_cell_id""",
        key="location_key",
    ),
    "dim_road": _table(
        "The combinations of road and junction attributes that occur",
        """road_key first_road_class_label road_type_label speed_limit_label junction_detail_label
        junction_control_label""",
        key="road_key",
    ),
    "dim_weather": _table(
        "The combinations of reported conditions and measured weather bands that occur",
        """weather_key weather_conditions_label road_surface_label light_conditions_label temperature_band
        precipitation_band wind_band""",
        key="weather_key",
    ),
    "dim_severity": _table(
        "The three grades of injury",
        "severity_key severity_label is_ksi severity_rank",
        key="severity_key",
    ),
}
FACTS = {
    "fact_accident": _table(
        "The clean collisions with their road users and measured weather",
        f"""collision_index date_key hour_key location_key road_key weather_key severity_key collision_datetime
        latitude longitude lsoa_code number_of_vehicles number_of_casualties n_pedestrian_casualties
        n_fatal_casualties n_serious_casualties n_child_casualties {_VEHICLE_FLAGS} mean_driver_age
        youngest_driver_age weather_matched {" ".join(WEATHER_MEASURES.values())} police_attended_label""",
        key="collision_index",
    ),
    "fact_vehicle": _table(
        "The vehicles of the clean collisions",
        """collision_index vehicle_reference date_key collision_severity_key vehicle_type vehicle_category
        sex_of_driver age_of_driver age_band_of_driver engine_capacity_cc age_of_vehicle""",
        key="collision_index vehicle_reference",
    ),
    "fact_casualty": _table(
        "The people hurt in the clean collisions",
        """collision_index casualty_reference vehicle_reference date_key casualty_severity_key casualty_severity
        casualty_class casualty_type_group sex_of_casualty age_of_casualty age_band_of_casualty""",
        key="collision_index casualty_reference",
    ),
}
MARTS = {
    "agg_accidents_by_hour": _table(
        "Severity by year, weekday and hour",
        f"year weekday_num weekday_name hour_key {_SEVERITY_COUNTS}",
        key="year weekday_num hour_key",
    ),
    "agg_accidents_by_day": _table(
        "Severity and mean weather by day",
        f"full_date year weekday_name is_weekend {_SEVERITY_COUNTS} mean_temperature_c mean_precipitation_mm",
        key="full_date",
    ),
    "agg_accidents_by_road": _table(
        "Severity by road class, layout, speed limit and kind of area",
        f"first_road_class_label road_type_label speed_limit_label urban_rural_label {_SEVERITY_COUNTS}",
        key="first_road_class_label road_type_label speed_limit_label urban_rural_label",
    ),
    "agg_condition_impact": _table(
        "Severity for each level of ten contributing factors",
        f"factor level {_SEVERITY_COUNTS}",
        key="factor level",
    ),
    "mart_location_hotspots": _table(
        "Severity by cell of the map grid",
        f"hotspot_id hotspot_lat hotspot_lon {_SEVERITY_COUNTS} police_force_name",
        key="hotspot_id",
    ),
    "agg_vehicle_casualty": _table(
        "Casualties by kind of vehicle, role and injury",
        "vehicle_category casualty_class casualty_severity casualties",
        key="vehicle_category casualty_class casualty_severity",
    ),
}
MODEL_TABLE = "ml_accident_features"
_MODEL_TABLES = {
    MODEL_TABLE: _table(
        "What is known when a collision is reported, and the severity that the model learns",
        f"""collision_index collision_datetime year month weekday hour latitude longitude weather_cell_id
        police_force nation local_authority_ons_district urban_or_rural first_road_class road_type speed_limit
        junction_detail junction_control light_conditions weather_conditions road_surface_conditions
        special_conditions_at_site carriageway_hazards number_of_vehicles number_of_casualties temperature_c
        precipitation_mm snowfall_cm wind_speed_kmh wind_gusts_kmh cloud_cover_pct humidity_pct weather_matched
        {_VEHICLE_FLAGS} pedestrian_involved mean_driver_age youngest_driver_age severity severity_label""",
        key="collision_index",
    )
}
AUDIT_TABLES = {
    "etl_run_log": _table(
        "Every attempt at a step of a refresh",
        "line_no run_id step status started_at_utc finished_at_utc duration_s rows_in rows_out message",
    ),
    "etl_ingestion_log": _table(
        "Every file that a refresh landed or went without",
        "run_id source dataset url extracted_at_utc status http_status row_count bytes sha256 local_path message",
    ),
    "dq_rejected_records": _table(
        "Every row dropped and every value blanked by a quality rule",
        "run_id table_name record_id rule_id action field value description source_file",
    ),
}

# Listed in load order: each table comes after the tables it references.
ANALYTICS_TABLES = DIMENSIONS | FACTS | MARTS | _MODEL_TABLES

FOREIGN_KEYS = (
    *(
        ForeignKey("fact_accident", table.key[0], name, table.key[0])
        for name, table in DIMENSIONS.items()
    ),
    ForeignKey("fact_vehicle", "collision_index", "fact_accident", "collision_index"),
    ForeignKey("fact_vehicle", "date_key", "dim_date", "date_key"),
    ForeignKey(
        "fact_vehicle", "collision_severity_key", "dim_severity", "severity_key"
    ),
    ForeignKey("fact_casualty", "collision_index", "fact_accident", "collision_index"),
    ForeignKey("fact_casualty", "date_key", "dim_date", "date_key"),
    ForeignKey(
        "fact_casualty", "casualty_severity_key", "dim_severity", "severity_key"
    ),
)
