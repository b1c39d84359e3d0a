"""Domain constants shared by the warehouse, dashboards and model."""

from safetylake.functions.bands import Bands

UNKNOWN = "Unknown"

# Labels for severity codes 1, 2 and 3. KSI (killed or seriously injured) covers the first two.
SEVERITIES = ("Fatal", "Serious", "Slight")

# Bounding box for Great Britain, in degrees. Bounds are inclusive.
LATITUDE_RANGE = (49.8, 61.0)
LONGITUDE_RANGE = (-8.7, 1.9)

REPORTING_YEARS = (2023, 2024)
WEATHER_GRID_DEGREES = 1.0
HOTSPOT_GRID_DEGREES = 0.05

# Maps the weather archive's hourly field names to warehouse column names.
WEATHER_MEASURES = {
    "temperature_2m": "temperature_c",
    "precipitation": "precipitation_mm",
    "rain": "rain_mm",
    "snowfall": "snowfall_cm",
    "wind_speed_10m": "wind_speed_kmh",
    "wind_gusts_10m": "wind_gusts_kmh",
    "cloud_cover": "cloud_cover_pct",
    "relative_humidity_2m": "humidity_pct",
    "weather_code": "wmo_weather_code",
}

# Reporting bands for weather measurements and time of day.
TEMPERATURE_BANDS = Bands(
    (0, 5, 10, 15, 20), ("Below 0C", "0-5C", "5-10C", "10-15C", "15-20C", "Above 20C")
)
PRECIPITATION_BANDS = Bands(
    (0, 0.5, 2),
    ("Dry (0 mm/h)", "Light (<0.5 mm/h)", "Moderate (0.5-2 mm/h)", "Heavy (>2 mm/h)"),
    cut_in_lower_band=True,
)
WIND_BANDS = Bands(
    (20, 40, 60),
    (
        "Calm/light (<20 km/h)",
        "Moderate (20-40 km/h)",
        "Strong (40-60 km/h)",
        "Gale (60+ km/h)",
    ),
)
TIME_BANDS = Bands(
    (6, 10, 16, 20),
    (
        "Night (00-05)",
        "Morning peak (06-09)",
        "Daytime (10-15)",
        "Evening peak (16-19)",
        "Late evening (20-23)",
    ),
)
PEAK_HOURS = (7, 8, 9, 16, 17, 18)

# Casualty age bands, youngest first.
AGE_BANDS = (
    "0-5",
    "6-10",
    "11-15",
    "16-20",
    "21-25",
    "26-35",
    "36-45",
    "46-55",
    "56-65",
    "66-75",
    "Over 75",
)

# The severity model's 35 raw features, all available when a collision is reported.
CATEGORY_FEATURES = (
    "weekday",
    "police_force",
    "nation",
    "urban_or_rural",
    "first_road_class",
    "road_type",
    "junction_detail",
    "junction_control",
    "light_conditions",
    "weather_conditions",
    "road_surface_conditions",
    "special_conditions_at_site",
    "carriageway_hazards",
)
NUMERIC_FEATURES = (
    "hour",
    "month",
    "latitude",
    "longitude",
    "speed_limit",
    "number_of_vehicles",
    "number_of_casualties",
    "temperature_c",
    "precipitation_mm",
    "snowfall_cm",
    "wind_speed_kmh",
    "wind_gusts_kmh",
    "cloud_cover_pct",
    "humidity_pct",
    "mean_driver_age",
    "youngest_driver_age",
)
FLAG_FEATURES = (
    "involves_pedal_cycle",
    "involves_motorcycle",
    "involves_car",
    "involves_bus",
    "involves_goods_vehicle",
    "pedestrian_involved",
)
RAW_FEATURES = CATEGORY_FEATURES + NUMERIC_FEATURES + FLAG_FEATURES
