"""Identify the hourly weather responses a refresh needs, land them, and parse them into readings."""

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame

from safetylake.domain import (
    LATITUDE_RANGE,
    LONGITUDE_RANGE,
    WEATHER_GRID_DEGREES,
    WEATHER_MEASURES,
)
from safetylake.executor_files import write_content_to_file, with_file_content
from safetylake.functions import geo
from safetylake.functions.parsing import (
    decimal_number,
    finite_or_null,
    parse_json_object,
    parse_local_timestamp,
)
from safetylake.functions.sql import (
    add_columns,
    between,
    ddl,
    pushdown_barrier,
    literal,
    named_columns,
)
from safetylake.operators.duplicates import deduplicate
from safetylake.operators.frames import repartition_small_input
from safetylake.sources.landing import size_and_checksum
from safetylake.storage import Folder

RESPONSE_SCHEMA = "file_name string, body string"
READING_KEY = {"weather_cell_id": "string", "weather_time": "timestamp_ntz"}
READING_TYPES = READING_KEY | dict.fromkeys(WEATHER_MEASURES, "double")
ARCHIVE_LAG = timedelta(days=7)

# Index table listing a landed folder's JSON files, with the run that fetched each from the archive and the fetch time.
INDEX = "index"
INDEX_SCHEMA = """file_name string, file_path string, fetched_by string, fetched_at timestamp_ntz,
    row_count bigint, bytes bigint, sha256 string"""


def weather_cell_id(grid_degrees: float) -> str:
    """Build SQL for the id of the weather grid point nearest to the row's coordinates."""
    return geo.point_id(
        geo.nearest_grid_line("latitude", grid_degrees),
        geo.nearest_grid_line("longitude", grid_degrees),
        2,
    )


def get_required_files(
    collisions: DataFrame, grid_degrees: float = WEATHER_GRID_DEGREES
) -> DataFrame:
    """Return the distinct (grid cell, year) pairs of staged collisions, each with its response's ``file_name``."""
    valid_collisions = collisions.filter(
        f"collision_date IS NOT NULL AND {between('latitude', LATITUDE_RANGE)}"
        f" AND {between('longitude', LONGITUDE_RANGE)}"
    )
    cell_years = valid_collisions.select(
        *named_columns(
            year="year(collision_date)",
            cell_lat=geo.nearest_grid_line("latitude", grid_degrees),
            cell_lon=geo.nearest_grid_line("longitude", grid_degrees),
        )
    ).distinct()
    cell_id = geo.point_id("cell_lat", "cell_lon", 2)
    return add_columns(
        cell_years,
        weather_cell_id=cell_id,
        file_name=f"concat('cell_', {cell_id}, '_', year, '.json')",
    )


def build_fetch_worklist(
    required_files: DataFrame, landed_files: DataFrame, run_date: date
) -> DataFrame:
    """Build one request per required file, with status 'cached' if it is in ``landed_files`` and 'fetch' otherwise."""
    return required_files.join(
        landed_files.selectExpr("file_name", "'cached' AS status"), "file_name", "left"
    ).select(
        "weather_cell_id",
        "year",
        "cell_lat",
        "cell_lon",
        *named_columns(
            start_date="make_date(year, 1, 1)",
            end_date=f"least(make_date(year, 12, 31), {literal(run_date - ARCHIVE_LAG)})",
            status="coalesce(status, 'fetch')",
        ),
    )


def with_fetch_metadata(responses: DataFrame, run_id: str) -> DataFrame:
    """Add the run id (``fetched_by``) and current UTC time (``fetched_at``) to (file_name, body) rows."""
    now = datetime.now(UTC).replace(tzinfo=None)
    return responses.select(
        "file_name",
        "body",
        *named_columns(fetched_by=literal(run_id), fetched_at=literal(now)),
    )


def write_responses(responses: DataFrame, folder: Folder) -> DataFrame:
    """Write each response body unchanged to a JSON file, and return the folder's index."""
    hour_count = (
        "bigint(coalesce(json_array_length(get_json_object(body, '$.hourly.time')), 0))"
    )
    index = repartition_small_input(responses, "file_name").select(
        "file_name",
        write_content_to_file((folder / "files").uri, "file_name", "body").alias(
            "file_path"
        ),
        "fetched_by",
        "fetched_at",
        *named_columns(row_count=hour_count, **size_and_checksum("body")),
    )
    return (folder / INDEX).write_table(index)


def with_bodies(index: DataFrame) -> DataFrame:
    return with_file_content(
        repartition_small_input(index, "file_path"), "file_path", "body"
    )


def read_responses(folder: Folder) -> DataFrame:
    """Read the responses landed in ``folder`` as (file_name, body) rows."""
    return with_bodies(
        (folder / INDEX).read_table("file_name string, file_path string")
    ).drop("file_path")


def _parse_responses(responses: DataFrame, hourly_fields: list[str]) -> DataFrame:
    """Parse responses, reading array elements as strings so that one 'n/a' does not null out the whole array."""
    schema = f"requested_cell_id STRING, hourly STRUCT<{ddl(dict.fromkeys(hourly_fields, 'ARRAY<STRING>'))}>"
    parsed = repartition_small_input(responses, "file_name").selectExpr(
        "file_name",
        f"{pushdown_barrier(parse_json_object('body', schema))} AS response",
    )
    skip_reason = """CASE
        WHEN response IS NULL THEN 'not a complete JSON object'
        WHEN response.requested_cell_id IS NULL THEN 'names no grid cell'
        WHEN coalesce(array_size(response.hourly.time), 0) = 0 THEN 'holds no hours' END"""
    return add_columns(parsed, reason=skip_reason)


def find_skipped_responses(responses: DataFrame) -> DataFrame:
    """Return (file_name, reason) for responses that produce no readings."""
    return (
        _parse_responses(responses, ["time"])
        .filter("reason IS NOT NULL")
        .select("file_name", "reason")
    )


def extract_hourly_readings(
    responses: DataFrame, measures: Collection[str] = tuple(WEATHER_MEASURES)
) -> DataFrame:
    """Explode the parallel arrays of (file_name, body) responses into one reading per grid cell and local hour.

    Duplicates from overlapping files or the repeated hour at the end of DST are resolved by keeping the entire first row.
    Measures not listed in ``measures`` are not parsed and are returned as null.
    """
    valid_responses = _parse_responses(responses, ["time", *measures]).filter(
        "reason IS NULL"
    )
    arrays = valid_responses.selectExpr(
        "file_name",
        "response.requested_cell_id AS weather_cell_id",
        "response.hourly.*",
    )
    zipped_arrays = f"arrays_zip(time, {', '.join(measures)})"
    non_null_arrays = add_columns(
        arrays, **{name: f"coalesce({name}, array())" for name in measures}
    )
    exploded = non_null_arrays.selectExpr(
        "file_name",
        "weather_cell_id",
        "size(time) AS hours",
        f"posexplode({zipped_arrays}) AS (position, entry)",
    )
    numeric_exprs = {name: decimal_number(f"entry.{name}") for name in measures}
    readings = exploded.filter("position < hours").select(
        "file_name",
        "position",
        "weather_cell_id",
        *named_columns(
            weather_time=parse_local_timestamp("entry.time"), **numeric_exprs
        ),
    )
    deduplicated = deduplicate(
        readings, list(READING_KEY), order=["file_name", "position"]
    )
    measure_exprs = {
        name: finite_or_null(name) if name in measures else "double(NULL)"
        for name in WEATHER_MEASURES
    }
    return deduplicated.select(*READING_KEY, *named_columns(**measure_exprs))
