"""Schemas and header-based parsing for the coded CSV releases of collisions, vehicles and casualties."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from safetylake.functions.parsing import trim_whitespace
from safetylake.functions.sql import (
    pushdown_barrier,
    literal,
    literal_array,
    map_lookup,
    named_columns,
)
from safetylake.operators.frames import repartition_small_input
from safetylake.operators.lookup import LookupTable
from safetylake.operators.ordering import running_total


@dataclass(frozen=True, eq=False)
class Dataset:
    """A source dataset, defined by its file name prefix, target table and field types."""

    name: str
    table: str
    fields: Mapping[str, str]

    @property
    def text_fields(self) -> dict[str, str]:
        """The all-string schema used before staging."""
        return dict.fromkeys(self.fields, "string")


COLLISIONS = Dataset(
    "collision",
    "collisions",
    {
        "collision_index": "string",
        "collision_year": "int",
        "latitude": "double",
        "longitude": "double",
        "location_easting_osgr": "double",
        "location_northing_osgr": "double",
        "police_force": "int",
        "collision_severity": "int",
        "number_of_vehicles": "int",
        "number_of_casualties": "int",
        "date": "string",
        "day_of_week": "int",
        "time": "string",
        "local_authority_ons_district": "string",
        "local_authority_highway": "string",
        "first_road_class": "int",
        "first_road_number": "int",
        "road_type": "int",
        "speed_limit": "int",
        "junction_detail": "int",
        "junction_control": "int",
        "second_road_class": "int",
        "light_conditions": "int",
        "weather_conditions": "int",
        "road_surface_conditions": "int",
        "special_conditions_at_site": "int",
        "carriageway_hazards": "int",
        "urban_or_rural_area": "int",
        "did_police_officer_attend_scene_of_accident": "int",
        "trunk_road_flag": "int",
        "lsoa_of_accident_location": "string",
    },
)
VEHICLES = Dataset(
    "vehicle",
    "vehicles",
    {
        "collision_index": "string",
        "vehicle_reference": "int",
        "vehicle_type": "int",
        "vehicle_manoeuvre": "int",
        "skidding_and_overturning": "int",
        "first_point_of_impact": "int",
        "sex_of_driver": "int",
        "age_of_driver": "int",
        "age_band_of_driver": "int",
        "engine_capacity_cc": "int",
        "propulsion_code": "int",
        "age_of_vehicle": "int",
    },
)
CASUALTIES = Dataset(
    "casualty",
    "casualties",
    {
        "collision_index": "string",
        "vehicle_reference": "int",
        "casualty_reference": "int",
        "casualty_class": "int",
        "sex_of_casualty": "int",
        "age_of_casualty": "int",
        "age_band_of_casualty": "int",
        "casualty_severity": "int",
        "casualty_type": "int",
    },
)
DATASETS = (COLLISIONS, VEHICLES, CASUALTIES)

# Every raw record tracks its position in the load order and its source file.
LINEAGE_COLUMNS = {"row_id": "bigint", "source_file": "string"}

# Maps column names in older releases to their current names.
HEADER_ALIASES = {
    "accident_index": "collision_index",
    "accident_year": "collision_year",
    "accident_severity": "collision_severity",
}

# CSV regexes. All quantifiers are possessive, so matching takes linear time for fields of any length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"(?:\A\x{{FEFF}})?+(?:\r?\n)*+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)


def _split_fields(record: str) -> str:
    raw_fields = f"regexp_extract_all(concat({record}, ','), r'({_FIELD_PATTERN}),', 1)"
    unquoted = """replace(regexp_replace(f, '(?s)^"(.*)"', '$1'), '""', '"')"""
    parsed_fields = (
        f"""transform({raw_fields}, f -> IF(startswith(f, '"'), {unquoted}, f))"""
    )
    return f"""IF(contains({record}, '"'), {parsed_fields}, split({record}, ','))"""


def _parse_header(content: str) -> str:
    first_record = f"regexp_extract({content}, r'{_RECORD_PATTERN}', 1)"
    names = f"transform({_split_fields(first_record)}, name -> lower({trim_whitespace('name')}))"
    return f"transform({names}, name -> coalesce({map_lookup('name', HEADER_ALIASES)}, name))"


def _is_dataset_file(dataset: Dataset) -> str:
    return f"startswith(file_name, {literal(dataset.name + '-')})"


def filter_dataset_files(files: DataFrame, dataset: Dataset) -> DataFrame:
    return files.filter(_is_dataset_file(dataset))


def parse_releases(
    files: DataFrame, dataset: Dataset, *passthrough_columns: str
) -> DataFrame:
    """Parse whole CSV files (file_name, content) into (file_name, record_no) and the dataset's fields as strings.

    Spark's CSV reader matches columns by position, so it needs one scan per header layout. Here field positions
    are resolved from each file's header, so any number of layouts can be read in one pass.
    ``passthrough_columns`` are copied from ``files`` to the output.
    """
    positions = f"transform({literal_array(dataset.fields)}, name -> int(array_position(header, name)) - 1)"
    file_columns = ["file_name", *passthrough_columns]
    with_header = files.selectExpr(
        *file_columns,
        "content",
        f"{pushdown_barrier(_parse_header('content'))} AS header",
    )
    with_positions = with_header.selectExpr(
        *file_columns, "content", f"{pushdown_barrier(positions)} AS positions"
    )
    records_expr = f"regexp_extract_all(content, r'{_RECORD_PATTERN}', 1)"
    records = with_positions.selectExpr(
        *file_columns, "positions", f"posexplode({records_expr}) AS (record_no, record)"
    )
    repartitioned = repartition_small_input(
        records.filter("record_no > 0 AND record <> ''"), *file_columns, "record_no"
    )
    with_fields = repartitioned.selectExpr(
        *file_columns, "record_no", "positions", f"{_split_fields('record')} AS fields"
    )
    field_exprs = {
        name: f"get(fields, positions[{index}])"
        for index, name in enumerate(dataset.fields)
    }
    return with_fields.select(
        *file_columns, *named_columns(record_no="bigint(record_no)", **field_exprs)
    )


def missing_columns(files: DataFrame) -> DataFrame:
    """Return (file_name, missing_columns) for files whose header lacks any of their dataset's fields."""
    when_clauses = " ".join(
        f"WHEN {_is_dataset_file(dataset)} THEN {literal_array(dataset.fields)}"
        for dataset in DATASETS
    )
    missing = f"array_except(CASE {when_clauses} END, {_parse_header('content')})"
    report = files.selectExpr(
        "file_name", f"{pushdown_barrier(missing)} AS missing_columns"
    )
    return report.filter("size(missing_columns) > 0")


def parse_records_with_lineage(pieces: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse landed pieces into raw records with lineage. ``row_id`` increases by file name, then position in the file.

    An id is the total bytes of all preceding pieces plus the record's number within its piece. A piece has fewer
    records than bytes, so ids are unique across any number of files and need no extra parsing or counting pass.
    """
    piece_key = ["file_name", "piece"]
    end_offsets = running_total(
        pieces.select(*piece_key, "length"), "length", "end", piece_key
    )
    offsets = LookupTable(
        end_offsets.selectExpr(*piece_key, "end - length AS offset"), piece_key
    )
    with_header = offsets.attach(pieces, piece_key).selectExpr(
        "file_name", "offset", "concat(head, content) AS content"
    )
    records = parse_releases(with_header, dataset, "offset")
    return records.select(
        *named_columns(row_id="offset + record_no", source_file="file_name"),
        *dataset.fields,
    )
