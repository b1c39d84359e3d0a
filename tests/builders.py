"""Test data builders. Records have valid defaults, so each test overrides only the fields it needs."""

import json
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from safetylake.domain import (
    CATEGORY_FEATURES,
    FLAG_FEATURES,
    NUMERIC_FEATURES,
    SEVERITIES,
)
from safetylake.functions.sql import ddl
from safetylake.operators.frames import create_local_df
from safetylake.sources.releases import LINEAGE_COLUMNS, Dataset
from safetylake.sources.weather import RESPONSE_SCHEMA
from safetylake.streaming.jobs import REQUEST_SCHEMA
from safetylake.warehouse.schema import ANALYTICS_TABLES, MODEL_TABLE

_RAW_DEFAULTS = {
    "latitude": "51.6",
    "longitude": "-0.2",
    "date": "05/03/2024",
    "time": "08:30",
    "speed_limit": "30",
    "collision_severity": "3",
    "casualty_severity": "3",
    "age_of_driver": "40",
    "age_of_casualty": "40",
    "vehicle_type": "9",
}
_CODE_LABELS = [
    ("vehicle_category", 1, "Pedal cycle"),
    ("vehicle_category", 9, "Car"),
    ("police_force", 1, "Eastmoor"),
    ("police_force", 2, "Tŷ 'Gwyn' ${x}"),
    ("police_force", 10, "Ashby"),
    ("nation", 1, "England"),
    ("nation", 2, "Wales"),
]
VALID_REQUEST = {
    "weekday": "Friday",
    "hour": 17,
    "month": 11,
    "latitude": 51.5,
    "longitude": -0.1,
    "number_of_vehicles": 2,
    "number_of_casualties": 1,
}


def make_raw_records(
    spark: SparkSession, dataset: Dataset, *overrides: dict[str, str | None]
) -> DataFrame:
    defaults = (
        dict.fromkeys(dataset.fields, "1")
        | _RAW_DEFAULTS
        | {"source_file": f"{dataset.name}-2024-00.csv"}
    )
    records = (
        defaults | {"row_id": 10 * i, "collision_index": f"C{i}"} | override
        for i, override in enumerate(overrides)
    )
    return create_local_df(spark, records, ddl(LINEAGE_COLUMNS | dataset.text_fields))


def code_labels(spark: SparkSession) -> DataFrame:
    entries = (
        {"code_list": name, "code": code, "label": label}
        for name, code, label in _CODE_LABELS
    )
    return create_local_df(spark, entries, "code_list string, code int, label string")


def make_weather_body(times: list, cell: str = "52.00_0.00", **measures: Any) -> str:
    return json.dumps(
        {"hourly": {"time": times, **measures}, "requested_cell_id": cell}
    )


def weather_files(spark: SparkSession, *bodies: str) -> DataFrame:
    files = (
        {"file_name": f"cell_{i}.json", "body": body} for i, body in enumerate(bodies)
    )
    return create_local_df(spark, files, RESPONSE_SCHEMA)


def make_feature_rows(spark: SparkSession, *overrides: dict[str, Any]) -> DataFrame:
    defaults = (
        dict.fromkeys(CATEGORY_FEATURES, "Usual")
        | dict.fromkeys(NUMERIC_FEATURES, 1)
        | dict.fromkeys(FLAG_FEATURES, False)
        | {
            "collision_datetime": datetime(2024, 1, 1, 1),
            "year": 2024,
            "weekday": "Monday",
            "severity": 3,
        }
    )
    records = (
        defaults | {"collision_index": f"C{i}"} | override
        for i, override in enumerate(overrides)
    )
    labelled_records = (
        record | {"severity_label": SEVERITIES[record["severity"] - 1]}
        for record in records
    )
    return create_local_df(
        spark, labelled_records, ddl(ANALYTICS_TABLES[MODEL_TABLE].types)
    )


def requests(spark: SparkSession, *bodies: Any, is_batch: bool = False) -> DataFrame:
    """Build requests with IDs starting at 0. Bodies other than strings and None are serialized as JSON."""
    records = (
        {
            "request_id": i,
            "received_at": datetime(2025, 3, 30, 1, 30, 0, 123456),
            "is_batch": is_batch,
            "body": body if body is None or isinstance(body, str) else json.dumps(body),
        }
        for i, body in enumerate(bodies)
    )
    return create_local_df(spark, records, REQUEST_SCHEMA)


def make_log_line(
    timestamp: str = "2025-01-06T08:00:00.123+00:00",
    status: str | None = "ok",
    **fields: Any,
) -> str:
    return json.dumps({"timestamp": timestamp, "status": status, **fields})


def make_log_table(spark: SparkSession, *lines: str) -> DataFrame:
    records = ({"line_no": i, "line": line} for i, line in enumerate(lines))
    return create_local_df(spark, records, "line_no bigint, line string")
