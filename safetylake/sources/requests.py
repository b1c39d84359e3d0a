"""Strict validation and lenient coercion of scoring requests (request_id, received_at, is_batch, body).

Both process each request row independently, so they need no shuffle and work on streaming DataFrames.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from safetylake.domain import (
    CATEGORY_FEATURES,
    FLAG_FEATURES,
    LATITUDE_RANGE,
    LONGITUDE_RANGE,
    NUMERIC_FEATURES,
    RAW_FEATURES,
    UNKNOWN,
)
from safetylake.functions.parsing import (
    decimal_number,
    parse_finite_double,
    parse_json_object,
)
from safetylake.functions.sql import (
    array,
    between,
    ddl,
    pushdown_barrier,
    literal,
    map_lookup,
    named_columns,
    fill_null,
    struct,
)
from safetylake.operators.frames import repartition_small_input
from safetylake.sources.prediction_log import IS_OK, STATUS_INVALID, STATUS_OK

MAX_BATCH_RECORDS = 1000


@dataclass(frozen=True)
class NumberRule:
    """Validation rule for a numeric feature in a request. Bounds are inclusive."""

    low: float
    high: float
    required: bool = False
    whole: bool = False

    def accepts(self, value: str) -> str:
        is_valid = between(value, (self.low, self.high)) + (
            f" AND {value} = rint({value})" if self.whole else ""
        )
        return fill_null(is_valid, not self.required)


# The request schema: valid ranges for numeric fields, and defaults for the other fields when absent.
NUMBER_RULES = {
    "hour": NumberRule(0, 23, required=True, whole=True),
    "month": NumberRule(1, 12, required=True, whole=True),
    "latitude": NumberRule(*LATITUDE_RANGE, required=True),
    "longitude": NumberRule(*LONGITUDE_RANGE, required=True),
    "speed_limit": NumberRule(10, 70),
    "number_of_vehicles": NumberRule(1, 100, required=True, whole=True),
    "number_of_casualties": NumberRule(1, 100, required=True, whole=True),
    "temperature_c": NumberRule(-35, 45),
    "precipitation_mm": NumberRule(0, 150),
    "snowfall_cm": NumberRule(0, 50),
    "wind_speed_kmh": NumberRule(0, 250),
    "wind_gusts_kmh": NumberRule(0, 300),
    "cloud_cover_pct": NumberRule(0, 100),
    "humidity_pct": NumberRule(0, 100),
    "mean_driver_age": NumberRule(0, 110),
    "youngest_driver_age": NumberRule(0, 110),
}
CATEGORY_DEFAULTS = dict.fromkeys(CATEGORY_FEATURES, UNKNOWN) | {
    "weekday": None,
    "special_conditions_at_site": "None",
    "carriageway_hazards": "None",
}
FLAG_DEFAULTS = dict.fromkeys(FLAG_FEATURES, False) | {"involves_car": True}


def _flag_spellings(
    true_strings: tuple[str, ...], false_strings: tuple[str, ...]
) -> dict[str, bool]:
    """Map accepted JSON literals (booleans, the numbers 1 and 0, and the given strings) to flag values."""
    unquoted = {
        "true": True,
        "false": False,
        "1": True,
        "0": False,
        "1.0": True,
        "0.0": False,
        "-0.0": False,
    }
    return (
        unquoted
        | {f'"{text}"': True for text in true_strings}
        | {f'"{text}"': False for text in false_strings}
    )


_VALID_FLAGS = _flag_spellings(
    ("true", "t", "yes", "y", "on", "1"), ("false", "f", "no", "n", "off", "0")
)
_COERCIBLE_FLAGS = _flag_spellings(("true", "True"), ("false", "False"))


def _record_schema(category_type: str) -> str:
    """Build the record DDL. VARIANT keeps JSON types and distinguishes null from absent; numerics only need STRING."""
    return ddl(
        dict.fromkeys(CATEGORY_FEATURES, category_type)
        | dict.fromkeys(NUMERIC_FEATURES, "STRING")
        | dict.fromkeys(FLAG_FEATURES, "VARIANT")
    )


def _read_field(name: str, raw: str) -> str:
    """Build SQL to parse a field or apply its default. A type mismatch gives null, or NaN where null is allowed."""
    if name in NUMBER_RULES:
        return (
            f"IF({raw} IS NULL, NULL, coalesce({decimal_number(raw)}, double('NaN')))"
        )
    if name in FLAG_DEFAULTS:
        return f"IF({raw} IS NULL, {literal(FLAG_DEFAULTS[name])}, {map_lookup(f'lower(to_json({raw}))', _VALID_FLAGS)})"
    string_value = f"IF(schema_of_variant({raw}) = 'STRING', string({raw}), NULL)"
    return f"IF({raw} IS NULL, {literal(CATEGORY_DEFAULTS[name])}, {string_value})"


def _field_error_expr(name: str, value: str) -> str:
    is_valid = (
        NUMBER_RULES[name].accepts(value)
        if name in NUMBER_RULES
        else f"{value} IS NOT NULL"
    )
    return f"IF({is_valid}, NULL, {literal(name)})"


def parse_and_validate_requests(requests: DataFrame) -> DataFrame:
    """Validate requests, returning one (request_id, received_at, status, bad_fields, records) row for each.

    ``bad_fields`` is the sorted list of fields that are invalid in any record, or ['body'] if the body is not the
    expected record or batch of 1 to 1000 records. One invalid record rejects the whole batch; ``records`` is then null.
    """
    record_schema = _record_schema("VARIANT")
    batch = parse_json_object("body", f"records ARRAY<STRUCT<{record_schema}>>")
    raw_records = f"IF(is_batch, {batch}.records, array({parse_json_object('body', record_schema)}))"
    fields = struct(**{name: _read_field(name, f"r.{name}") for name in RAW_FEATURES})
    records = pushdown_barrier(
        f"transform({raw_records}, r -> IF(r IS NULL, NULL, {fields}))"
    )
    parsed = repartition_small_input(requests, "request_id").selectExpr(
        "request_id", "received_at", f"{records} AS records"
    )

    well_formed = f"{between('size(records)', (1, MAX_BATCH_RECORDS))} AND forall(records, r -> r IS NOT NULL)"
    errors = f"flatten(transform(records, r -> {array(_field_error_expr(name, f'r.{name}') for name in RAW_FEATURES)}))"
    bad_fields = f"IF({well_formed}, sort_array(array_compact(array_distinct({errors}))), array('body'))"
    return parsed.selectExpr(
        "*", f"{pushdown_barrier(bad_fields)} AS bad_fields"
    ).select(
        "request_id",
        "received_at",
        *named_columns(
            status=f"IF(size(bad_fields) = 0, '{STATUS_OK}', '{STATUS_INVALID}')",
            bad_fields="bad_fields",
            records="IF(size(bad_fields) = 0, records, NULL)",
        ),
    )


def request_outcomes(requests: DataFrame) -> DataFrame:
    """Return one typed row per accepted record, with defaults applied, and one row per rejected request.

    ``record_no`` is 1-based within a request. A rejected request has ``record_no`` 0 and null features.
    """
    exploded = parse_and_validate_requests(requests).selectExpr(
        "request_id",
        "received_at",
        "status",
        "bad_fields",
        "posexplode_outer(records) AS (slot, record)",
    )
    features = {name: f"record.{name}" for name in RAW_FEATURES}
    features |= {
        name: f"int(record.{name})" for name, rule in NUMBER_RULES.items() if rule.whole
    }
    return exploded.select(
        "request_id",
        *named_columns(record_no=f"IF({IS_OK}, slot + 1, 0)"),
        "received_at",
        "status",
        "bad_fields",
        *named_columns(**features),
    )


def coerce_records(requests: DataFrame) -> DataFrame:
    """Coerce every parseable record in the requests to the 35 typed model inputs, without rejecting any.

    Missing categories default to 'Unknown'; unparseable numerics and flags become null. Flags are encoded as 1 or 0.
    """
    # Read as STRING, an object in a batch looks the same as a string containing its JSON; only VARIANT keeps the type.
    variants = f"{parse_json_object('body', 'records ARRAY<VARIANT>')}.records"
    json_strings = f"{parse_json_object('body', 'records ARRAY<STRING>')}.records"
    is_object = "try_cast(kind AS STRUCT<>) IS NOT NULL"
    batch = f"zip_with({variants}, {json_strings}, (kind, text) -> IF({is_object}, text, NULL))"
    exploded = repartition_small_input(requests, "request_id").selectExpr(
        "request_id", f"posexplode(IF(is_batch, {batch}, array(body))) AS (slot, text)"
    )
    record_expr = pushdown_barrier(parse_json_object("text", _record_schema("STRING")))
    records = exploded.selectExpr(
        "request_id", "slot", f"{record_expr} AS record"
    ).filter("record IS NOT NULL")
    return records.select(
        "request_id",
        *named_columns(
            record_no="slot + 1",
            **{
                name: fill_null(f"record.{name}", UNKNOWN) for name in CATEGORY_FEATURES
            },
            **{
                name: parse_finite_double(f"record.{name}") for name in NUMERIC_FEATURES
            },
            **{
                name: f"double({map_lookup(f'to_json(record.{name})', _COERCIBLE_FLAGS)})"
                for name in FLAG_FEATURES
            },
        ),
    )
