"""The scoring service's JSON Lines log, written by scoring jobs and read by monitoring."""

from pyspark.sql import DataFrame

from safetylake.domain import (
    CATEGORY_FEATURES,
    FLAG_FEATURES,
    NUMERIC_FEATURES,
    RAW_FEATURES,
    SEVERITIES,
)
from safetylake.functions.parsing import (
    parse_json_object,
    trim_whitespace,
    parse_utc_timestamp,
)
from safetylake.functions.sql import (
    ddl,
    pushdown_barrier,
    literal,
    named_columns,
    struct,
)
from safetylake.operators.frames import repartition_small_input
from safetylake.storage import Folder

STATUS_OK = "ok"
STATUS_INVALID = "invalid_input"
IS_OK = f"(status <=> '{STATUS_OK}')"

# Maps each severity to its probability column.
PROBABILITY_COLUMNS = {severity: f"p_{severity.lower()}" for severity in SEVERITIES}

_INPUT_TYPES = (
    dict.fromkeys(CATEGORY_FEATURES, "string")
    | dict.fromkeys(NUMERIC_FEATURES, "double")
    | dict.fromkeys(FLAG_FEATURES, "boolean")
)

# Sets of JSON fields to read. Fields that a job omits are syntax-checked but never converted.
OUTCOME_FIELDS = {
    "timestamp": "string",
    "status": "string",
    "error": "string",
    "model_version": "string",
    "latency_ms": "double",
    "predicted_severity": "string",
}
_PROBABILITY_FIELDS = {
    "probabilities": f"STRUCT<{ddl(dict.fromkeys(SEVERITIES, 'double'))}>"
}
RECORD_FIELDS = (
    OUTCOME_FIELDS | _PROBABILITY_FIELDS | {"input": f"STRUCT<{ddl(_INPUT_TYPES)}>"}
)
SCORE_FIELDS = (
    OUTCOME_FIELDS
    | _PROBABILITY_FIELDS
    | {"request_id": "bigint", "record_no": "int", "ksi_probability": "double"}
)


def read_lines(folder: Folder) -> DataFrame:
    """Read the log files in ``folder`` into a single ``line`` column."""
    return folder.spark.read.text(folder.path, lineSep="\n").toDF("line")


def _flatten_fields(fields: dict[str, str]) -> dict[str, str]:
    projections = {
        "timestamp": {"logged_at": parse_utc_timestamp("entry.timestamp")},
        "probabilities": {
            column: f"entry.probabilities.{name}"
            for name, column in PROBABILITY_COLUMNS.items()
        },
        "input": {name: f"entry.input.{name}" for name in RAW_FEATURES},
    }
    return {
        column: expression
        for field in fields
        for column, expression in projections.get(
            field, {field: f"entry.{field}"}
        ).items()
    }


def parse_lines(lines: DataFrame, fields: dict[str, str] = RECORD_FIELDS) -> DataFrame:
    """Parse the JSON fields of each non-blank line into columns, preserving the other columns of ``lines``.

    A line that is not a complete JSON object gets null fields, with its raw text in ``unreadable_line``.
    """
    passthrough_columns = [name for name in lines.columns if name != "line"]
    entry_expr = pushdown_barrier(parse_json_object("line", ddl(fields)))
    entries = repartition_small_input(lines, lines.columns[0]).selectExpr(
        "*", f"{entry_expr} AS entry"
    )
    return entries.filter(
        f"entry IS NOT NULL OR {trim_whitespace('line')} <> ''"
    ).select(
        *passthrough_columns,
        *named_columns(
            **_flatten_fields(fields), unreadable_line="IF(entry IS NULL, line, NULL)"
        ),
    )


def drop_malformed_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("unreadable_line IS NULL").drop("unreadable_line")


def parse_log_records(
    lines: DataFrame, fields: dict[str, str] = RECORD_FIELDS
) -> DataFrame:
    """One typed row per line that is a complete JSON object. Works on tables and on streams."""
    return drop_malformed_lines(parse_lines(lines, fields))


def log_lines(outcomes: DataFrame, latency_ms: float | None = None) -> DataFrame:
    """Format scoring outcomes as log lines: scores and inputs for accepted records, errors for rejected requests."""
    entry_expr = struct(
        timestamp="concat(replace(string(received_at), ' ', 'T'), '+00:00')",
        request_id="request_id",
        record_no="record_no",
        status="status",
        error=f"IF({IS_OK}, NULL, concat('invalid fields: ', array_join(bad_fields, ', ')))",
        model_version="model_version",
        latency_ms=f"IF({IS_OK}, double({literal(latency_ms)}), NULL)",
        predicted_severity="predicted_severity",
        probabilities=f"IF({IS_OK}, {struct(**PROBABILITY_COLUMNS)}, NULL)",
        ksi_probability="ksi_probability",
        input=f"IF({IS_OK}, struct({', '.join(RAW_FEATURES)}), NULL)",
    )
    return outcomes.select(*named_columns(line=f"to_json({entry_expr})"))
