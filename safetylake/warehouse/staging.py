"""Parse raw records into typed columns. Invalid values become null; rejecting rows is left to the quality rules."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from safetylake.functions import parsing
from safetylake.functions.sql import is_in, let, named_columns
from safetylake.operators.lookup import LookupTable
from safetylake.operators.sampling import sample_keys
from safetylake.session import checkpoint
from safetylake.sources.releases import (
    CASUALTIES,
    COLLISIONS,
    LINEAGE_COLUMNS,
    VEHICLES,
    Dataset,
)
from safetylake.sources.weather import READING_TYPES

# Null markers written by spreadsheets and data tools, matched against the entire field.
MISSING_MARKERS = (
    "",
    "NULL",
    "null",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
# The source's own null markers, matched even when padded with whitespace.
BLANK_TEXTS = ("", "NULL", "-1")

WEATHER = "weather_hourly"
SAMPLE_SEED = 42

_PARSED_TIME_TYPES = {
    "collision_date": "date",
    "collision_hour": "int",
    "collision_minute": "int",
}
STAGED_TYPES = {
    COLLISIONS.table: {**LINEAGE_COLUMNS, **COLLISIONS.fields, **_PARSED_TIME_TYPES},
    VEHICLES.table: {**LINEAGE_COLUMNS, **VEHICLES.fields},
    CASUALTIES.table: {**LINEAGE_COLUMNS, **CASUALTIES.fields},
    WEATHER: READING_TYPES,
}


def _clean_text_expr(field: str) -> str:
    """Build SQL that converts null markers to null. Only values that may be padded are trimmed and rechecked."""
    trimmed_expr = let(
        parsing.trim_whitespace(field),
        "bare",
        f"IF({is_in('bare', BLANK_TEXTS)}, NULL, bare)",
    )
    is_missing = f"{field} IS NULL OR {is_in(field, MISSING_MARKERS + BLANK_TEXTS)}"
    return f"CASE WHEN {is_missing} THEN NULL WHEN {parsing.has_visible_ascii_ends(field)} THEN {field} ELSE {trimmed_expr} END"


_PARSERS_BY_TYPE = {
    "string": _clean_text_expr,
    "int": parsing.parse_int,
    "double": parsing.parse_finite_double,
}


def stage(
    records: DataFrame,
    dataset: Dataset,
    lineage: tuple[str, ...] = tuple(LINEAGE_COLUMNS),
) -> DataFrame:
    """Parse string fields into their declared types, adding date, hour and minute columns for collisions."""
    field_exprs = (
        f"{_PARSERS_BY_TYPE[dtype](name)} AS {name}"
        for name, dtype in dataset.fields.items()
    )
    typed_df = records.selectExpr(*lineage, *field_exprs)
    if dataset is not COLLISIONS:
        return typed_df
    return typed_df.select(
        "*",
        *named_columns(
            collision_date=parsing.parse_dmy_date("date"),
            collision_hour=parsing.parse_hour("time"),
            collision_minute=parsing.parse_minute("time"),
        ),
    )


def sample_with_children(
    staged_tables: Mapping[str, DataFrame], size: int, seed: int = SAMPLE_SEED
) -> dict[str, DataFrame]:
    """Filter every table to a sample of ``size`` collisions, for trial runs.

    The tables are returned unchanged if there are at most ``size`` collision rows.
    """
    collisions = staged_tables[COLLISIONS.table]
    if collisions.count() <= size:
        return dict(staged_tables)
    sample_lookup = LookupTable(
        checkpoint(sample_keys(collisions, "collision_index", size, seed)),
        ["collision_index"],
    )
    return {
        name: sample_lookup.attach(df, ["row_id"], "left_semi").select(df.columns)
        for name, df in staged_tables.items()
    }
