"""Headline KPIs and the casualty breakdown, computed from the star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from safetylake.analytics.selection import STAR_COLUMNS, Selection
from safetylake.domain import AGE_BANDS, SEVERITIES, UNKNOWN
from safetylake.functions.numbers import round_half_even, ratio
from safetylake.functions.sql import (
    add_columns,
    literal,
    named_columns,
    explode_structs,
    position_in,
    struct,
)
from safetylake.operators.frames import stack_levels
from safetylake.operators.lookup import LookupTable
from safetylake.session import materialize

CASUALTY_BREAKDOWNS = {
    "vehicle_category": "vehicle_category",
    "casualty_class": "casualty_class",
    "age_band": "age_band_of_casualty",
}


def compute_kpis(view: DataFrame, selections: Mapping[str, Selection]) -> DataFrame:
    """Compute one row of counts and rates per named selection in a single scan of the accident view."""

    def build_kpi_struct(name: str, predicate: str) -> str:
        def count_expr(condition: str = "TRUE") -> str:
            return f"count_if({predicate} AND {condition})"

        return struct(
            selection=literal(name),
            collisions=count_expr(),
            fatal=count_expr("severity_label = 'Fatal'"),
            serious=count_expr("severity_label = 'Serious'"),
            casualties=f"coalesce(sum(number_of_casualties) FILTER (WHERE {predicate}), 0)",
            ksi_rate=ratio(count_expr("is_ksi"), count_expr()),
            weather_match_rate=ratio(count_expr("weather_matched"), count_expr()),
        )

    kpi_structs = {
        f"selection_{index}": build_kpi_struct(name, selection.condition(STAR_COLUMNS))
        for index, (name, selection) in enumerate(selections.items())
    }
    return view.agg(*named_columns(**kpi_structs)).selectExpr(
        explode_structs(kpi_structs)
    )


def filter_casualties(
    casualties: DataFrame, view: DataFrame, selection: Selection
) -> DataFrame:
    """Keep casualties whose collision in the accident view matches the selection."""
    collision_keys_df = materialize(
        selection.apply(view, STAR_COLUMNS).select("collision_index")
    )
    return LookupTable(collision_keys_df, ["collision_index"]).attach(
        casualties, ["casualty_reference"], "left_semi"
    )


def casualty_breakdown(casualties: DataFrame) -> DataFrame:
    """Count casualties by injury severity for each vehicle category, casualty class and known age band."""
    levels = stack_levels(
        casualties, "breakdown", CASUALTY_BREAKDOWNS, keep=["casualty_severity"]
    )
    severity_exprs = {
        name.lower(): f"count_if(casualty_severity = '{name}')" for name in SEVERITIES
    }
    counts_df = levels.groupBy("breakdown", "level").agg(
        *named_columns(casualties="count(*)", **severity_exprs)
    )
    return add_columns(
        counts_df.filter(f"NOT (breakdown = 'age_band' AND level = '{UNKNOWN}')"),
        ksi_pct=round_half_even("(fatal + serious) / casualties * 100", 1),
        position=f"IF(breakdown = 'age_band', {position_in('level', AGE_BANDS)}, NULL)",
    )
