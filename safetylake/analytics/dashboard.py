"""Compute dashboard panels from the published warehouse for any combination of filters."""

from collections.abc import Iterable, Mapping
from dataclasses import replace
from itertools import chain

from pyspark.sql import DataFrame

from safetylake.analytics.headlines import CASUALTY_BREAKDOWNS
from safetylake.analytics.hotspots import MIN_COLLISIONS
from safetylake.analytics.selection import STAR_COLUMNS, Selection
from safetylake.domain import HOTSPOT_GRID_DEGREES, UNKNOWN
from safetylake.functions import geo
from safetylake.functions.numbers import ratio
from safetylake.functions.sql import add_columns, array, literal, named_columns, struct
from safetylake.operators.frames import create_local_df, stack_levels
from safetylake.operators.lookup import LookupTable
from safetylake.session import materialize
from safetylake.warehouse.marts import with_vehicle_category
from safetylake.warehouse.schema import DIMENSIONS, FACTS
from safetylake.warehouse.star import StarSchema
from safetylake.warehouse.store import Warehouse

_HOTSPOT_STEPS = {
    "lat_step": geo.nearest_grid_index("latitude", HOTSPOT_GRID_DEGREES),
    "lon_step": geo.nearest_grid_index("longitude", HOTSPOT_GRID_DEGREES),
}
_CONDITION_PANELS = {
    "Police-recorded weather": "weather_conditions_label",
    "Measured precipitation": "precipitation_band",
    "Measured temperature": "temperature_band",
    "Measured wind": "wind_band",
    "Road surface": "road_surface_label",
    "Light conditions": "light_conditions_label",
}
# Maps each low-cardinality grouping set of the accident view to its panels and their level expressions.
# Collisions with a null level are excluded from that panel.
COLLISION_PANELS = {
    ("year", "month", "weekday_name", "hour_key"): {
        "total": "'all'",
        "month": "format_string('%04d-%02d', year, month)",
        "weekday_hour": "concat_ws('|', weekday_name, hour_key)",
    },
    tuple(_HOTSPOT_STEPS): {"hotspot": "concat_ws('|', lat_step, lon_step)"},
    tuple(_CONDITION_PANELS.values()): _CONDITION_PANELS,
    (
        "speed_limit_label",
        "urban_rural_label",
        "road_type_label",
        "first_road_class_label",
        "junction_detail_label",
    ): {
        "speed_area": f"concat(nullif(speed_limit_label, '{UNKNOWN}'), '|', urban_rural_label)",
        "Speed limit": "speed_limit_label",
        "Road type": "road_type_label",
        "Road class": "first_road_class_label",
        "Junction": "junction_detail_label",
    },
}

_PANEL_KEY = ["selection", "panel", "level"]


def build_panels(
    warehouse: Warehouse, selections: Mapping[str, Selection]
) -> DataFrame:
    """Return one row of metrics per named selection, panel and level, tagged with the source ``published_run``.

    Each call resolves the currently published run and fails if there is none. Scans are shared across selections
    and panels, and skip files outside the selected years. Casualty panels apply only the year, nation and area
    filters, and use casualty severity rather than collision severity.
    """
    run_id, published = warehouse.published()
    tables = published.read_all([*DIMENSIONS, *FACTS])
    year_filter = " OR ".join(
        selection.date_key_condition() for selection in selections.values()
    )
    tables |= {name: tables[name].filter(year_filter) for name in FACTS}
    view = StarSchema(tables).accident_view()
    panels_df = _build_collision_panels(view, selections).unionByName(
        _build_casualty_panels(tables, view, selections), allowMissingColumns=True
    )
    return panels_df.select(*named_columns(published_run=literal(run_id)), "*")


def _selection_flags(selections: Mapping[str, Selection]) -> dict[str, str]:
    """Return one boolean column expression per selection, true for matching rows of the accident view."""
    return {
        f"_in_{index}": selection.condition(STAR_COLUMNS)
        for index, selection in enumerate(selections.values())
    }


def _explode_selections(
    counts_df: DataFrame, selections: Mapping[str, Selection]
) -> DataFrame:
    """Explode each row into one row per matching ``selection``."""
    flag_name_pairs = zip(_selection_flags(selections), selections, strict=True)
    match_exprs = (
        f"IF({flag_col}, {literal(name)}, NULL)" for flag_col, name in flag_name_pairs
    )
    return add_columns(
        counts_df, selection=f"explode(array_compact({array(match_exprs)}))"
    )


def _injury_counts(severity: str) -> dict[str, str]:
    return {
        "fatal": f"count_if({severity} = 'Fatal')",
        "serious": f"count_if({severity} = 'Serious')",
    }


def _sum_counts(levels: DataFrame, count_cols: Iterable[str]) -> DataFrame:
    return levels.groupBy(*_PANEL_KEY).agg(
        *named_columns(**{name: f"coalesce(sum({name}), 0)" for name in count_cols})
    )


def _build_collision_panels(
    view: DataFrame, selections: Mapping[str, Selection]
) -> DataFrame:
    """Build the collision panels, pre-aggregating so only counts are labelled and exploded per selection and panel."""
    selection_flags = _selection_flags(selections)
    agg_exprs = {
        "collisions": "count(severity_label)",
        **_injury_counts("severity_label"),
        "casualties": "sum(number_of_casualties)",
        "matched": "count_if(weather_matched)",
    }
    level_exprs = {
        panel: f"IF(grouping({columns[0]}) = 0, {level}, NULL)"
        for columns, panels in COLLISION_PANELS.items()
        for panel, level in panels.items()
    }
    grouped = add_columns(view, **selection_flags, **_HOTSPOT_STEPS).groupingSets(
        [[*selection_flags, *columns] for columns in COLLISION_PANELS],
        *selection_flags,
        *chain(*COLLISION_PANELS),
    )
    exploded_df = _explode_selections(
        grouped.agg(*named_columns(**agg_exprs, levels=struct(**level_exprs))),
        selections,
    )
    levels = stack_levels(
        exploded_df,
        "panel",
        {panel: f"levels.`{panel}`" for panel in level_exprs},
        ["selection", *agg_exprs],
    )
    # Add a placeholder row so that a selection with no matches still gets a zero total.
    total_rows = (
        {"selection": name, "panel": "total", "level": "all"} for name in selections
    )
    placeholder_df = create_local_df(
        view.sparkSession, total_rows, "selection string, panel string, level string"
    )
    counts_df = _sum_counts(
        levels.filter("level IS NOT NULL").unionByName(
            placeholder_df, allowMissingColumns=True
        ),
        agg_exprs,
    )
    filtered_df = counts_df.filter(
        f"panel <> 'hotspot' OR collisions >= {MIN_COLLISIONS}"
    )
    rate_exprs = {
        "ksi_rate": ratio("(fatal + serious)", "collisions"),
        "weather_match_rate": ratio("matched", "collisions"),
    }
    return add_columns(filtered_df, **rate_exprs).drop("matched")


def _build_casualty_panels(
    facts: Mapping[str, DataFrame], view: DataFrame, selections: Mapping[str, Selection]
) -> DataFrame:
    casualty_selections = {
        name: replace(selection, forces=None, severities=None)
        for name, selection in selections.items()
    }
    selection_flags = _selection_flags(casualty_selections)
    selected_df = view.select(
        "collision_index", *named_columns(**selection_flags)
    ).filter(" OR ".join(selection_flags) or "FALSE")
    casualties = with_vehicle_category(facts["fact_casualty"], facts["fact_vehicle"])
    joined_df = LookupTable(materialize(selected_df), ["collision_index"]).attach(
        casualties, ["casualty_reference"], "inner", keys_of=facts["fact_casualty"]
    )
    agg_exprs = {**_injury_counts("casualty_severity"), "casualties": "count(*)"}
    exploded_df = _explode_selections(
        joined_df.groupBy(*selection_flags, *CASUALTY_BREAKDOWNS.values()).agg(
            *named_columns(**agg_exprs)
        ),
        casualty_selections,
    )
    levels = stack_levels(
        exploded_df, "panel", CASUALTY_BREAKDOWNS, keep=["selection", *agg_exprs]
    )
    counts_df = _sum_counts(
        levels.filter(f"NOT (panel = 'age_band' AND level = '{UNKNOWN}')"), agg_exprs
    )
    return add_columns(counts_df, ksi_rate=ratio("(fatal + serious)", "casualties"))
