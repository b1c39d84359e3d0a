"""Build each stored layer from its upstream layer. These functions implement the steps of a refresh."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from safetylake.domain import (
    HOTSPOT_GRID_DEGREES,
    REPORTING_YEARS,
    WEATHER_GRID_DEGREES,
)
from safetylake.functions.sql import named_columns
from safetylake.operators.frames import count_rows, write_skipped_report
from safetylake.session import Scratch, parallel_map, run_in_parallel
from safetylake.sources import weather
from safetylake.sources.releases import CASUALTIES, COLLISIONS, VEHICLES
from safetylake.warehouse import enrichment, marts, quality, star
from safetylake.warehouse.audit import REJECT_LOG
from safetylake.warehouse.schema import DIMENSIONS, FACTS, MODEL_TABLE
from safetylake.warehouse.staging import WEATHER
from safetylake.warehouse.store import Layer, RunFolders

QUALITY_SUMMARY = "quality_summary.json"


def stage_landed_weather(run: RunFolders) -> DataFrame:
    """Stage hourly readings from the run's landed weather responses and report responses with no readings."""
    responses = weather.read_responses(run.raw_weather)
    skipped = weather.find_skipped_responses(responses)
    readings, _ = run_in_parallel(
        responses.sparkSession,
        lambda: run.staging.write(WEATHER, weather.extract_hourly_readings(responses)),
        lambda: write_skipped_report(
            skipped, run.reports / "skipped_weather", "weather files were skipped"
        ),
    )
    return readings


def compute_weather_coverage(
    collisions: DataFrame, staged_readings: DataFrame
) -> DataFrame:
    """Count collisions matched to a temperature per weather cell and year. Collisions must have the weather join key."""
    weather_lookup = enrichment.build_weather_lookup(
        quality.check_weather(staged_readings).clean()
    )
    joined = enrichment.with_weather(collisions, weather_lookup)
    by_cell_year = joined.groupBy(
        "weather_cell_id", *named_columns(year="year(weather_time)")
    )
    return by_cell_year.agg(
        *named_columns(matched_collisions="count_if(weather_matched)")
    )


def write_cleaned(
    run: RunFolders,
    years: Sequence[int] = REPORTING_YEARS,
    max_reject_rate: float = quality.MAX_REJECT_RATE,
) -> quality.QualitySummary:
    """Apply the quality rules to the staging layer and write the cleaned layer, reject log and summary.

    The caller enforces the quality gate, so these outputs are persisted even for a run that fails it.
    """
    spark = run.raw.spark
    staged = run.staging.read_all()

    def write_reject_log(checked_tables: Iterable[quality.Checked]) -> list[dict]:
        reject_log = run.logs.replace(
            REJECT_LOG, quality.build_reject_log(checked_tables, run.run_id)
        )
        return [
            row.asDict()
            for row in sorted(quality.count_violations_by_rule(reject_log).collect())
        ]

    collisions, input_counts = run_in_parallel(
        spark,
        lambda: quality.check_collisions(staged[COLLISIONS.table], years),
        lambda: count_rows(staged),
    )
    cleaned = {
        COLLISIONS.table: run.cleaned.write(COLLISIONS.table, collisions.clean())
    }
    parent_lookup = quality.build_parent_lookup(cleaned[COLLISIONS.table])
    with Scratch() as scratch:
        checked = parallel_map(
            spark,
            quality.CHILD_RULES,
            lambda name: quality.check_children(
                name, staged[name], parent_lookup
            ).stored(scratch),
        )
        checked[WEATHER] = quality.check_weather(staged[WEATHER])
        clean_counts, violation_counts = run_in_parallel(
            spark,
            lambda: count_rows(
                cleaned
                | run.cleaned.write_all(
                    {name: checked[name].clean() for name in checked}
                )
            ),
            lambda: write_reject_log([collisions, *checked.values()]),
        )
    summary = quality.QualitySummary(
        input_counts, clean_counts, violation_counts, max_reject_rate
    )
    gate_result = {
        "reject_rate": summary.reject_rate,
        "gate_passed": summary.gate_passed,
    }
    run.reports.write_json(QUALITY_SUMMARY, asdict(summary) | gate_result)
    return summary


def write_accident_star(collisions: DataFrame, target: Layer) -> dict[str, DataFrame]:
    """Write the six dimensions and the collision fact table from materialized, fully enriched collisions."""
    dimensions = parallel_map(
        collisions.sparkSession,
        DIMENSIONS,
        lambda name: target.write(name, star.build_dimension(collisions, name)),
    )
    fact = target.write("fact_accident", star.accident_fact(collisions, dimensions))
    return dimensions | {"fact_accident": fact}


def write_star(
    cleaned: Mapping[str, DataFrame],
    code_labels: DataFrame,
    target: Layer,
    weather_grid: float = WEATHER_GRID_DEGREES,
) -> dict[str, DataFrame]:
    """Write the dimension, fact and model tables from a stored cleaned layer and return the written tables."""
    spark = code_labels.sparkSession
    collisions, vehicles, casualties = (
        cleaned[dataset.table] for dataset in (COLLISIONS, VEHICLES, CASUALTIES)
    )
    codes = enrichment.CodeBook(code_labels)

    def write_collision_tables() -> None:
        weather_lookup = enrichment.build_weather_lookup(cleaned[WEATHER])
        with Scratch() as scratch:
            enriched = enrichment.enrich(
                collisions,
                vehicles,
                casualties,
                weather_lookup,
                codes,
                weather_grid,
                scratch.store,
            )
            run_in_parallel(
                spark,
                lambda: write_accident_star(enriched, target),
                lambda: target.write(MODEL_TABLE, star.build_model_table(enriched)),
            )

    run_in_parallel(
        spark,
        write_collision_tables,
        lambda: target.write("fact_vehicle", star.vehicle_fact(vehicles, codes)),
        lambda: target.write("fact_casualty", star.casualty_fact(casualties, codes)),
    )
    return target.read_all([*DIMENSIONS, *FACTS, MODEL_TABLE])


def weather_match_rate(accident_fact: DataFrame) -> float:
    return accident_fact.selectExpr("coalesce(avg(int(weather_matched)), 0D)").first()[
        0
    ]


def write_marts(
    analytics: Layer, hotspot_grid: float = HOTSPOT_GRID_DEGREES
) -> dict[str, DataFrame]:
    """Write the six marts to the layer that holds the star schema and return the written tables."""
    return analytics.write_all(
        marts.build_marts(analytics.read_all([*DIMENSIONS, *FACTS]), hotspot_grid)
    )
