"""One query per table and log in the pipeline, from the raw data in a data directory to the warehouse.

Queries that persist their result write to a new folder under the session's checkpoint directory.
"""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from safetylake.domain import WEATHER_MEASURES
from safetylake.functions.sql import literal, named_columns
from safetylake.operators.frames import union_all, write_skipped_report
from safetylake.session import (
    parallel_map,
    run_in_parallel,
    materialize,
    create_scratch_folder,
)
from safetylake.sources import landing, releases, weather
from safetylake.sources.releases import (
    CASUALTIES,
    COLLISIONS,
    DATASETS,
    VEHICLES,
    Dataset,
)
from safetylake.sources.tables import read_table
from safetylake.warehouse import (
    audit,
    enrichment,
    ingestion,
    layers,
    marts,
    quality,
    staging,
    star,
)
from safetylake.warehouse.direct import RawData
from safetylake.warehouse.schema import MODEL_TABLE
from safetylake.warehouse.store import FIRST_RUN_ID, RunFolders

SAMPLE_SIZE = 300
WORKLIST_DATE = date(2025, 1, 3)


def _create_run(spark: SparkSession, run_id: str = FIRST_RUN_ID) -> RunFolders:
    return RunFolders(create_scratch_folder(spark, "lake"), run_id)


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, size and checksum of every file in the landing zone."""
    return landing.build_manifest(
        read_table(spark, data_dir, "landed_files").drop("modified_at")
    )


def land_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the latest landed version of each release into a new run's raw layer and list the ingested files."""
    run = _create_run(spark, f"landing-{uuid.uuid4().hex}")
    landed = ingestion.LandingZoneSource(
        read_table(spark, data_dir, "landed_files")
    ).land(run)
    return landed.select(
        "file_name", "source_run_id", "status", "row_count", "bytes", "sha256"
    )


def stage_csv_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest landed collision files as one typed table, parsing each file with its own header."""
    folder = create_scratch_folder(spark, "releases")
    files = landing.select_latest_files(
        releases.filter_dataset_files(
            read_table(spark, data_dir, "landed_files"), COLLISIONS
        )
    )
    typed = staging.stage(
        releases.parse_releases(files, COLLISIONS),
        COLLISIONS,
        lineage=("file_name", "record_no"),
    )
    missing_columns = releases.missing_columns(files)
    staged, _ = run_in_parallel(
        spark,
        lambda: (folder / COLLISIONS.table).write_table(typed),
        lambda: write_skipped_report(
            missing_columns, folder / "missing_columns", "files lack columns"
        ),
    )
    return staged


def release_schema_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the declared columns missing from the headers of the latest releases, to detect schema drift."""
    return releases.missing_columns(
        landing.select_latest_files(read_table(spark, data_dir, "landed_files"))
    )


def _stage(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    return _create_run(spark).staging.write(
        dataset.table, RawData(spark, data_dir).staged(dataset)
    )


def stage_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all raw collisions with typed columns and a parsed date and time."""
    return _stage(spark, data_dir, COLLISIONS)


def stage_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all raw vehicles with typed columns."""
    return _stage(spark, data_dir, VEHICLES)


def stage_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all raw casualties with typed columns."""
    return _stage(spark, data_dir, CASUALTIES)


def sample_collisions_with_children(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Stage a reproducible sample of collisions with all their vehicles and casualties, and list its rows."""
    raw = RawData(spark, data_dir)
    sample = staging.sample_with_children(
        {dataset.table: raw.staged(dataset) for dataset in DATASETS}, size
    )
    staged = _create_run(spark).staging.write_all(sample)
    return union_all(
        staged[dataset.table].select(
            *named_columns(dataset=literal(dataset.name)), "row_id", "collision_index"
        )
        for dataset in DATASETS
    )


def weather_fetch_worklist(
    spark: SparkSession, data_dir: str, run_date: date = WORKLIST_DATE
) -> DataFrame:
    """List the grid cells and years that need weather data, and whether each has already landed."""
    raw = RawData(spark, data_dir)
    return weather.build_fetch_worklist(
        weather.get_required_files(raw.staged(COLLISIONS)),
        raw.table("weather_files"),
        run_date,
    )


def stage_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the weather responses as JSON files and stage one reading per grid cell and hour."""
    run = _create_run(spark)
    responses = weather.with_fetch_metadata(
        read_table(spark, data_dir, "weather_files"), run.run_id
    )
    weather.write_responses(responses, run.raw_weather)
    return layers.stage_landed_weather(run)


def clean_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first report of each collision if it passes validation, with invalid speed limits set to null."""
    return RawData(spark, data_dir).checked_collisions.clean()


def _clean_children(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    return (
        RawData(spark, data_dir)
        .checked_children(dataset)
        .clean()
        .select(*staging.STAGED_TYPES[dataset.table])
    )


def clean_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated vehicles of clean collisions, with out-of-range driver ages set to null."""
    return _clean_children(spark, data_dir, VEHICLES)


def clean_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated casualties of clean collisions, rejecting invalid severities and nulling out-of-range ages."""
    return _clean_children(spark, data_dir, CASUALTIES)


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hourly readings, with physically impossible measurements set to null."""
    return RawData(spark, data_dir).checked_weather().clean()


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log of rejected rows and nullified values as CSV and return the written log."""
    reject_log = quality.build_reject_log(
        RawData(spark, data_dir).checked_tables(), FIRST_RUN_ID
    )
    return _create_run(spark).logs.replace(audit.REJECT_LOG, reject_log)


def rule_hit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per data quality rule."""
    return quality.count_violations_by_rule(
        quality.build_reject_log(
            RawData(spark, data_dir).checked_tables(), FIRST_RUN_ID
        )
    )


def _read_latest_run_log(
    spark: SparkSession, data_dir: str, log_name: str
) -> DataFrame:
    return audit.of_run(
        read_table(spark, data_dir, log_name),
        audit.get_latest_run_id(read_table(spark, data_dir, "run_log")),
    )


def latest_run_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every step attempt of the most recently active run, with typed counts."""
    return audit.cast_log_columns(
        _read_latest_run_log(spark, data_dir, "run_log"), audit.STEP_LOG
    )


def latest_run_ingestion_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latest run's files and requests by source and status."""
    return audit.summarize_ingestion_status(
        _read_latest_run_log(spark, data_dir, "ingestion_log")
    )


def latest_run_ingestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the latest run's individual files and requests, with typed row counts and sizes."""
    return audit.cast_log_columns(
        _read_latest_run_log(spark, data_dir, "ingestion_log"), audit.INGESTION_LOG
    )


def latest_run_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest run's violations per rule. Also writes a sample of its reject log as CSV."""
    violations = _read_latest_run_log(spark, data_dir, "reject_history")
    create_scratch_folder(spark, "reject_examples").write_csv(
        audit.sample_rejects(violations)
    )
    return audit.rule_hits(violations)


def latest_run_reject_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 200 of the latest run's rule violations, for inspecting the offending values."""
    return audit.sample_rejects(_read_latest_run_log(spark, data_dir, "reject_history"))


def decode_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean collision's timestamp and its codes decoded to readable labels."""
    labels = ["severity_label", *enrichment.COLLISION_LABELS, "speed_limit_label"]
    return (
        RawData(spark, data_dir)
        .collisions(labels=True)
        .select("collision_index", "collision_datetime", *labels)
    )


def collision_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather measurements and bands for each clean collision's grid cell and hour."""
    columns = [
        *weather.READING_KEY,
        *WEATHER_MEASURES.values(),
        "weather_matched",
        *enrichment.WEATHER_BANDS,
    ]
    return (
        RawData(spark, data_dir)
        .collisions(weather=WEATHER_MEASURES)
        .select("collision_index", *columns)
    )


def collision_road_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each clean collision's vehicles and casualties into flags, ages and counts."""
    columns = [
        *enrichment.VEHICLE_FLAGS,
        *enrichment.DRIVER_AGES,
        *enrichment.CASUALTY_COUNTS,
    ]
    return RawData(spark, data_dir).road_users().select("collision_index", *columns)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for the period covered by the clean collisions."""
    return star.build_date_dimension(
        RawData(spark, data_dir).checked_collisions.clean()
    )


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the junk dimension of police force, district, area and weather cell, with surrogate keys."""
    return star.build_junk_dimension(
        RawData(spark, data_dir).collisions(labels=True), "dim_location"
    )


def dim_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the junk dimension of road and junction attributes, with surrogate keys."""
    return star.build_junk_dimension(
        RawData(spark, data_dir).collisions(labels=True), "dim_road"
    )


def dim_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the junk dimension of reported conditions and measured weather bands, with surrogate keys."""
    collisions = RawData(spark, data_dir).collisions(
        labels=True, weather=enrichment.BANDED_MEASURES
    )
    return star.build_junk_dimension(collisions, "dim_weather")


def fact_accident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per clean collision with its six dimension keys, road users and measured weather."""
    collisions = RawData(spark, data_dir).enriched_collisions()
    dimensions = parallel_map(
        spark,
        star.JUNK_DIMENSIONS,
        lambda name: materialize(star.build_junk_dimension(collisions, name)),
    )
    return star.accident_fact(collisions, dimensions)


def fact_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled row per clean vehicle, with its collision's date and severity."""
    return RawData(spark, data_dir).vehicle_fact()


def fact_casualty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled row per clean casualty, with its collision's date."""
    return RawData(spark, data_dir).casualty_fact()


def ml_accident_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ML feature table in chronological order and return the written table."""
    features = star.build_model_table(RawData(spark, data_dir).enriched_collisions())
    return _create_run(spark).analytics.write(MODEL_TABLE, features)


def accident_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the collision fact table and its six dimensions, then join them into a denormalized view for analysts."""
    star_tables = layers.write_accident_star(
        RawData(spark, data_dir).enriched_collisions(), _create_run(spark).analytics
    )
    return star.StarSchema(star_tables).accident_view()


def agg_accidents_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate collision counts and severity by year, weekday and hour."""
    return marts.aggregate_accidents_by_hour(RawData(spark, data_dir).collisions())


def agg_accidents_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate collision counts, severity and mean weather at the time of collision by day."""
    return marts.aggregate_accidents_by_day(
        RawData(spark, data_dir).collisions(weather=enrichment.BANDED_MEASURES)
    )


def agg_accidents_by_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate collision counts and severity by road class, road type, speed limit and area."""
    return marts.aggregate_accidents_by_road(
        RawData(spark, data_dir).collisions(labels=True)
    )


def agg_condition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate collision counts and severity for each level of the ten contributing factors."""
    return marts.aggregate_condition_impact(
        RawData(spark, data_dir).collisions(
            labels=True, weather=enrichment.BANDED_MEASURES
        )
    )


def mart_location_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collision counts, severity and the top reporting police force per grid cell."""
    return marts.aggregate_location_hotspots(
        RawData(spark, data_dir).collisions(labels=True)
    )


def agg_vehicle_casualty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count casualties by vehicle category, role and injury severity."""
    return marts.aggregate_vehicle_casualties(
        RawData(spark, data_dir).casualties_with_vehicle_category()
    )
