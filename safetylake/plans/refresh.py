"""Warehouse refresh pipeline. Steps exchange data through persisted layers, so any step can be rerun."""

import logging
import time
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from safetylake.domain import (
    HOTSPOT_GRID_DEGREES,
    REPORTING_YEARS,
    WEATHER_GRID_DEGREES,
)
from safetylake.errors import InvalidInputError, QualityGateError
from safetylake.operators.frames import count_rows, create_local_df
from safetylake.session import (
    checkpoint,
    parallel_map,
    with_wide_row_settings,
    run_in_parallel,
)
from safetylake.sources import landing
from safetylake.sources.releases import COLLISIONS, DATASETS
from safetylake.sources.tables import read_table
from safetylake.sources.weather import (
    RESPONSE_SCHEMA,
    build_fetch_worklist,
    get_required_files,
)
from safetylake.storage import Folder
from safetylake.warehouse import ingestion, layers, staging, verification
from safetylake.warehouse.audit import utc_now
from safetylake.warehouse.quality import MAX_REJECT_RATE
from safetylake.warehouse.schema import ANALYTICS_TABLES
from safetylake.warehouse.store import RunFolders, Warehouse

STEPS = (
    "land_files",
    "stage_files",
    "land_weather",
    "stage_weather",
    "validate_and_clean",
    "transform",
    "build_marts",
    "load_warehouse",
    "verify_load",
)
SUCCESS, FAILED = "SUCCESS", "FAILED"
LAYOUTS = ("tables", "landing-zone", "files")

_SETTINGS_FILE = "settings.json"
_DATA_FOLDER_FILE = "data_folder.json"
_CODE_LABEL_SCHEMA = "code_list string, code int, label string"
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshSettings:
    """Refresh options. ``max_collisions`` runs on a reproducible sample; ``force_weather`` bypasses cached files."""

    years: Sequence[int] = REPORTING_YEARS
    max_reject_rate: float = MAX_REJECT_RATE
    weather_grid: float = WEATHER_GRID_DEGREES
    hotspot_grid: float = HOTSPOT_GRID_DEGREES
    max_collisions: int | None = None
    force_weather: bool = False

    @classmethod
    def of_run(cls, lake: Folder, run_id: str) -> "RefreshSettings":
        """Load the run's last-used settings so it can resume consistently, or the defaults for a new run."""
        return cls(**(RunFolders(lake, run_id).reports.read_json(_SETTINGS_FILE) or {}))


DEFAULT_REFRESH = RefreshSettings()
UNGATED_REFRESH = RefreshSettings(max_reject_rate=1.0)


@dataclass(frozen=True)
class RefreshInputs:
    """Inputs to the landing steps. Without ``weather_responses``, collisions are not enriched with weather readings."""

    releases: ingestion.ReleaseSource
    code_labels: DataFrame
    weather_responses: DataFrame | None

    @classmethod
    def from_data_dir(
        cls,
        spark: SparkSession,
        data_dir: str,
        *,
        skip_weather: bool = False,
        from_landing_zone: bool = False,
    ) -> "RefreshInputs":
        """Read the inputs from a data directory, taking records from either its raw tables or its landing zone."""
        raw_table_names = {
            dataset.table: f"raw_{dataset.table}" for dataset in DATASETS
        }
        table_names = [
            "code_labels",
            *(["landed_files"] if from_landing_zone else raw_table_names.values()),
        ]
        table_names += [] if skip_weather else ["weather_files"]
        tables = parallel_map(
            spark, table_names, lambda name: read_table(spark, data_dir, name)
        )
        if from_landing_zone:
            releases = ingestion.LandingZoneSource(tables["landed_files"])
        else:
            releases = ingestion.RecordTableSource(
                {table: tables[name] for table, name in raw_table_names.items()}
            )
        return cls(releases, tables["code_labels"], tables.get("weather_files"))

    @classmethod
    def from_files(
        cls, download_folder: Folder, *, skip_weather: bool = False
    ) -> "RefreshInputs":
        """Downloaded files: CSV under ``releases``, JSON under ``weather`` if there is any, and ``code_labels.csv``.

        Both folders may have a subfolder per download; of the files with one name, the newest counts.
        """
        releases = ingestion.DownloadFolderSource(download_folder / "releases")
        code_labels_df = download_folder.spark.read.csv(
            (download_folder / "code_labels.csv").path,
            _CODE_LABEL_SCHEMA,
            header=True,
            escape='"',
            mode="FAILFAST",
        )
        if skip_weather:
            return cls(releases, code_labels_df, None)
        if (download_folder / "weather").is_empty():
            return cls(
                releases,
                code_labels_df,
                create_local_df(download_folder.spark, [], RESPONSE_SCHEMA),
            )
        responses_df = landing.select_latest_files(
            landing.read_files(download_folder / "weather"), suffix=".json"
        )
        return cls(
            releases,
            code_labels_df,
            responses_df.selectExpr("file_name", "content AS body"),
        )


@dataclass(frozen=True)
class DataFolder:
    """Input location and layout (one of :data:`LAYOUTS`). Saved with the run and opened only by the landing steps."""

    path: str | None = None
    layout: str = "tables"
    skip_weather: bool = False

    @classmethod
    def of_run(cls, lake: Folder, run_id: str) -> "DataFolder":
        return cls(
            **(RunFolders(lake, run_id).reports.read_json(_DATA_FOLDER_FILE) or {})
        )

    def open(self, spark: SparkSession) -> RefreshInputs:
        if self.path is None:
            raise InvalidInputError(
                "the run has to land its input, but no data folder was given"
            )
        if self.layout == "files":
            return RefreshInputs.from_files(
                Folder(spark, self.path), skip_weather=self.skip_weather
            )
        return RefreshInputs.from_data_dir(
            spark,
            self.path,
            skip_weather=self.skip_weather,
            from_landing_zone=self.layout == "landing-zone",
        )


@dataclass(frozen=True)
class StepResult:
    rows_in: int | None = None
    rows_out: int | None = None
    message: str = ""


def _total_rows(tables: Mapping[str, DataFrame]) -> int:
    return sum(count_rows(tables).values())


def _landing_result(manifest_df: DataFrame) -> StepResult:
    count_exprs = (
        "count(row_count)",
        "count_if(status = 'CACHED')",
        "count_if(status = 'FAILED')",
    )
    row_count, file_count, cached_count, failed_count = manifest_df.selectExpr(
        "coalesce(sum(row_count), 0)", *count_exprs
    ).first()
    return StepResult(
        rows_out=row_count,
        message=f"{file_count} files landed, {cached_count} of them reused; {failed_count} not available",
    )


class RefreshPipeline:
    """A single refresh run in a lake folder. Each step in :data:`STEPS` maps to the method of the same name."""

    def __init__(
        self,
        lake: Folder,
        run_id: str,
        inputs: RefreshInputs | DataFolder,
        settings: RefreshSettings = DEFAULT_REFRESH,
        database: str | None = None,
    ) -> None:
        wide_row_lake = with_wide_row_settings(lake)
        self._spark = wide_row_lake.spark
        self._source = inputs
        self._settings = settings
        self.run_id = run_id
        self.folders = RunFolders(wide_row_lake, run_id)
        self.warehouse = Warehouse(lake, database)

    @cached_property
    def _inputs(self) -> RefreshInputs:
        return (
            self._source.open(self._spark)
            if isinstance(self._source, DataFolder)
            else self._source
        )

    def run(self, steps: Iterable[str] = STEPS) -> None:
        """Run the steps in order, raising on the first failure. Logs are published on both success and failure."""
        steps = list(steps)
        if unknown_steps := [step for step in steps if step not in STEPS]:
            raise ValueError(
                f"unknown steps {unknown_steps}; choose from {', '.join(STEPS)}"
            )
        self.folders.reports.write_json(
            _SETTINGS_FILE,
            asdict(replace(self._settings, years=list(self._settings.years))),
        )
        if isinstance(self._source, DataFolder):
            self.folders.reports.write_json(_DATA_FOLDER_FILE, asdict(self._source))
        try:
            for step in steps:
                self.attempt(step)
        except Exception as step_error:
            try:
                self.publish_logs()
            except Exception as publish_error:
                step_error.add_note(
                    f"The run's logs could not be published either: {publish_error}"
                )
            raise
        self.publish_logs()

    def remaining_steps(self) -> tuple[str, ...]:
        """Return the steps that have not succeeded since their upstream step last ran."""
        completed_count = 0
        for attempt in self.folders.logs.step_attempts():
            step_index = STEPS.index(attempt["step"])
            if step_index <= completed_count:
                completed_count = step_index + (attempt["status"] == SUCCESS)
        return STEPS[completed_count:]

    def resume(self) -> None:
        """Resume the run from the first incomplete step, according to the step log."""
        self.run(self.remaining_steps())

    def publish_logs(self) -> None:
        self.warehouse.audit.publish(self.run_id, self.folders.logs)

    def attempt(self, step: str) -> StepResult:
        """Run one step and log the attempt, whether it succeeds or fails."""
        started_at = utc_now()
        timer_start = time.perf_counter()

        def log_attempt(status: str, result: StepResult) -> None:
            duration_s = round(time.perf_counter() - timer_start, 2)
            _log.info(
                "%s %s: %s after %.1f s, %s",
                self.run_id,
                step,
                status,
                duration_s,
                result.message,
            )
            timings = {
                "started_at_utc": started_at,
                "finished_at_utc": utc_now(),
                "duration_s": duration_s,
            }
            self.folders.logs.append_step(
                run_id=self.run_id,
                step=step,
                status=status,
                **timings,
                **asdict(result),
            )

        try:
            result = getattr(self, step)()
        except Exception as step_error:
            error_summary = str(step_error).strip().partition("\n")[0]
            log_attempt(
                FAILED,
                StepResult(message=f"{type(step_error).__name__}: {error_summary}"),
            )
            raise
        log_attempt(SUCCESS, result)
        return result

    def land_files(self) -> StepResult:
        inputs = self._inputs
        manifest_df, _ = run_in_parallel(
            self._spark,
            lambda: inputs.releases.land(self.folders),
            lambda: self.folders.raw_code_labels.write_table(inputs.code_labels),
        )
        return _landing_result(manifest_df)

    def stage_files(self) -> StepResult:
        landed_tables = parallel_map(
            self._spark,
            DATASETS,
            lambda dataset: ingestion.read_landed_records(self.folders, dataset),
        )
        staged_tables = {
            dataset.table: staging.stage(records_df, dataset)
            for dataset, records_df in landed_tables.items()
        }
        if self._settings.max_collisions is None:
            row_count = _total_rows(self.folders.staging.write_all(staged_tables))
            return StepResult(row_count, row_count, "all records staged")
        sampled_tables = staging.sample_with_children(
            staged_tables, self._settings.max_collisions
        )
        return StepResult(
            _total_rows(staged_tables),
            _total_rows(self.folders.staging.write_all(sampled_tables)),
            "a sample staged",
        )

    def land_weather(self) -> StepResult:
        """Land all supplied weather files plus those the collisions need, and write a worklist of pending downloads."""
        responses_df = self._inputs.weather_responses
        if responses_df is None:
            return _landing_result(ingestion.skip_weather(self.folders))
        required_files_df = checkpoint(
            get_required_files(
                self.folders.staging.read(COLLISIONS.table), self._settings.weather_grid
            )
        )
        requested_files_df = required_files_df.select("file_name").union(
            responses_df.select("file_name")
        )
        manifest_df = ingestion.land_weather(
            self.folders,
            requested_files_df,
            responses_df,
            force=self._settings.force_weather,
        )
        worklist_df = build_fetch_worklist(
            required_files_df, manifest_df.filter(f"status <> '{FAILED}'"), date.today()
        )
        result, _ = run_in_parallel(
            self._spark,
            lambda: _landing_result(manifest_df),
            lambda: (self.folders.reports / "weather_worklist").write_table(
                worklist_df
            ),
        )
        return result

    def stage_weather(self) -> StepResult:
        return StepResult(
            rows_out=layers.stage_landed_weather(self.folders).count(),
            message="readings staged",
        )

    def validate_and_clean(self) -> StepResult:
        summary = layers.write_cleaned(
            self.folders, self._settings.years, self._settings.max_reject_rate
        )
        summary.enforce_gate()
        rows_in = sum(summary.input_rows.values())
        rows_out = sum(summary.clean_rows.values())
        return StepResult(
            rows_in, rows_out, f"{summary.reject_rate:.2%} of the collisions rejected"
        )

    def transform(self) -> StepResult:
        cleaned_tables = self.folders.cleaned.read_all()
        code_labels_df = self.folders.raw_code_labels.read_table(_CODE_LABEL_SCHEMA)
        star_tables = layers.write_star(
            cleaned_tables,
            code_labels_df,
            self.folders.analytics,
            self._settings.weather_grid,
        )
        fact_df = star_tables["fact_accident"]
        rows_in, rows_out, match_rate = run_in_parallel(
            self._spark,
            cleaned_tables[COLLISIONS.table].count,
            fact_df.count,
            lambda: layers.weather_match_rate(fact_df),
        )
        return StepResult(
            rows_in, rows_out, f"weather found for {match_rate:.1%} of the collisions"
        )

    def build_marts(self) -> StepResult:
        analytics = self.folders.analytics
        marts = layers.write_marts(analytics, self._settings.hotspot_grid)
        row_counts = run_in_parallel(
            self._spark,
            analytics.read("fact_accident").count,
            lambda: _total_rows(marts),
        )
        return StepResult(*row_counts, f"{len(marts)} marts built")

    def load_warehouse(self) -> StepResult:
        summary = self.folders.reports.read_json(layers.QUALITY_SUMMARY)
        if not (summary and summary["gate_passed"]):
            raise QualityGateError(f"run {self.run_id} has not passed the quality gate")
        tables = self.folders.analytics.read_all()
        _, row_count = run_in_parallel(
            self._spark,
            lambda: self.warehouse.load(self.run_id, tables),
            lambda: _total_rows(tables),
        )
        return StepResult(
            row_count,
            row_count,
            f"{len(tables)} tables loaded into {self.warehouse.database}",
        )

    def verify_load(self) -> StepResult:
        checks = verification.check_load(
            self.folders.analytics.read_all(), self.warehouse.tables()
        )
        verification.write_checks(checks, self.folders.reports)
        verification.assert_checks_passed(checks)
        return StepResult(
            rows_out=len(ANALYTICS_TABLES), message=f"{len(checks)} checks passed"
        )
