"""End-to-end tests for the refresh pipeline, using a small set of synthetic source files."""

import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from safetylake import cli
from safetylake.analytics.dashboard import build_panels
from safetylake.analytics.selection import SELECT_ALL, Selection
from safetylake.errors import LoadMismatchError, NotPublishedError, QualityGateError
from safetylake.operators import lookup, ordering
from safetylake.plans.refresh import (
    STEPS,
    UNGATED_REFRESH,
    DataFolder,
    RefreshPipeline,
    RefreshInputs,
    RefreshSettings,
)
from safetylake.session import parallel_map, create_scratch_folder
from safetylake.storage import Folder
from safetylake.warehouse import audit, ingestion, layers, star, verification
from safetylake.warehouse.schema import ANALYTICS_TABLES
from safetylake.warehouse.store import Warehouse
from tests.builders import make_weather_body
from tests.support import get_physical_plan, rows, override_spark_conf

COMMON_CSV_COLUMNS = (
    "date,time,latitude,longitude,number_of_vehicles,number_of_casualties,police_force"
)
DOWNLOADS = {
    "releases/first/collision-2023.csv": f"Accident_Index,accident_severity,{COMMON_CSV_COLUMNS}\r\n"
    "A,1,31/12/2023,08:10,51.6,-0.2,1,1,1\r\n"
    "B,3,31/02/2023,08:10,51.6,-0.2,1,1,1\r\n",
    "releases/june/collision-2024.csv": f"collision_index,collision_severity,{COMMON_CSV_COLUMNS}\n"
    "A,3,01/01/2024,08:10,51.6,-0.2,1,1,1\n"
    "C,2,02/01/2024,17:45,55.9,-3.2,2,2,2",
    "releases/june/vehicle-2024.csv": "collision_index,vehicle_reference,vehicle_type\nA,1,9\nB,1,9\nC,1,9\nC,2,5\n",
    "releases/june/casualty-2024.csv": "collision_index,casualty_reference,casualty_severity\nA,1,1\nC,1,2\n",
    "weather/cell_52.00_0.00_2023.json": make_weather_body(
        ["2023-12-31T08:00"], temperature_2m=[-1.5]
    ),
    "code_labels.csv": "code_list,code,label\r\nvehicle_category,9,Car\r\n",
}


@pytest.fixture(scope="module")
def downloads(spark, tmp_path_factory) -> Folder:
    root = tmp_path_factory.mktemp("downloads")
    for name, content in DOWNLOADS.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content.encode())
    return Folder(spark, str(root))


@pytest.fixture(scope="module")
def inputs(downloads) -> RefreshInputs:
    return RefreshInputs.from_files(downloads)


@pytest.fixture(scope="module")
def refreshed_lake(spark, inputs) -> Folder:
    lake = create_scratch_folder(spark, "lake")
    RefreshPipeline(lake, "first", inputs, UNGATED_REFRESH).run()
    return lake


@pytest.fixture
def lake(refreshed_lake, folder) -> Folder:
    """Return a copy of the refreshed lake that a test can modify. It is not yet registered in the catalog."""
    refreshed_lake.copy_to(folder)
    return folder


def collect_tables(tables) -> dict[str, list[tuple]]:
    return parallel_map(
        tables["dim_date"].sparkSession, tables, lambda name: rows(tables[name])
    )


@pytest.fixture(scope="module")
def first_contents(refreshed_lake):
    return collect_tables(Warehouse(refreshed_lake).tables())


def read_published_steps(lake: Folder, run_id: str) -> list[tuple]:
    step_log_df = audit.with_attempt_numbers(
        audit.of_run(Warehouse(lake).audit.table(audit.STEP_LOG), run_id)
    )
    return [
        row[1:] for row in rows(step_log_df, "position", "step", "attempt", "status")
    ]


def test_refresh_loads_declared_tables_and_publishes_audit_logs(refreshed_lake):
    warehouse = Warehouse(refreshed_lake)
    tables = warehouse.tables()
    assert {name: table.dtypes for name, table in tables.items()} == {
        name: list(table.types.items()) for name, table in ANALYTICS_TABLES.items()
    }
    facts = rows(
        tables["fact_accident"],
        "collision_index",
        "severity_key",
        "temperature_c",
        "involves_car",
    )
    assert facts == [("A", 1, -1.5, True), ("C", 2, None, True)]
    assert warehouse.published_run() == "first"
    assert read_published_steps(refreshed_lake, "first") == [
        (step, 1, "SUCCESS") for step in STEPS
    ]
    assert rows(warehouse.audit.table(audit.REJECT_LOG), "rule_id", "source_file") == [
        ("DQ002", "collision-2024.csv"),
        ("DQ003", "collision-2023.csv"),
        ("DQ101", "vehicle-2024.csv"),
    ]
    ingestion_log = rows(
        warehouse.audit.table(audit.INGESTION_LOG),
        "dataset",
        "status",
        "row_count",
        "bytes",
    )
    assert (
        sorted(status for _, status, *_ in ingestion_log)
        == ["FAILED"] * 2 + ["SUCCESS"] * 5
    )
    assert (
        "vehicle-2024.csv",
        "SUCCESS",
        4,
        len(DOWNLOADS["releases/june/vehicle-2024.csv"]),
    ) in ingestion_log


def test_warehouse_tables_are_queryable_as_sql_views(spark, refreshed_lake):
    Warehouse(refreshed_lake).create_views()
    count_by_year_sql = "SELECT year, count(*) FROM fact_accident JOIN dim_date USING (date_key) GROUP BY year"
    assert rows(spark.sql(count_by_year_sql)) == [(2023, 1), (2024, 1)]
    assert rows(spark.sql("SELECT DISTINCT run_id FROM etl_run_log")) == [("first",)]


def test_data_dictionary_documents_every_column(refreshed_lake):
    data_dictionary_df = verification.describe_tables(
        Warehouse(refreshed_lake).tables()
    )
    entries = rows(
        data_dictionary_df,
        "table_name",
        "column_name",
        "is_key",
        "refers_to",
        "null_count",
        "comment",
    )
    assert len(entries) == sum(
        len(table.columns) for table in ANALYTICS_TABLES.values()
    )
    assert all(entry[-1] for entry in entries)
    column_metadata = {entry[:-1] for entry in entries}
    assert (
        "fact_vehicle",
        "collision_index",
        True,
        "fact_accident.collision_index",
        0,
    ) in column_metadata
    assert ("fact_accident", "temperature_c", False, None, 1) in column_metadata


def test_rerun_with_large_input_code_paths_is_idempotent(
    lake, downloads, first_contents, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(ordering, "MAX_ROWS_IN_ONE_TASK", 0)
    chunked_source = ingestion.DownloadFolderSource(
        downloads / "releases", piece_bytes=1
    )
    RefreshPipeline(
        lake,
        "first",
        replace(RefreshInputs.from_files(downloads), releases=chunked_source),
        UNGATED_REFRESH,
    ).run()
    assert collect_tables(Warehouse(lake).tables()) == first_contents
    assert Warehouse(lake).audit.table(audit.REJECT_LOG).count() == 3


def test_failed_run_resumes_without_repeating_completed_steps(
    folder, downloads, first_contents, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(star, "accident_fact", raise_disk_full)
        RefreshPipeline(
            folder, "run", DataFolder(downloads.path, "files"), UNGATED_REFRESH
        ).run()
    assert read_published_steps(folder, "run")[-1] == ("transform", 1, "FAILED")
    with pytest.raises(NotPublishedError):
        Warehouse(folder).latest()

    assert (
        cli.main(["refresh", folder.path, "--run-id", "run", "--resume"], folder.spark)
        == 0
    )
    assert (
        RefreshSettings.of_run(folder, "run").max_reject_rate
        == UNGATED_REFRESH.max_reject_rate
    )
    steps = read_published_steps(folder, "run")
    assert len(steps) == len(STEPS) + 1
    assert steps[5:7] == [("transform", 1, "FAILED"), ("transform", 2, "SUCCESS")]
    assert collect_tables(Warehouse(folder).tables()) == first_contents


def test_run_persists_source_and_skip_weather_settings(folder, small_data):
    def run_refresh(*options: str) -> int:
        return cli.main(
            ["refresh", folder.path, *options, "--run-id", "run"], folder.spark
        )

    assert run_refresh("--step", "land_files") == 1
    assert (
        run_refresh(
            small_data,
            "--source",
            "landing-zone",
            "--skip-weather",
            "--step",
            "land_files",
        )
        == 0
    )
    assert run_refresh("--step", "stage_files", "--step", "land_weather") == 0
    pipeline = RefreshPipeline(folder, "run", DataFolder("a folder that is gone"))
    pipeline.run(["stage_weather"])
    assert pipeline.remaining_steps() == STEPS[4:]
    assert (
        pipeline.folders.staging.read("collisions")
        .filter("collision_date IS NOT NULL")
        .count()
        > 0
    )
    assert pipeline.folders.staging.read("weather_hourly").isEmpty()


def test_rerunning_step_invalidates_downstream_steps(lake, inputs):
    pipeline = RefreshPipeline(lake, "first", inputs, UNGATED_REFRESH)
    assert pipeline.remaining_steps() == ()
    pipeline.run(["stage_weather"])
    assert pipeline.remaining_steps() == STEPS[4:]
    with pytest.raises(ValueError, match="unknown steps"):
        pipeline.run(["publish_logs"])


def test_quality_gate_failure_retains_audit_logs_and_blocks_load(
    lake, downloads, inputs, first_contents
):
    cli_args = [
        "refresh",
        lake.path,
        downloads.path,
        "--source",
        "files",
        "--run-id",
        "strict",
        "--skip-weather",
    ]
    assert cli.main(cli_args, lake.spark) == 1
    pipeline = RefreshPipeline(lake, "strict", inputs)
    assert read_published_steps(lake, "strict")[-1] == (
        "validate_and_clean",
        1,
        "FAILED",
    )
    assert (
        json.loads(
            Path(pipeline.folders.reports.path, layers.QUALITY_SUMMARY).read_text()
        )["reject_rate"]
        == 0.5
    )
    assert pipeline.warehouse.audit.table(audit.REJECT_LOG).count() == 6
    assert ("strict", "SKIPPED") in rows(
        pipeline.warehouse.audit.table(audit.INGESTION_LOG), "run_id", "status"
    )
    with pytest.raises(QualityGateError):
        pipeline.run(["load_warehouse"])
    assert pipeline.warehouse.published_run() == "first"
    assert collect_tables(pipeline.warehouse.tables()) == first_contents


def test_new_run_replaces_warehouse_and_preserves_previous_run_output(
    lake, inputs, first_contents
):
    assert collect_tables(Warehouse(lake).tables()) == first_contents
    pipeline = RefreshPipeline(
        lake, "second", inputs, replace(UNGATED_REFRESH, years=[2024])
    )
    pipeline.run()
    output = collect_tables(pipeline.folders.analytics.read_all())
    assert [fact[0] for fact in output["fact_accident"]] == ["C"]
    assert (
        collect_tables(pipeline.warehouse.tables())
        == collect_tables(pipeline.warehouse.latest().read_all())
        == output
    )
    assert (
        collect_tables(
            RefreshPipeline(lake, "first", inputs).folders.analytics.read_all()
        )
        == first_contents
    )
    assert len(read_published_steps(lake, "first")) == len(STEPS)


def test_reader_with_separate_catalog_sees_latest_load(spark, lake):
    reader = Warehouse(lake, database=f"reader_of_{Warehouse(lake).database}")
    tables = reader.tables()
    Warehouse(lake).load(
        "second",
        tables | {"fact_accident": tables["fact_accident"].filter("severity_key = 2")},
    )
    assert (
        reader.published_run(),
        rows(reader.tables()["fact_accident"], "collision_index"),
    ) == ("second", [("C",)])
    reader.create_views()
    assert spark.table("fact_accident").count() == 1


def test_dashboard_applies_selections_to_published_data(lake, capsys):
    assert (
        cli.main(
            ["dashboard", lake.path, "--years", "2024", "--severities", "Serious"],
            lake.spark,
        )
        == 0
    )
    expected_kpis = {
        "collisions": 1,
        "fatal": 0,
        "serious": 1,
        "casualties": 2,
        "ksi_rate": 1,
        "weather_match_rate": 0,
    }
    assert (
        json.loads(capsys.readouterr().out)
        == {"published_run": "first"} | expected_kpis
    )
    empty_selection_df = build_panels(Warehouse(lake), {"nothing": Selection(years=[])})
    assert rows(empty_selection_df) == [
        ("first", "nothing", "total", "all", 0, 0, 0, 0, None, None)
    ]
    with pytest.raises(NotPublishedError):
        build_panels(Warehouse(lake / "elsewhere"), {"all": SELECT_ALL})


def test_year_filter_is_pushed_down_for_file_skipping(spark, lake):
    warehouse = Warehouse(lake)
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        unsorted_tables = {
            name: table.repartition(2, lit(0))
            for name, table in warehouse.tables().items()
        }
        warehouse.load("in ranges", unsorted_tables)
    files = Path(warehouse.latest().folder.path, "fact_accident").glob("*.parquet")
    assert sorted(pq.read_table(file)["date_key"].to_pylist() for file in files) == [
        [20231231],
        [20240102],
    ]
    with override_spark_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            build_panels(warehouse, {"recent": Selection(years=[2024])})
        )
    scans = [
        line for line in plan.splitlines() if "FileScan" in line and "/fact_" in line
    ]
    assert len(scans) == 3
    assert all(
        "GreaterThanOrEqual(date_key,20240101), LessThanOrEqual(date_key,20241231)"
        in scan
        for scan in scans
    )


def test_failed_load_leaves_previous_load_published(lake, first_contents):
    warehouse = Warehouse(lake)
    empty_tables = {name: table.limit(0) for name, table in warehouse.tables().items()}
    with pytest.raises(Exception, match="date_key"):
        warehouse.load(
            "broken",
            empty_tables
            | {"fact_casualty": empty_tables["fact_casualty"].drop("date_key")},
        )
    assert warehouse.published_run() == "first"
    assert collect_tables(warehouse.tables()) == first_contents


def test_load_verification_reports_every_mismatch(lake, inputs):
    pipeline = RefreshPipeline(lake, "first", inputs)
    output = pipeline.folders.analytics.read_all()
    pipeline.warehouse.load(
        "first", output | {"dim_date": output["dim_date"].filter("year = 2023")}
    )
    with pytest.raises(
        LoadMismatchError,
        match="row_count of dim_date is 1, not 3; orphans of fact_accident.date_key",
    ):
        pipeline.run(["verify_load"])
    assert rows(
        verification.read_checks(pipeline.folders.reports).filter("NOT passed"),
        "subject",
        "actual",
    ) == [
        ("dim_date", 1),
        ("fact_accident.date_key", 1),
        ("fact_casualty.date_key", 1),
        ("fact_vehicle.date_key", 2),
    ]
