"""Queries that run all or part of the refresh from a data directory into a new lake and summarize the output."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from safetylake.analytics.dashboard import build_panels
from safetylake.analytics.queries import STANDARD_SELECTIONS
from safetylake.errors import QualityGateError
from safetylake.functions.sql import literal, named_columns
from safetylake.operators.frames import count_rows, create_local_df, union_all
from safetylake.operators.rules import RuleAction
from safetylake.plans.refresh import (
    UNGATED_REFRESH,
    RefreshPipeline,
    RefreshInputs,
    RefreshSettings,
)
from safetylake.session import (
    with_wide_row_settings,
    run_in_parallel,
    create_scratch_folder,
)
from safetylake.sources.releases import COLLISIONS, DATASETS
from safetylake.storage import Folder
from safetylake.warehouse import audit, layers, verification
from safetylake.warehouse.direct import RawData
from safetylake.warehouse.schema import (
    ANALYTICS_TABLES,
    DIMENSIONS,
    FACTS,
    MARTS,
    MODEL_TABLE,
)
from safetylake.warehouse.staging import WEATHER
from safetylake.warehouse.store import FIRST_RUN_ID, Warehouse

SECOND_RUN_ID = "run2"


def create_lake(spark: SparkSession) -> Folder:
    """Create an empty lake whose runs and inputs all share one Spark session."""
    return with_wide_row_settings(create_scratch_folder(spark, "lake"))


def _create_staged_run(
    lake: Folder,
    data_dir: str,
    run_id: str = FIRST_RUN_ID,
    settings: RefreshSettings = UNGATED_REFRESH,
) -> RefreshPipeline:
    """Create a run and populate its staging layer directly from the data directory, skipping the landing steps."""
    raw_data = RawData(lake.spark, data_dir)
    inputs = RefreshInputs.from_data_dir(lake.spark, data_dir)
    pipeline = RefreshPipeline(lake, run_id, inputs, settings)
    run_in_parallel(
        lake.spark,
        lambda: pipeline.folders.staging.write(WEATHER, raw_data.staged_weather()),
        lambda: pipeline.folders.staging.write_all(
            {dataset.table: raw_data.staged(dataset) for dataset in DATASETS}
        ),
        lambda: pipeline.folders.raw_code_labels.write_table(inputs.code_labels),
    )
    return pipeline


def create_loadable_run(
    lake: Folder,
    data_dir: str,
    run_id: str = FIRST_RUN_ID,
    settings: RefreshSettings = UNGATED_REFRESH,
) -> RefreshPipeline:
    """Create a run with all 16 analytics tables built and ready to load."""
    pipeline = _create_staged_run(lake, data_dir, run_id, settings)
    for step in ("validate_and_clean", "transform", "build_marts"):
        pipeline.attempt(step)
    return pipeline


def _refresh_new_lake(
    spark: SparkSession,
    data_dir: str,
    settings: RefreshSettings,
    **source_options: bool,
) -> Warehouse:
    """Refresh a new lake. A quality gate failure is suppressed and leaves the warehouse with no published run."""
    lake = create_lake(spark)
    pipeline = RefreshPipeline(
        lake,
        FIRST_RUN_ID,
        RefreshInputs.from_data_dir(lake.spark, data_dir, **source_options),
        settings,
    )
    with suppress(QualityGateError):
        pipeline.run()
    return pipeline.warehouse


def _count_loaded_rows(
    warehouse: Warehouse, conditions: Mapping[str, str]
) -> dict[str, int]:
    """Count the rows matching each table's filter condition. All counts are zero before the first load."""
    if warehouse.published_run() is None:
        return dict.fromkeys(conditions, 0)
    tables = warehouse.tables()
    return count_rows(
        {name: tables[name].filter(condition) for name, condition in conditions.items()}
    )


def _table_inventory(warehouse: Warehouse) -> list[dict]:
    row_counts = _count_loaded_rows(warehouse, dict.fromkeys(ANALYTICS_TABLES, "TRUE"))
    published_run = warehouse.published_run()
    return [
        {"table_name": name, "row_count": row_count, "published_run": published_run}
        for name, row_count in row_counts.items()
    ]


_INVENTORY_SCHEMA = "table_name string, row_count bigint, published_run string"


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all steps from landing to verification and return the row count of each loaded table."""
    warehouse = _refresh_new_lake(spark, data_dir, RefreshSettings())
    return create_local_df(spark, _table_inventory(warehouse), _INVENTORY_SCHEMA)


def warehouse_refresh_from_landing_zone(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Refresh from the latest complete CSV files in the landing zone and return each table's row count.

    Headers may differ between files. The quality gate is disabled.
    """
    warehouse = _refresh_new_lake(
        spark, data_dir, UNGATED_REFRESH, from_landing_zone=True
    )
    return create_local_df(spark, _table_inventory(warehouse), _INVENTORY_SCHEMA)


def warehouse_refresh_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh with the weather source disabled, showing that all tables still load with no weather matches."""
    warehouse = _refresh_new_lake(spark, data_dir, RefreshSettings(), skip_weather=True)
    matched_counts = _count_loaded_rows(
        warehouse, dict.fromkeys(("fact_accident", MODEL_TABLE), "weather_matched")
    )
    return create_local_df(
        spark,
        (
            row | {"weather_matched_rows": matched_counts.get(row["table_name"])}
            for row in _table_inventory(warehouse)
        ),
        "table_name string, row_count bigint, weather_matched_rows bigint, published_run string",
    )


def refresh_halted_by_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh with a lenient and then a strict quality gate, and report the warehouse and audit state after each."""
    lake = create_lake(spark)
    inputs = RefreshInputs.from_data_dir(spark, data_dir)

    def run_and_summarize(run_id: str, max_reject_rate: float) -> dict:
        pipeline = RefreshPipeline(
            lake, run_id, inputs, RefreshSettings(max_reject_rate=max_reject_rate)
        )
        with suppress(QualityGateError):
            pipeline.run()
        summary = pipeline.folders.reports.read_json(layers.QUALITY_SUMMARY)
        step_log_df = audit.of_run(
            pipeline.warehouse.audit.table(audit.STEP_LOG), run_id
        )
        return summary | {
            "run_id": run_id,
            "collisions_in": summary["input_rows"][COLLISIONS.table],
            "collisions_clean": summary["clean_rows"][COLLISIONS.table],
            "logged_hits": audit.of_run(
                pipeline.warehouse.audit.table(audit.REJECT_LOG), run_id
            ).count(),
            "last_step": step_log_df.selectExpr("max_by(step, line_no)").first()[0],
            "published_run": pipeline.warehouse.published_run(),
        }

    return create_local_df(
        spark,
        [run_and_summarize(FIRST_RUN_ID, 1.0), run_and_summarize(SECOND_RUN_ID, 0.01)],
        """run_id string, max_reject_rate double, collisions_in bigint, collisions_clean bigint, reject_rate double,
        gate_passed boolean, logged_hits bigint, last_step string, published_run string""",
    )


def validate_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all quality rules to a staged run; count input, clean and rejected rows and nullified values per table."""
    summary = layers.write_cleaned(
        _create_staged_run(create_lake(spark), data_dir).folders
    )
    rows = (
        {
            "table_name": table_name,
            "input_rows": input_rows,
            "clean_rows": summary.clean_rows[table_name],
            "rejected_rows": summary.hits(table_name, RuleAction.REJECT),
            "nullified_values": summary.hits(table_name, RuleAction.NULLIFY),
            "collision_reject_rate": summary.reject_rate,
            "gate_passed": summary.gate_passed,
        }
        for table_name, input_rows in summary.input_rows.items()
    )
    return create_local_df(
        spark,
        rows,
        """table_name string, input_rows bigint, clean_rows bigint, rejected_rows bigint, nullified_values bigint,
        collision_reject_rate double, gate_passed boolean""",
    )


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension, fact and model tables from cleaned data and return their row counts."""
    pipeline = _create_staged_run(create_lake(spark), data_dir)
    for step in ("validate_and_clean", "transform"):
        pipeline.attempt(step)
    tables = pipeline.folders.analytics.read_all([*DIMENSIONS, *FACTS, MODEL_TABLE])
    match_rate = layers.weather_match_rate(tables["fact_accident"])
    return create_local_df(
        spark,
        (
            {
                "table_name": name,
                "row_count": row_count,
                "weather_match_rate": match_rate,
            }
            for name, row_count in count_rows(tables).items()
        ),
        "table_name string, row_count bigint, weather_match_rate double",
    )


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts from a persisted star schema and return their totals for reconciliation with the fact tables."""

    def compute_totals(name: str, mart_df: DataFrame) -> DataFrame:
        sum_exprs = {
            measure: (
                f"coalesce(sum({measure}), 0)"
                if measure in MARTS[name].columns
                else "bigint(NULL)"
            )
            for measure in ("accidents", "casualties")
        }
        return mart_df.select(
            *named_columns(table_name=literal(name), row_count="count(*)", **sum_exprs)
        )

    marts = create_loadable_run(
        create_lake(spark), data_dir
    ).folders.analytics.read_all(MARTS)
    return union_all(compute_totals(name, mart_df) for name, mart_df in marts.items())


def _build_full_and_last_year_runs(
    lake: Folder, data_dir: str
) -> list[RefreshPipeline]:
    """Build two ready-to-load runs: one for all years and one for the last reporting year only."""
    last_year_settings = RefreshSettings(
        years=[max(UNGATED_REFRESH.years)],
        max_reject_rate=UNGATED_REFRESH.max_reject_rate,
    )
    return run_in_parallel(
        lake.spark,
        lambda: create_loadable_run(lake, data_dir),
        lambda: create_loadable_run(lake, data_dir, SECOND_RUN_ID, last_year_settings),
    )


def dashboard_from_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two runs in sequence and query the dashboard panels after each, reusing one warehouse reader."""
    lake = create_lake(spark)
    reader = Warehouse(lake)

    def publish_and_build_panels(pipeline: RefreshPipeline) -> DataFrame:
        pipeline.run(["load_warehouse"])
        return build_panels(reader, STANDARD_SELECTIONS)

    return union_all(
        map(publish_and_build_panels, _build_full_and_last_year_runs(lake, data_dir))
    )


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all years and then only the last year, showing that the second load fully overwrites the first."""
    full_run, last_year_run = _build_full_and_last_year_runs(
        create_lake(spark), data_dir
    )
    warehouse = full_run.warehouse
    full_run.run(["load_warehouse"])
    counts_before = count_rows(warehouse.tables())
    last_year_run.run(["load_warehouse"])
    counts_after, latest_counts = run_in_parallel(
        spark,
        lambda: count_rows(warehouse.tables()),
        lambda: count_rows(warehouse.latest().read_all()),
    )
    run_info = {"published_run": warehouse.published_run()}
    rows = (
        {
            "table_name": name,
            "rows_before": counts_before[name],
            "rows_after": counts_after[name],
            "latest_rows": latest_counts[name],
        }
        | run_info
        for name in ANALYTICS_TABLES
    )
    schema = "table_name string, rows_before bigint, rows_after bigint, latest_rows bigint, published_run string"
    return create_local_df(spark, rows, schema)


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse and list each column of its 19 tables with type, keys, comment and null count."""
    pipeline = create_loadable_run(create_lake(spark), data_dir)
    pipeline.run(["load_warehouse"])
    return verification.describe_tables(pipeline.warehouse.all_tables())
