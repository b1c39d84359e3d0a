"""Tests for jobs whose summaries have no single SQL equivalent, using invariants and partial reference queries."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from safetylake.operators.frames import union_all
from safetylake.operators.lookup import LookupTable
from safetylake.plans import model_queries, refresh_queries
from safetylake.sources.releases import DATASETS
from safetylake.specifications import Specifications
from safetylake.warehouse import queries as warehouse
from safetylake.warehouse.direct import RawData
from safetylake.warehouse.schema import ANALYTICS_TABLES, AUDIT_TABLES
from tests.support import (
    collect_by_key,
    get_physical_plan,
    rows,
    run_sql,
    override_spark_conf,
)

SPECIFICATIONS = Specifications()


def test_champion_is_trained_on_published_collisions(spark, medium_data):
    results_df = model_queries.raw_files_to_champion(spark, medium_data)
    collision_dates = run_sql(SPECIFICATIONS.query("clean_collisions"), medium_data)[
        "collision_date"
    ].to_pylist()
    test_metrics = collect_by_key(results_df.filter("split = 'test'"), "true_class")
    assert sum(row["support"] for row in test_metrics.values()) == sum(
        str(day) >= "2024-10-01" for day in collision_dates
    )
    assert test_metrics["Fatal"]["macro_f1"] > 0.35
    assert test_metrics["Fatal"]["ksi_false_negative_rate"] < 0.6
    assert (
        rows(results_df, "model_version", "promoted", "source_run")
        == [(1, True, "run1")] * 6
    )


def test_rollback_restores_initial_model_score(spark, small_data):
    events = collect_by_key(
        model_queries.challenger_promotion(spark, small_data), "event_no"
    )
    initial = events[1]
    challenger = events[2]
    rollback = events[3]
    assert initial["train_rows"] == rollback["train_rows"] < challenger["train_rows"]
    assert challenger["delta"] == round(challenger["macro_f1"] - initial["macro_f1"], 5)
    assert (
        challenger["promoted"]
        == (challenger["delta"] >= 0.005)
        == (challenger["champion_version"] == 2)
    )
    assert (
        rollback["macro_f1"],
        rollback["champion_version"],
        rollback["versions_kept"],
    ) == (initial["macro_f1"], 1, 2)


def test_data_dictionary_lists_every_declared_column(spark, small_data):
    dictionary_df = refresh_queries.data_dictionary(spark, small_data)
    entries = rows(
        dictionary_df,
        "table_name",
        "position",
        "column_name",
        "data_type",
        "is_key",
        "comment",
    )
    assert [entry[:-1] for entry in entries] == [
        (name, position, column, dtype, column in table.key)
        for name, table in sorted((ANALYTICS_TABLES | AUDIT_TABLES).items())
        for position, (column, dtype) in enumerate(table.types.items(), start=1)
    ]
    assert all(comment for *_, comment in entries)


def test_reject_examples_come_from_the_latest_run(spark, medium_data):
    latest_run_sql = f"SELECT run_id FROM ({SPECIFICATIONS.query('latest_run')})"
    rejects = run_sql(
        f"SELECT rule_id, record_id FROM reject_history WHERE run_id = ({latest_run_sql})",
        medium_data,
    ).to_pylist()
    examples = rows(
        warehouse.latest_run_reject_examples(spark, medium_data), "rule_id", "record_id"
    )
    assert len(examples) == min(len(rejects), 200) > 0
    assert set(examples) <= {
        (reject["rule_id"], reject["record_id"]) for reject in rejects
    }


@pytest.mark.parametrize(("threshold", "most_shuffles"), [("10m", 1), ("-1", 3)])
def test_cleaning_scans_raw_collisions_once(
    spark, small_data, threshold, most_shuffles
):
    with override_spark_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
    ):
        cleaning_plan = get_physical_plan(warehouse.clean_collisions(spark, small_data))
        reject_log_plan = get_physical_plan(
            union_all(
                table.hits() for table in RawData(spark, small_data).checked_tables()
            )
        )
    assert (
        cleaning_plan.count("raw_collisions")
        == reject_log_plan.count("raw_collisions")
        == 1
    )
    assert cleaning_plan.count("Exchange hashpartitioning") <= most_shuffles


def test_weather_shuffle_join_detects_hot_keys_without_cleaning_twice(
    spark, small_data, monkeypatch
):
    sketch_inputs = []

    def stub_hot_key_test(_, df, least_share):
        sketch_inputs.append(df)
        return "FALSE"

    monkeypatch.setattr(LookupTable, "_hot_key_test", stub_hot_key_test)
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        RawData(spark, small_data).collisions(weather=["temperature_2m"])
    assert "weather_cell_id" in sketch_inputs[
        -1
    ].columns and "Join" not in get_physical_plan(sketch_inputs[-1])
