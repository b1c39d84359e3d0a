"""Tests for training, scoring, monitoring and retraining, using held-out metrics and consistency checks."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from safetylake import cli
from safetylake.domain import RAW_FEATURES
from safetylake.functions.sql import add_columns
from safetylake.model import metrics, serving
from safetylake.model.classifier import (
    ForestSettings,
    FeaturePreprocessor,
    SeverityModel,
)
from safetylake.model.preparation import CategoryEncoder, MedianImputer
from safetylake.model.registry import ModelRegistry
from safetylake.model.serving import SCORE_COLUMNS
from safetylake.model.splits import DEFAULT_WINDOWS, with_class_weights
from safetylake.plans.retraining import retrain_if_needed
from safetylake.plans.training import train_model_version
from safetylake.sources import prediction_log
from safetylake.sources.tables import read_table
from safetylake.streaming.backfill import backfill
from safetylake.streaming.jobs import RequestScoring
from tests.builders import (
    VALID_REQUEST,
    make_feature_rows,
    make_log_line,
    make_log_table,
    requests,
)
from tests.support import rows


@pytest.fixture(scope="module")
def champion(trained_registry):
    return ModelRegistry(trained_registry).champion()


@pytest.fixture
def lake(trained_registry, folder):
    trained_registry.copy_to(folder / "registry")
    return folder


@pytest.fixture
def run(spark, lake, capsys):
    """Run a CLI command against the lake and return its parsed JSON output."""

    def run_command(name: str, *args: str) -> dict:
        assert cli.main([name, lake.path, *args], spark) == 0
        return json.loads(capsys.readouterr().out)

    return run_command


def test_persisted_champion_beats_majority_class_baseline(champion, labelled):
    test_df = DEFAULT_WINDOWS.test_rows(labelled)
    test_metrics = metrics.compute_overall_metrics(champion.score(test_df))
    assert test_metrics == champion.metadata["metrics"]["test"]
    assert (
        test_metrics["macro_f1"]
        >= metrics.compute_overall_metrics(
            add_columns(test_df, predicted_severity="'Slight'")
        )["macro_f1"]
        + 0.05
    )
    assert test_metrics["ksi_false_negative_rate"] < 0.6


def test_scores_are_consistent_and_input_columns_are_preserved(
    champion, labelled, table
):
    unseen_df = add_columns(
        labelled.limit(5),
        police_force="'Atlantis'",
        hour="int(NULL)",
        nation="string(NULL)",
    )
    for input_df in (labelled.unionByName(unseen_df), table("hour int", [None])):
        scored_df = champion.score(input_df)
        assert rows(scored_df, *input_df.columns) == rows(input_df)
        for predicted, *probabilities, ksi, version in rows(scored_df, *SCORE_COLUMNS):
            assert sum(probabilities) == pytest.approx(1, abs=2e-5)
            assert ksi == pytest.approx(sum(probabilities[:2]), abs=2e-5)
            assert probabilities[
                ["Fatal", "Serious", "Slight"].index(predicted)
            ] == max(probabilities)
            assert version == "1"


def test_training_is_independent_of_held_out_rows_and_row_order(
    champion, labelled, lake
):
    corrupted_df = add_columns(
        DEFAULT_WINDOWS.held_out_rows(labelled).drop("split"),
        severity="1",
        speed_limit="70D",
    )
    features_df = corrupted_df.unionByName(
        DEFAULT_WINDOWS.train_rows(labelled)
    ).repartition(3)
    registry = ModelRegistry(lake / "registry")
    retrained = train_model_version(features_df, registry)
    scores = [
        rows(version.model.score(labelled), "collision_index", "p_fatal")
        for version in (champion, retrained)
    ]
    assert scores[0] == scores[1]
    assert (
        retrained.metadata["decision"]["delta"],
        registry.champion_version(),
        registry.versions(),
    ) == (0, 1, [1, 2])


def test_trains_on_small_single_class_dataset(spark, folder):
    held_out_rows = [
        {"collision_datetime": time}
        for time in (DEFAULT_WINDOWS.valid_from, DEFAULT_WINDOWS.test_from)
    ]
    features_df = make_feature_rows(
        spark, {"severity": 1, "snowfall_cm": None}, *held_out_rows
    )
    scored_df = train_model_version(features_df, ModelRegistry(folder)).score(
        features_df
    )
    assert set(rows(scored_df, *SCORE_COLUMNS)) == {("Fatal", 1, 0, 0, 1, "1")}


def test_encodes_all_frequent_values_of_high_cardinality_feature(spark):
    force_counts_df = spark.range(20_001).selectExpr(
        "'police_force' AS feature", "string(id) AS level", "30 AS row_count"
    )
    preprocessor = FeaturePreprocessor(
        MedianImputer({"hour": 1.0}, []), CategoryEncoder.fit(force_counts_df)
    )
    train_df = make_feature_rows(
        spark, *({"police_force": str(i % 2), "severity": 1 + i % 2} for i in range(60))
    )
    model = SeverityModel.fit(
        with_class_weights(train_df), preprocessor, ForestSettings(trees=1, max_depth=1)
    )
    assert model.forest.numFeatures == 20_002
    assert set(rows(model.score(train_df), "police_force", "predicted_severity")) == {
        ("0", "Fatal"),
        ("1", "Serious"),
    }


def test_top_feature_importances_include_known_severity_drivers(champion):
    _, names, importances = zip(*rows(champion.model.top_importances(25)), strict=True)
    assert len(set(names)) == 25
    assert list(importances) == sorted(importances, reverse=True)
    assert {"vulnerable_road_user", "speed_limit"} <= set(names[:8])


def test_single_and_batch_requests_match_table_scoring(
    spark, champion, labelled, folder
):
    sample_df = labelled.orderBy("collision_index").limit(20)
    records = [row.asDict() for row in sample_df.select(*RAW_FEATURES).collect()]
    batch_df = add_columns(
        requests(spark, {"records": records}, is_batch=True), request_id="-1L"
    )
    requests_df = requests(spark, *records, VALID_REQUEST | {"hour": 31}).unionByName(
        batch_df
    )
    serving.build_prediction_log(requests_df, champion).write.text(folder.path)

    predictions_df = serving.read_logged_predictions(folder)
    expected = rows(champion.score(sample_df), *SCORE_COLUMNS)
    assert rows(predictions_df.filter("request_id = -1"), *SCORE_COLUMNS) == expected
    assert rows(predictions_df.filter("request_id >= 0"), *SCORE_COLUMNS) == [
        (None,) * len(SCORE_COLUMNS),
        *expected,
    ]
    log_df = prediction_log.parse_log_records(prediction_log.read_lines(folder))
    assert rows(log_df.filter("status = 'ok'"), *RAW_FEATURES) == rows(
        sample_df.union(sample_df), *RAW_FEATURES
    )
    assert rows(log_df.filter("status = 'invalid_input'"), "error") == [
        ("invalid fields: hour",)
    ]


def test_streaming_predictions_match_batch_predictions(
    spark, champion, small_data, folder
):
    requests_df = read_table(spark, small_data, "scoring_requests")
    serving.build_prediction_log(requests_df, champion).write.text(
        (folder / "at once").path
    )
    streamed_df = backfill(
        RequestScoring(folder / "inbox", folder, champion), requests_df, "request_id"
    )
    assert rows(streamed_df) == rows(
        serving.read_logged_predictions(folder / "at once")
    )
    assert set(rows(streamed_df, "request_id", "received_at")) == set(
        rows(requests_df, "request_id", "received_at")
    )


def test_scoring_stream_log_feeds_metrics_stream_and_monitor(spark, lake, run):
    input_dir = lake / "requests"
    log_dir = lake / "streams/score/output"
    input_dir.write_table(requests(spark, VALID_REQUEST, VALID_REQUEST, {}))
    assert (
        run("stream", "score", input_dir.path)
        == run("stream", "score", input_dir.path)
        == {"stored_rows": 3}
    )
    assert run("stream", "metrics", log_dir.path) == {"stored_rows": 2}
    assert "error_rate" in run("monitor-log", log_dir.path)["warnings"]


def test_all_monitoring_reports_are_persisted_and_readable(spark, lake, run):
    assert run("show", "history") == {"reports": []}
    input_dir = lake / "requests"
    log_dir = lake / "log"
    input_dir.write_table(requests(spark, VALID_REQUEST, {}))
    for expected_lines in (2, 4):
        assert (
            run("answer", input_dir.path, log_dir.path)["log_lines"] == expected_lines
        )
        run("monitor-log", log_dir.path)
    reports = run("show", "history")["reports"]
    assert [(report["number"], report["batch_rows"]) for report in reports] == [
        (2, 2),
        (1, 1),
    ]
    first_report = run("show", "report", "--number", "1")
    assert (
        first_report["service"]["requests"] == 2
        and first_report["service"]["latency_p95_ms"] > 0
    )
    assert first_report["class_drift"] and first_report["location_drift"]
    assert cli.main(["show", lake.path, "report", "--number", "3"], spark) == 1


def test_model_age_triggers_retraining_but_warnings_do_not(
    spark, champion, labelled, lake
):
    unhealthy_log = make_log_table(
        spark, make_log_line(status="error"), make_log_line(latency_ms=900)
    )

    def run_at_model_age(days: int):
        now = champion.trained_at + timedelta(days=days)
        return retrain_if_needed(
            labelled,
            ModelRegistry(lake / "registry"),
            lake / "reports",
            unhealthy_log,
            now=now,
        )

    fresh_result = run_at_model_age(180)
    stale_result = run_at_model_age(181)
    assert fresh_result.trained is None
    assert {"error_rate", "latency_p95_ms"} <= set(
        fresh_result.report.verdict()["warnings"]
    )
    assert (stale_result.report.verdict()["reasons"], stale_result.trained.version) == (
        ["model_age_days"],
        2,
    )
    assert len((lake / "reports/history").names()) == 4
    assert "should be retrained" in Path(lake.path, "reports/latest.md").read_text()


def test_cli_supports_forced_retraining_rollback_and_scoring(
    spark, lake, medium_data, run
):
    table_args = ("--table", f"{medium_data}/collision_features.parquet")
    assert cli.main(["show", lake.path, "report"], spark) == 1
    retrain_result = run("retrain", "--force", *table_args)
    assert (
        retrain_result["check"]["retrain_required"],
        retrain_result["training"]["version"],
    ) == (False, 2)
    assert len(run("show", "report")["feature_drift"]) == len(RAW_FEATURES)
    assert (
        run("rollback", "2")["champion_version"]
        == run("show", "champion")["version"]
        == 2
    )
    assert run("score", (lake / "scores").path, *table_args)["model_version"] == 2
