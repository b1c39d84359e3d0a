"""Test the output schemas, keys and invariants of the public model queries, using one shared champion model."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from safetylake.domain import NUMERIC_FEATURES, SEVERITIES
from safetylake.model.queries import validate_requests
from safetylake.model.registry import ModelRegistry
from safetylake.monitoring.queries import numeric_deciles_approx
from safetylake.plans import model_queries
from safetylake.sources.tables import read_table
from safetylake.streaming import queries as streaming
from tests.support import rows

SCORE_SCHEMA = "predicted_severity string, p_fatal double, p_serious double, p_slight double, ksi_probability double"


@pytest.fixture(autouse=True)
def champion(trained_registry, monkeypatch):
    champion_model = ModelRegistry(trained_registry).champion()
    for module in (model_queries, streaming):
        monkeypatch.setattr(module, "first_champion", lambda _: champion_model)
    return champion_model


def validate_and_collect(df: DataFrame, schema: str, *key_columns: str) -> list[dict]:
    """Assert that the DataFrame matches the schema, is non-empty and has unique keys; return its rows sorted by key."""
    assert df.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(schema)
    ]
    records = df.toArrow().to_pylist()
    records_by_key = {
        tuple(row[column] for column in key_columns): row for row in records
    }
    assert len(records_by_key) == len(records) > 0
    return [records_by_key[key] for key in sorted(records_by_key)]


def assert_scored(row: dict) -> None:
    probabilities = [row["p_fatal"], row["p_serious"], row["p_slight"]]
    assert sum(probabilities) == pytest.approx(1, abs=2e-5)
    assert row["ksi_probability"] == pytest.approx(sum(probabilities[:2]), abs=2e-5)
    assert (
        row["predicted_severity"] == SEVERITIES[probabilities.index(max(probabilities))]
    )
    assert row["model_version"] == "1"


def test_training_metrics_match_confusion_matrix_and_model_card(spark, medium_data):
    schema = """split string, true_class string, support bigint, pred_fatal bigint, pred_serious bigint,
        pred_slight bigint, f1 double, macro_f1 double, ksi_false_negative_rate double, model_version int,
        promoted boolean"""
    results = validate_and_collect(
        model_queries.train_and_register(spark, medium_data),
        schema,
        "split",
        "true_class",
    )
    card_schema = "model_version int, split string, metric string, metric_value double"
    model_card = validate_and_collect(
        model_queries.champion_model_card(spark, medium_data),
        card_schema,
        "split",
        "metric",
    )
    assert (len(results), len(model_card)) == (6, 30)
    macro_f1 = {
        row["split"]: row["metric_value"]
        for row in model_card
        if row["metric"] == "macro_f1"
    }
    for row in results:
        pred_column, split_rows = f"pred_{row['true_class'].lower()}", [
            r for r in results if r["split"] == row["split"]
        ]
        assert (
            row["support"]
            == row["pred_fatal"] + row["pred_serious"] + row["pred_slight"]
        )
        predicted_count = sum(r[pred_column] for r in split_rows)
        assert row["f1"] == pytest.approx(
            2 * row[pred_column] / (row["support"] + predicted_count), abs=1e-5
        )
        assert row["macro_f1"] == pytest.approx(
            sum(r["f1"] for r in split_rows) / 3, abs=1e-5
        )
        assert (row["macro_f1"], row["model_version"], row["promoted"]) == (
            macro_f1[row["split"]],
            1,
            True,
        )


def test_top_feature_importances_are_normalized_and_ranked(spark, medium_data):
    schema = "position int, feature string, importance double"
    ranking = validate_and_collect(
        model_queries.top_feature_importances(spark, medium_data), schema, "position"
    )
    importances = [row["importance"] for row in ranking]
    assert [row["position"] for row in ranking] == list(range(1, 26))
    assert (
        importances == sorted(importances, reverse=True) and 0.5 < sum(importances) <= 1
    )


def test_every_collision_is_scored(spark, medium_data, labelled):
    schema = f"collision_index string, split string, severity_label string, {SCORE_SCHEMA}, model_version string"
    scored = validate_and_collect(
        model_queries.batch_score_collisions(spark, medium_data),
        schema,
        "collision_index",
    )
    labels = [(row["collision_index"], row["severity_label"]) for row in scored]
    assert labels == rows(labelled, "collision_index", "severity_label")
    for row in scored:
        assert_scored(row)


def test_batch_and_streaming_request_scores_match(spark, small_data):
    key_columns = ("request_id", "record_no")
    result_schema = f"status string, {SCORE_SCHEMA}, model_version string"
    schema = f"request_id bigint, record_no int, {result_schema}"
    batch_rows = validate_and_collect(
        model_queries.score_requests(spark, small_data), schema, *key_columns
    )
    expected_statuses = dict(
        rows(validate_requests(spark, small_data), "request_id", "status")
    )
    assert {row["request_id"]: row["status"] for row in batch_rows} == expected_statuses
    for row in batch_rows:
        assert (
            (row["record_no"] == 0)
            == (row["model_version"] is None)
            == (row["status"] == "invalid_input")
        )
        if row["record_no"]:
            assert_scored(row)
    schema = (
        f"request_id bigint, record_no int, received_at timestamp_ntz, {result_schema}"
    )
    stream_rows = validate_and_collect(
        streaming.stream_score_requests(spark, small_data), schema, *key_columns
    )
    assert [
        {name: row[name] for name in batch_rows[0]} for row in stream_rows
    ] == batch_rows


def test_request_monitoring_reports_errors_and_latency(spark, small_data):
    schema = """requests bigint, errors bigint, error_rate double, batch_rows bigint, timed_rows bigint,
        latency_p50_ms double, latency_p95_ms double, latency_max_ms double, drifted_key_features int,
        location_psi double, missing_rate_increase double, class_psi double, reasons array<string>,
        warnings array<string>, retrain_required boolean"""
    (row,) = validate_and_collect(
        model_queries.score_and_monitor_requests(spark, small_data), schema
    )
    assert None not in row.values()
    assert (
        row["errors"]
        == validate_requests(spark, small_data).filter("status <> 'ok'").count()
    )
    assert row["timed_rows"] == row["batch_rows"] == row["requests"] - row["errors"]
    assert 0 < row["latency_p50_ms"] <= row["latency_p95_ms"] <= row["latency_max_ms"]
    assert ("latency_p95_ms" in row["warnings"]) == (row["latency_p95_ms"] > 300)
    assert row["retrain_required"] == bool(row["reasons"])


def test_weekly_monitoring_reports_ten_checks_and_retrain_decision(
    spark, medium_data, labelled
):
    schema = """check_name string, kind string, observed double, threshold double, triggered boolean,
        retrain_required boolean, batch_rows bigint"""
    checks = validate_and_collect(
        model_queries.monitor_labelled_batch(spark, medium_data), schema, "check_name"
    )
    assert len(checks) == 10
    assert {row["check_name"]: row["observed"] for row in checks}["model_age_days"] == 7
    retrain_checks = [row for row in checks if row["kind"] == "reason"]
    assert all(
        row["triggered"] == (row["observed"] > row["threshold"])
        for row in retrain_checks
    )
    recent_count = sum(
        timestamp > datetime(2024, 9, 30)
        for (timestamp,) in rows(labelled, "collision_datetime")
    )
    expected = any(row["triggered"] for row in retrain_checks), recent_count
    assert {(row["retrain_required"], row["batch_rows"]) for row in checks} == {
        expected
    }


def test_retrain_cycle_trains_initial_model_then_only_when_triggered(spark, small_data):
    schema = """day_no int, monitored boolean, batch_rows bigint, reasons array<string>, trained boolean,
        new_version int, promoted boolean, champion_version int"""
    initial, weekly, stale = validate_and_collect(
        model_queries.retrain_cycle(spark, small_data), schema, "day_no"
    )
    assert tuple(initial.values()) == (0, False, None, None, True, 1, True, 1)
    assert weekly["monitored"] and weekly["trained"] == bool(weekly["reasons"])
    assert stale["reasons"] == sorted([*weekly["reasons"], "model_age_days"])
    assert (stale["new_version"], stale["promoted"], stale["champion_version"]) == (
        2 + weekly["trained"],
        False,
        1,
    )


def test_approximate_deciles_are_within_rank_error_bound(spark, medium_data):
    schema = "feature string, decile int, value_count bigint, edge double"
    deciles = validate_and_collect(
        numeric_deciles_approx(spark, medium_data), schema, "feature", "decile"
    )
    assert len(deciles) == 9 * len(NUMERIC_FEATURES)
    train = (
        read_table(spark, medium_data, "collision_features")
        .filter("collision_datetime < '2024-07-01'")
        .toArrow()
    )
    for row in deciles:
        values = train[row["feature"]].drop_null().to_numpy()
        quantile = row["decile"] / 10
        assert row["value_count"] == len(values)
        assert (values < row["edge"]).sum() <= (quantile + 0.001) * len(values) + 1
        assert (values <= row["edge"]).sum() >= (quantile - 0.001) * len(values) - 1
