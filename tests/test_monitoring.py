import math
from datetime import datetime

import pytest

from safetylake.domain import RAW_FEATURES
from safetylake.errors import InvalidInputError
from safetylake.functions.sql import add_columns
from safetylake.monitoring import drift
from safetylake.monitoring.policy import DEFAULT_POLICY, REASON, WARNING
from safetylake.monitoring.profile import FeatureProfile
from safetylake.monitoring.report import Baseline, build_monitoring_report
from safetylake.monitoring.service import service_summary
from safetylake.plans.retraining import check_prediction_log
from safetylake.session import create_scratch_folder
from safetylake.sources.prediction_log import parse_log_records, parse_lines
from tests.builders import make_feature_rows, make_log_line, make_log_table
from tests.support import collect_by_key, rows

TRAINED_AT = datetime(2025, 1, 1)


def psi(reference: list[float], current: list[float]) -> float:
    clipped = (
        (max(e, 1e-4), max(a, 1e-4)) for e, a in zip(reference, current, strict=True)
    )
    return sum((a - e) * math.log(a / e) for e, a in clipped)


@pytest.fixture(scope="module")
def train(spark):
    """Training data with two rows per hour (0 to 10), two police forces, constant precipitation and null snowfall."""
    overrides = (
        {"hour": n // 2, "police_force": "ab"[n % 2], "snowfall_cm": None}
        for n in range(22)
    )
    return add_columns(
        make_feature_rows(spark, *overrides), predicted_severity="'Slight'"
    )


@pytest.fixture(scope="module")
def baseline(spark, train):
    return Baseline.record(
        train, train, create_scratch_folder(spark, "profile"), TRAINED_AT
    )


def test_binning_of_varying_constant_and_all_null_features(baseline):
    def get_bins(feature: str) -> list[tuple]:
        return rows(
            baseline.features.bins.filter(f"feature = '{feature}'"),
            "bin",
            "lower_edge",
            "upper_edge",
            "share",
        )

    assert get_bins("hour")[:2] + get_bins("hour")[-1:] == [
        (0, None, 1, 1 / 11),
        (1, 1, 2, 1 / 11),
        (9, 9, None, 2 / 11),
    ]
    assert get_bins("precipitation_mm") == [(0, None, None, 1)]
    assert get_bins("snowfall_cm") == [(0, None, None, 0)]


def test_training_data_has_no_drift_from_baseline(train, baseline):
    report = build_monitoring_report(train, baseline, TRAINED_AT)
    assert [row["psi"] for row in report.feature_drift] == [0] * 34 + [None]
    assert [row["feature"] for row in report.feature_drift[:3]] == list(
        RAW_FEATURES[:3]
    )
    assert report.verdict() == {
        "retrain_required": False,
        "reasons": [],
        "warnings": [],
    }


def test_drift_metrics_handle_empty_bins_and_unseen_missing_and_out_of_range_values(
    spark, baseline
):
    batch_df = make_feature_rows(
        spark,
        {"hour": 1, "police_force": "a"},
        {"hour": 23, "police_force": "A"},
        {"hour": 10, "police_force": None},
        {"hour": None, "police_force": "Unknown", "involves_bus": None},
    )
    metrics = collect_by_key(
        drift.compare_features(batch_df, baseline.features), "feature"
    )
    hour = metrics["hour"]
    police_force = metrics["police_force"]
    assert hour["psi"] == pytest.approx(
        psi([1 / 11] * 9 + [2 / 11], [0, 1 / 3, *[0] * 7, 2 / 3])
    )
    assert police_force["psi"] == pytest.approx(
        psi([0.5, 0.5, 0, 0], [0.25, 0, 0.25, 0.5])
    )
    assert (
        hour["missing_rate"],
        hour["out_of_range_rate"],
        hour["unseen_category_rate"],
    ) == (0.25, 0.25, 0)
    assert (police_force["missing_rate"], police_force["unseen_category_rate"]) == (
        0.5,
        0.75,
    )
    assert metrics["involves_bus"]["missing_rate"] == 0.25
    assert (
        metrics["snowfall_cm"]["psi"],
        metrics["snowfall_cm"]["out_of_range_rate"],
    ) == (pytest.approx(psi([0], [1])), 0)


def test_drifted_batch_triggers_retraining(train, baseline):
    overrides = {
        "hour": "23",
        "light_conditions": "'Dark'",
        "urban_or_rural": "'Rural'",
        "pedestrian_involved": "TRUE",
    }
    report = build_monitoring_report(
        add_columns(
            train, **overrides, police_force="'c'", severity="1", latitude="2D"
        ),
        baseline,
        TRAINED_AT,
    )
    assert report.verdict()["reasons"] == [
        "class_psi",
        "drifted_key_features",
        "location_psi",
    ]
    assert report.location_drift["centroid_shift_km"] == 111.19


def test_empty_batch_or_profile_raises(spark, train, baseline, folder):
    with pytest.raises(InvalidInputError, match="the batch has no rows"):
        check_prediction_log(
            make_log_table(spark, make_log_line(status="error")), baseline
        )
    with pytest.raises(InvalidInputError, match="made from no rows"):
        drift.compare_features(train, FeatureProfile.fit(train.limit(0), folder))


def test_unlabelled_log_uses_predictions_for_class_drift(spark, baseline):
    report = check_prediction_log(
        make_log_table(spark, make_log_line(predicted_severity="Fatal")), baseline
    )
    observed = {check.check_name: check.observed for check in report.decision.checks}
    assert "macro_f1_drop" not in observed
    assert observed["class_psi"] == round(psi([0, 0, 1], [1, 0, 0]), 4)
    assert (
        observed["model_age_days"],
        observed["latency_p95_ms"],
        observed["missing_rate_increase"],
    ) == (5, None, 1)


@pytest.mark.parametrize(
    ("drifted", "reasons", "warnings"),
    [
        (0, [], []),
        (3, [], ["some_key_features_drifted"]),
        (4, ["drifted_key_features"], []),
    ],
)
def test_policy_triggers_strictly_above_thresholds(drifted, reasons, warnings):
    decision = DEFAULT_POLICY.decide(
        {"drifted_key_features": drifted, "class_psi": 0.1, "ksi_fnr_increase": None}
    )
    assert (decision.triggered(REASON), decision.triggered(WARNING)) == (
        reasons,
        warnings,
    )


def test_log_parser_reports_malformed_lines_and_skips_blank_lines(spark):
    valid_line = make_log_line(
        input={"hour": 3, "nation": 'tŷ "x"', "Hour": 9}, probabilities={"Fatal": 0.5}
    )
    # The truncated lines are synthetic and intentionally malformed.
    log_df = make_log_table(
        spark,
        valid_line,
        valid_line,
        "",
        " \t",
        valid_line[:-1],
        valid_line[:40] + valid_line,
        "{}",
    )
    assert rows(
        parse_log_records(log_df), "line_no", "hour", "nation", "p_fatal", "p_slight"
    ) == [
        (0, 3, 'tŷ "x"', 0.5, None),
        (1, 3, 'tŷ "x"', 0.5, None),
        (6, None, None, None, None),
    ]
    assert rows(
        parse_lines(log_df).filter("unreadable_line IS NOT NULL"), "line_no"
    ) == [(4,), (5,)]


def test_latency_metrics_include_only_successful_requests(spark):
    success_lines = [make_log_line(latency_ms=latency) for latency in (10, 20, None)]
    log_df = make_log_table(
        spark,
        *success_lines,
        make_log_line(status="OK", latency_ms=900),
        make_log_line(status=None),
    )
    assert rows(service_summary(parse_log_records(log_df)))[0][:7] == (
        5,
        2,
        0.4,
        15,
        19.5,
        19.9,
        20,
    )
    assert rows(service_summary(parse_log_records(make_log_table(spark)))) == [
        (0, 0, 0, *[None] * 6, 0, 0, 0)
    ]
