import pytest

from safetylake.errors import QualityGateError
from safetylake.sources.releases import CASUALTIES, COLLISIONS, VEHICLES
from safetylake.sources.weather import extract_hourly_readings
from safetylake.warehouse import quality, queries
from safetylake.warehouse.direct import RawData
from safetylake.warehouse.staging import sample_with_children, stage
from tests.builders import make_raw_records, make_weather_body, weather_files
from tests.support import rows


def staged(spark, dataset, *overrides):
    return stage(make_raw_records(spark, dataset, *overrides), dataset)


def checked_children(spark, dataset, *overrides):
    """Run quality checks on child records. Their parent defaults to the valid collision C0; C1 is rejected."""
    collisions_df = quality.check_collisions(
        staged(spark, COLLISIONS, {}, {"time": ""})
    ).clean()
    children_df = staged(
        spark,
        dataset,
        *({"collision_index": "C0"} | override for override in overrides)
    )
    return quality.check_children(
        dataset.table, children_df, quality.build_parent_lookup(collisions_df)
    )


def test_generic_null_markers_match_exactly_and_source_markers_match_after_trimming(
    spark,
):
    cases = {
        "NA": None,
        " NA": "NA",
        "none": "none",
        " NULL ": None,
        "\t-1": None,
        "\xa0": None,
        " 007a ": "007a",
    }
    vehicles_df = staged(
        spark, VEHICLES, *({"collision_index": raw_value} for raw_value in cases)
    )
    assert [
        index for _, index in rows(vehicles_df, "row_id", "collision_index")
    ] == list(cases.values())


def test_each_collision_rule_logs_its_field_and_value(spark):
    invalid_records = [
        {"collision_index": "NULL"},
        {"collision_index": "C0"},
        {"date": "31/02/2023"},
        {"date": "31/12/2022"},
        {"time": "25:00"},
        {"collision_severity": None},
        {"longitude": ""},
        {"latitude": "1e-5"},
        {"number_of_vehicles": "0"},
        {"number_of_casualties": "x"},
        {"speed_limit": "35"},
    ]
    valid_records = [{"speed_limit": "-1"}, {"latitude": "61.0", "longitude": "-8.7"}]
    result = quality.check_collisions(
        staged(spark, COLLISIONS, {}, *invalid_records, *valid_records)
    )
    assert rows(result.hits(), "rule_id", "record_id", "field", "value") == [
        ("DQ001", "<null>", "collision_index", "<null>"),
        ("DQ002", "C0", "collision_index", "C0"),
        ("DQ003", "C3", "date", "31/02/2023"),
        ("DQ004", "C4", "date", "31/12/2022"),
        ("DQ005", "C5", "time", "25:00"),
        ("DQ006", "C6", "collision_severity", "<null>"),
        ("DQ007", "C7", "latitude", "51.6"),
        ("DQ008", "C8", "latitude", "0.00001"),
        ("DQ009", "C9", "number_of_vehicles", "0"),
        ("DQ010", "C10", "number_of_casualties", "<null>"),
        ("DQ011", "C11", "speed_limit", "35"),
    ]
    expected_clean_rows = [("C0", 30), ("C11", None), ("C12", None), ("C13", 30)]
    assert rows(result.clean(), "collision_index", "speed_limit") == expected_clean_rows


def test_valid_duplicate_of_invalid_record_is_still_rejected(spark):
    invalid_record = {"date": "x", "time": "x", "speed_limit": "35"}
    result = quality.check_collisions(
        staged(spark, COLLISIONS, invalid_record, {"collision_index": "C0"})
    )
    assert result.clean().isEmpty()
    assert rows(result.hits(), "rule_id") == [("DQ002",), ("DQ003",)]


def test_orphans_are_rejected_before_deduplication_and_null_references_are_equal(spark):
    orphan = {"collision_index": "C1"}
    null_reference = {"vehicle_reference": None}
    age_records = [
        {"vehicle_reference": str(i), "age_of_driver": age}
        for i, age in enumerate(["110", "111", "-1"])
    ]
    records = [
        orphan,
        orphan,
        {"collision_index": None},
        null_reference,
        null_reference,
        *age_records,
    ]
    result = checked_children(spark, VEHICLES, *records)
    assert rows(result.hits(), "rule_id", "record_id") == [
        ("DQ101", "<null>|1"),
        ("DQ101", "C1|1"),
        ("DQ101", "C1|1"),
        ("DQ102", "C0|<null>"),
        ("DQ103", "C0|1"),
    ]
    assert rows(result.clean(), "vehicle_reference", "age_of_driver") == [
        (None, 40),
        (0, 110),
        (1, None),
        (2, None),
    ]


def test_casualty_with_invalid_severity_and_its_duplicate_are_both_rejected(spark):
    result = checked_children(
        spark,
        CASUALTIES,
        {"casualty_severity": "4"},
        {},
        {"casualty_reference": "2", "age_of_casualty": "-2"},
    )
    assert rows(result.hits(), "rule_id", "action") == [
        ("DQ202", "REJECT"),
        ("DQ203", "REJECT"),
        ("DQ204", "NULLIFY"),
    ]
    assert rows(result.clean(), "casualty_reference", "age_of_casualty") == [(2, None)]


def test_invalid_weather_values_are_nullified_without_dropping_rows(spark):
    hours = ["2024-03-31T01:00", "2024-03-31T02:00"]
    body = make_weather_body(
        hours, temperature_2m=[-999, 45], precipitation=[150.5, None]
    )
    result = quality.check_weather(extract_hourly_readings(weather_files(spark, body)))
    assert rows(result.hits(), "rule_id", "record_id", "value", "source_file") == [
        ("DQ301", "52.00_0.00|2024-03-31 01:00:00", "-999.0", "weather"),
        ("DQ302", "52.00_0.00|2024-03-31 01:00:00", "150.5", "weather"),
    ]
    assert rows(result.clean(), "temperature_2m", "precipitation") == [
        (None, None),
        (45, None),
    ]
    assert quality.check_weather(result.clean()).hits().isEmpty()


def test_quality_gate_fails_strictly_above_threshold_and_on_empty_input():
    def make_summary(staged_count: int, clean_count: int) -> quality.QualitySummary:
        return quality.QualitySummary(
            {"collisions": staged_count},
            {"collisions": clean_count},
            [],
            max_reject_rate=0.25,
        )

    make_summary(100, 75).enforce_gate()
    assert not make_summary(0, 0).gate_passed
    with pytest.raises(QualityGateError, match="26.00%"):
        make_summary(100, 74).enforce_gate()


def test_sample_contains_exactly_the_rows_of_sampled_collisions(spark, small_data):
    sample = rows(queries.sample_collisions_with_children(spark, small_data))
    sampled_keys = {index for dataset, _, index in sample if dataset == "collision"}
    raw = RawData(spark, small_data)
    assert len(sampled_keys) == 300
    assert sample == [
        (dataset.name, row_id, index)
        for dataset in (CASUALTIES, COLLISIONS, VEHICLES)
        for row_id, index in rows(raw.staged(dataset), "row_id", "collision_index")
        if index in sampled_keys
    ]


def test_small_input_skips_sampling_and_retains_orphans(spark):
    tables = {
        "collisions": staged(spark, COLLISIONS, {}),
        "vehicles": staged(spark, VEHICLES, {}, {}),
    }
    assert sample_with_children(tables, size=1)["vehicles"].count() == 2
