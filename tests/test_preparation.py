from datetime import datetime

import pytest

from safetylake.domain import CATEGORY_FEATURES
from safetylake.errors import InvalidInputError
from safetylake.model.features import NULLABLE_INPUTS, engineer_features, count_levels
from safetylake.model.preparation import CategoryEncoder, MedianImputer
from safetylake.model.splits import describe_splits, with_class_weights
from safetylake.operators import lookup
from safetylake.operators.quantiles import Distribution
from tests.builders import make_feature_rows
from tests.support import rows


def test_time_splits_start_at_midnight_inclusive(spark):
    times = [
        datetime(2024, 6, 30, 23, 59),
        datetime(2024, 7, 1),
        datetime(2024, 9, 30, 23, 59),
        datetime(2024, 10, 1),
    ]
    features_df = make_feature_rows(
        spark, *({"collision_datetime": time} for time in times)
    )
    assert rows(describe_splits(features_df), "split", "row_count") == [
        ("test", 1),
        ("train", 1),
        ("valid", 2),
    ]
    with pytest.raises(InvalidInputError, match="no rows for split test"):
        describe_splits(features_df.limit(3))
    with pytest.raises(InvalidInputError, match="lacks the columns hour"):
        describe_splits(features_df.drop("hour"))


def test_class_weights_balance_observed_classes(spark):
    train_df = make_feature_rows(spark, {"severity": 1}, *[{}] * 7)
    assert rows(with_class_weights(train_df).groupBy("label").sum("weight")) == [
        (0, 4),
        (2, pytest.approx(4)),
    ]
    assert rows(
        with_class_weights(train_df, power=0.5).filter("label = 0"), "weight"
    ) == [(2,)]
    with pytest.raises(InvalidInputError, match="severity"):
        with_class_weights(train_df.selectExpr("4 AS severity"))


def test_null_measurements_propagate_to_derived_features(spark, table):
    overrides = {
        "precipitation_mm": 0.1,
        "speed_limit": 60,
        "number_of_vehicles": 0,
        "junction_detail": "Unknown (code 7)",
    }
    columns = (
        "measured_rain",
        "high_speed_road",
        "single_vehicle",
        "at_junction",
        "casualties_per_vehicle",
    )
    assert rows(engineer_features(make_feature_rows(spark, overrides)), *columns) == [
        (0, 1, 0, 1, 1)
    ]
    assert rows(engineer_features(table("speed_limit string", ["fast"])), *columns) == [
        (None, None, 0, 0, None)
    ]


def test_boolean_flags_are_parsed_from_strings(table):
    flags_df = engineer_features(
        table(
            "n int, pedestrian_involved string",
            list(enumerate(["True", "false", "1", None])),
        )
    )
    assert rows(flags_df, "n", "vulnerable_road_user") == [
        (0, 1),
        (1, 0),
        (2, None),
        (3, None),
    ]


def test_imputer_adds_missing_indicators_only_for_features_with_training_nulls(
    spark, folder
):
    train_df = make_feature_rows(
        spark,
        *(
            {"speed_limit": limit, "snowfall_cm": None}
            for limit in (20, 30, 40, 70, None)
        )
    )
    MedianImputer.fit(
        Distribution(engineer_features(train_df), NULLABLE_INPUTS), NULLABLE_INPUTS
    ).save(folder)
    test_df = make_feature_rows(
        spark,
        {"speed_limit": None, "snowfall_cm": None, "humidity_pct": None},
        {"speed_limit": 99},
    )
    imputed_df = MedianImputer.load(folder).transform(engineer_features(test_df))
    assert rows(
        imputed_df,
        "collision_index",
        "speed_limit",
        "snowfall_cm",
        "humidity_pct",
        "missing_indicators",
    ) == [
        (
            "C0",
            35,
            None,
            1,
            ["high_speed_road", "snowfall_cm", "speed_limit", "speed_x_vehicles"],
        ),
        ("C1", 99, 1, 1, []),
    ]


@pytest.mark.parametrize("inline_entries", [lookup.MAX_INLINE_ENTRIES, 0])
def test_rare_and_unseen_categories_use_infrequent_bucket_if_present(
    spark, folder, monkeypatch, inline_entries
):
    monkeypatch.setattr(lookup, "MAX_INLINE_ENTRIES", inline_entries)
    train_df = make_feature_rows(
        spark,
        *({"police_force": force} for force in ["b"] * 30 + ["Z"] * 30 + ["rare"] * 29)
    )
    CategoryEncoder.fit(count_levels(train_df, CATEGORY_FEATURES)).save(folder)
    test_df = make_feature_rows(
        spark, {"police_force": "b"}, {"police_force": "new", "weekday": "new"}
    )
    encoded_df = CategoryEncoder.load(folder).transform(test_df)
    assert rows(
        encoded_df,
        "collision_index",
        "weekday",
        "police_force",
        "hot_slots",
        "slot_count",
    ) == [
        ("C0", "Monday", "b", [0, 2, *range(4, 15)], 15),
        ("C1", None, "<infrequent>", [3, *range(4, 15)], 15),
    ]
