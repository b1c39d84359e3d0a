import pyarrow.parquet as pq
import pytest

from safetylake.analytics.headlines import compute_kpis
from safetylake.analytics.selection import Selection
from safetylake.errors import InvalidInputError
from safetylake.session import create_scratch_folder
from safetylake.sources.releases import CASUALTIES, COLLISIONS, VEHICLES
from safetylake.sources.weather import extract_hourly_readings
from safetylake.warehouse import enrichment, layers, marts, star
from safetylake.warehouse.schema import (
    ANALYTICS_TABLES,
    AUDIT_TABLES,
    COLUMN_DEFINITIONS,
)
from safetylake.warehouse.staging import WEATHER, stage
from safetylake.warehouse.store import RunFolders
from tests.builders import (
    code_labels,
    make_raw_records,
    make_weather_body,
    weather_files,
)
from tests.support import collect_by_key, get_physical_plan, rows

WEATHER_RESPONSE_BODY = make_weather_body(
    ["2024-03-05T08:00", "2024-03-05T09:00"],
    temperature_2m=[10, None],
    precipitation=[0.5, 3],
)


@pytest.fixture(scope="module")
def tables(spark):
    raw_tables = {
        COLLISIONS.table: make_raw_records(
            spark,
            COLLISIONS,
            {"collision_severity": "1"},
            {"police_force": "10", "time": "09:59"},
            {
                "police_force": "2",
                "date": "28/02/2024",
                "local_authority_ons_district": None,
            },
            {"police_force": None, "speed_limit": None, "latitude": "55.5"},
        ),
        VEHICLES.table: make_raw_records(
            spark,
            VEHICLES,
            {"age_of_driver": "21"},
            {
                "collision_index": "C0",
                "vehicle_reference": None,
                "vehicle_type": "1",
                "engine_capacity_cc": "0",
            },
            {"vehicle_type": "-1", "age_of_driver": None},
        ),
        CASUALTIES.table: make_raw_records(
            spark,
            CASUALTIES,
            {"casualty_class": "3", "casualty_type": "0", "age_of_casualty": "15"},
            {
                "collision_index": "C0",
                "casualty_reference": "2",
                "vehicle_reference": None,
                "age_of_casualty": None,
            },
        ),
    }
    run = RunFolders(create_scratch_folder(spark, "lake"), "run")
    run.staging.write_all(
        {
            dataset.table: stage(raw_tables[dataset.table], dataset)
            for dataset in (COLLISIONS, VEHICLES, CASUALTIES)
        }
    )
    run.staging.write(
        WEATHER, extract_hourly_readings(weather_files(spark, WEATHER_RESPONSE_BODY))
    )
    layers.write_cleaned(run)
    return layers.write_star(run.cleaned.read_all(), code_labels(spark), run.analytics)


def test_surrogate_keys_follow_lexicographic_order_and_unknown_codes_are_labelled(
    tables,
):
    columns = (
        "location_key",
        "police_force_code",
        "police_force_name",
        "nation",
        "local_authority_ons_district",
    )
    assert rows(tables["dim_location"], *columns) == [
        (1, "1", "Eastmoor", "England", "1"),
        (2, "10", "Ashby", "Unknown (code 10)", "1"),
        (3, "2", "Tŷ 'Gwyn' ${x}", "Wales", "Unknown"),
        (4, "Unknown", "Unknown", "Unknown", "1"),
    ]
    assert rows(tables["fact_accident"], "collision_index", "location_key") == [
        (f"C{n}", n + 1) for n in range(4)
    ]


def test_date_dimension_has_no_gaps_and_is_empty_without_collisions(tables, table):
    dates_by_key = collect_by_key(tables["dim_date"], "date_key")
    assert sorted(dates_by_key) == [
        20240228,
        20240229,
        20240301,
        20240302,
        20240303,
        20240304,
        20240305,
    ]
    assert (dates_by_key[20240229]["season"], dates_by_key[20240301]["season"]) == (
        "Winter",
        "Spring",
    )
    assert (
        dates_by_key[20240303]["weekday_name"],
        dates_by_key[20240303]["is_weekend"],
    ) == ("Sunday", True)
    assert star.build_date_dimension(table("collision_date date", [])).isEmpty()


def test_weather_match_requires_non_null_temperature(tables):
    accidents_df = star.StarSchema(tables).accident_view()
    assert rows(
        accidents_df,
        "collision_index",
        "weather_matched",
        "temperature_band",
        "precipitation_band",
    ) == [
        ("C0", True, "10-15C", "Light (<0.5 mm/h)"),
        ("C1", False, "Unknown", "Heavy (>2 mm/h)"),
        ("C2", False, "Unknown", "Unknown"),
        ("C3", False, "Unknown", "Unknown"),
    ]


def test_weather_lookup_rejects_duplicate_hours(spark):
    readings_df = extract_hourly_readings(weather_files(spark, WEATHER_RESPONSE_BODY))
    with pytest.raises(InvalidInputError, match="more than one row"):
        enrichment.build_weather_lookup(readings_df.union(readings_df))


def test_weather_broadcast_join_runs_after_road_user_shuffle(spark):
    plans = []

    def capture_plan(joined_df):
        plans.append(get_physical_plan(joined_df))
        return joined_df

    staged_dfs = (
        stage(make_raw_records(spark, dataset, {}), dataset)
        for dataset in (COLLISIONS, VEHICLES, CASUALTIES)
    )
    weather_lookup = enrichment.build_weather_lookup(
        extract_hourly_readings(weather_files(spark, WEATHER_RESPONSE_BODY))
    )
    enriched_df = enrichment.enrich(
        *staged_dfs,
        weather_lookup,
        enrichment.CodeBook(code_labels(spark)),
        store=capture_plan,
    )
    assert rows(enriched_df, "collision_index", "temperature_c", "involves_car") == [
        ("C0", 10, True)
    ]
    assert plans[0].index("BroadcastHashJoin") < plans[0].index("SortMergeJoin")


def test_collisions_without_road_users_default_to_false_and_zero(tables):
    columns = (
        "collision_index",
        "involves_car",
        "involves_pedal_cycle",
        "mean_driver_age",
        "n_child_casualties",
    )
    assert rows(tables["fact_accident"], *columns)[:3] == [
        ("C0", True, True, 30.5, 1),
        ("C1", False, False, None, 0),
        ("C2", False, False, None, 0),
    ]


def test_feature_table_excludes_outcome_columns_and_preserves_nulls(tables):
    features_df = tables["ml_accident_features"]
    assert not {
        "police_attended_label",
        "n_fatal_casualties",
        "n_serious_casualties",
    } & set(features_df.columns)
    assert (
        collect_by_key(features_df, "collision_index")["C2"][
            "local_authority_ons_district"
        ]
        is None
    )


def test_feature_table_files_are_sorted_by_collision_time(tables):
    files = sorted(tables["ml_accident_features"].inputFiles())
    timestamps = [
        ts
        for file in files
        for ts in pq.read_table(file)["collision_datetime"].to_pylist()
    ]
    assert timestamps == sorted(timestamps)
    assert len(timestamps) == 4


def test_null_vehicle_reference_matches_no_vehicle(tables):
    casualties_df = marts.with_vehicle_category(
        tables["fact_casualty"], tables["fact_vehicle"]
    )
    assert rows(casualties_df, "casualty_type_group", "vehicle_category") == [
        ("Pedal cycle", "Unknown"),
        ("Pedestrian", "Car"),
    ]


def test_hotspot_police_force_ties_are_broken_alphabetically(tables):
    hotspots_df = marts.aggregate_location_hotspots(
        star.StarSchema(tables).joined_to("dim_location")
    )
    assert rows(
        hotspots_df, "hotspot_id", "accidents", "ksi_rate", "police_force_name"
    ) == [
        ("51.625_-0.175", 3, 0.3333, "Ashby"),
        ("55.525_-0.175", 1, 0, "Unknown"),
    ]


def test_kpis_are_computed_from_stored_star_schema(tables):
    selections = {
        "all": Selection(),
        "one force": Selection(forces=["Ashby"], severities=["Slight"]),
    }
    assert rows(compute_kpis(star.StarSchema(tables).accident_view(), selections)) == [
        ("all", 4, 1, 0, 4, 0.25, 0.25),
        ("one force", 1, 0, 0, 1, 0, 0),
    ]


def test_column_definitions_match_declared_columns():
    declared_columns = {
        column
        for table in (ANALYTICS_TABLES | AUDIT_TABLES).values()
        for column in table.columns
    }
    assert declared_columns == COLUMN_DEFINITIONS.keys()
