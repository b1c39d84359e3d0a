from safetylake.analytics import hotspots, patterns, queries
from safetylake.analytics.selection import SELECT_ALL, Selection
from safetylake.specifications import Specifications
from tests.builders import make_feature_rows
from tests.support import (
    collect_by_key,
    get_physical_plan,
    rows,
    run_sql,
    override_spark_conf,
)


def test_selection_keeps_rows_matching_all_filters(spark):
    collisions_df = make_feature_rows(
        spark,
        {"nation": "Wales"},
        {"nation": "Wales", "year": 2023},
        {"nation": "wales"},
    )
    assert rows(
        Selection(years=[2024], nations=["Wales", "x'"]).apply(collisions_df),
        "collision_index",
    ) == [("C0",)]
    assert Selection(forces=[]).apply(collisions_df).isEmpty()
    assert SELECT_ALL.apply(collisions_df).count() == 3


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_data):
    with override_spark_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        shares_plan = get_physical_plan(
            queries.severity_shares(spark, small_data, Selection(years=[2024]))
        )
        radius_plan = get_physical_plan(queries.radius_search(spark, small_data))
    assert "EqualTo(year,2024)" in shares_plan
    assert "ReadSchema: struct<year:int,severity_label:string>" in shares_plan
    assert "GreaterThanOrEqual(latitude" in radius_plan
    assert "LessThanOrEqual(longitude" in radius_plan


def test_empty_selection_has_zero_counts_and_null_rates(spark, small_data):
    kpis_df = queries.filtered_kpis(
        spark, small_data, {"nobody": Selection(years=[1999])}
    )
    assert rows(kpis_df) == [("nobody", 0, 0, 0, 0, None, None)]


def test_casualty_breakdown_applies_collision_filters(spark, small_data):
    facts = run_sql(Specifications().query("fact_casualty"), small_data)
    breakdown_df = queries.casualty_breakdown(
        spark, small_data, Selection(years=[2024])
    )
    casualty_count = sum(
        n
        for (n,) in rows(
            breakdown_df.filter("breakdown = 'casualty_class'"), "casualties"
        )
    )
    assert casualty_count == sum(
        key >= 20240101 for key in facts["date_key"].to_pylist()
    )


def test_heat_map_includes_all_seven_days(spark):
    grid = collect_by_key(
        patterns.weekday_hour_grid(make_feature_rows(spark, {}, {})), "weekday"
    )
    assert len(grid) == 7
    assert (grid["Monday"]["h01"], grid["Monday"]["h00"], grid["Sunday"]["h23"]) == (
        2,
        None,
        None,
    )


def test_severity_shares_omit_absent_severities(spark):
    shares_df = patterns.severity_shares(
        make_feature_rows(spark, {"severity": 1}, {}, {})
    )
    assert rows(shares_df) == [("Fatal", 1, 1, 33.33), ("Slight", 3, 2, 66.67)]
    assert patterns.severity_shares(make_feature_rows(spark)).isEmpty()


def test_rates_require_thirty_collisions_and_ties_break_by_name(spark):
    speed_limits = (
        [{"speed_limit": 50}] * 30
        + [{"speed_limit": None}] * 29
        + [{"speed_limit": 100}] * 29
    )
    impact_df = patterns.factor_impact(make_feature_rows(spark, *speed_limits)).filter(
        "factor = 'Speed limit'"
    )
    assert rows(impact_df, "position", "level", "ksi_rate_pct") == [
        (1, "50", 0),
        (2, "100", None),
        (3, "Unknown", None),
    ]


def test_hotspot_with_no_collisions_in_radius_has_zero_counts(spark):
    locations = [{"latitude": 52.024, "longitude": 0.0}] * 2 + [
        {"latitude": 51.0, "longitude": 0.0, "severity": 2}
    ] * 2
    collisions_df = make_feature_rows(spark, *locations, {"latitude": 55.0})
    hotspots_df = hotspots.find_hotspots(collisions_df, min_collisions=2)
    assert rows(hotspots.rank_hotspots(hotspots_df, 1), "position", "lat_step") == [
        (1, 1020)
    ]
    assert rows(hotspots.aggregate_within_radius(hotspots_df, collisions_df, 2)) == [
        (1020, 0, 2, 2, 2),
        (1040, 0, 0, 0, 0),
    ]
