import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from safetylake.errors import InvalidInputError
from safetylake.operators import frames, integrity, lookup, ordering
from safetylake.operators.duplicates import deduplicate, flag_duplicates
from safetylake.operators.integrity import ForeignKey, count_rows_and_orphans
from safetylake.operators.proximity import (
    explode_nearby_grid_points,
    filter_within_radius,
)
from safetylake.operators.quantiles import Distribution, estimate_percentiles
from safetylake.operators.sampling import sample_keys
from tests.support import collect_by_key, get_physical_plan, rows, override_spark_conf

# Force small inputs to be shuffled across multiple partitions, as large inputs would be.
NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(params=["small", "large"])
def size(request, spark, monkeypatch):
    """Run a test against both the small-input and large-input code paths of the operators."""
    if request.param == "small":
        yield request.param
        return
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "MAX_INLINE_ENTRIES", 0)
    monkeypatch.setattr(ordering, "MAX_ROWS_IN_ONE_TASK", 0)
    with override_spark_conf(spark, NO_BROADCAST_OR_AQE_CONF):
        yield request.param


def max_partition_fraction(df) -> float:
    counts = [count for _, count in rows(df.groupBy(spark_partition_id()).count())]
    return max(counts) / sum(counts)


def test_deduplicate_and_flag_duplicates_treat_null_keys_as_equal(table):
    values = [(5, "x", 1), (2, "x", 1), (3, "X", 1), (7, None, None), (4, None, None)]
    df = table("id int, a string, b int", values)
    assert rows(deduplicate(df, ["a", "b"], ["id"]), "id") == [(2,), (3,), (4,)]
    assert rows(
        flag_duplicates(df, ["a", "b"], "id", "again").filter("again"), "id"
    ) == [(5,), (7,)]


def test_deduplication_avoids_partition_skew_on_hot_key(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "IF(id % 2 = 0, -1, id) AS key")
    with override_spark_conf(spark, NO_BROADCAST_OR_AQE_CONF):
        assert (
            max_partition_fraction(
                flag_duplicates(skewed_df, ["key"], "id", "again").filter("again")
            )
            < 0.2
        )
        assert "Partial" in get_physical_plan(deduplicate(skewed_df, ["key"], ["id"]))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_matches_plain_join(spark, size, how):
    fact_df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN int(id % 50) END AS key"
    )
    lookup_df = spark.range(0, 50, 2).selectExpr("id AS key", "string(id) AS name")
    joined_df = lookup.LookupTable(lookup_df, ["key"]).attach(fact_df, ["id"], how)
    assert rows(joined_df) == rows(fact_df.join(lookup_df, "key", how))
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == (size == "small")


def test_lookup_broadcast_threshold_uses_bytes_not_row_count(spark):
    wide_rows_df = spark.range(100).selectExpr(
        "id", f"repeat('x', {lookup.MAX_BROADCAST_BYTES // 100}) AS text"
    )
    assert "Broadcast" not in get_physical_plan(
        lookup.LookupTable(wide_rows_df, ["id"]).attach(spark.range(5), ["id"])
    )


def test_shuffled_lookup_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(40_000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    with override_spark_conf(spark, NO_BROADCAST_OR_AQE_CONF):
        joined_df = lookup.LookupTable(spark.range(40_000).toDF("key"), ["key"]).attach(
            skewed_df, ["id"], "inner"
        )
        assert joined_df.count() == 40_000
        assert max_partition_fraction(joined_df) < 0.25


def test_code_mapper_translates_multiple_columns(table, size):
    codes_df = table(
        "list string, code int, word string",
        [("a", 1, "one"), ("a", 2, "two"), ("b", 1, "uno")],
    )
    mappings = {"in_a": ("x", "a"), "in_b": ("x", "b"), "in_none": ("x", "absent")}
    mapped_df = lookup.CodeMapper(codes_df, "list", "code", "word").translate(
        table("x int", [1, 2, None]), mappings
    )
    assert rows(mapped_df) == [
        (None, None, None, None),
        (1, "one", "uno", None),
        (2, "two", None, None),
    ]


def test_row_numbers_are_consecutive_in_code_point_order(table, size):
    words = sorted({f"{letter}{number}" for letter in "aBé🚲ﬁ" for number in range(40)})
    words_df = table(
        "part int, word string",
        [(part, word) for word in reversed(words) for part in (1, 2)],
    )
    assert rows(
        ordering.add_row_numbers(words_df.filter("part = 1"), "n", ["word"]),
        "n",
        "word",
    ) == [*enumerate(words, 1)]
    descending_df = ordering.add_row_numbers(
        words_df, "n", [desc("word")], within=["part"]
    )
    assert rows(descending_df.filter("part = 2"), "n", "word") == [
        *enumerate(reversed(words), 1)
    ]


def test_exact_percentiles_match_numpy(table, size):
    rng = random.Random(2)
    columns = {
        "smooth": [rng.gauss(0, 1) for _ in range(403)],
        "tied": [rng.choice([0.0, -0.0, 0.0, 1.0, 2.5, None]) for _ in range(403)],
        "squeezed": [rng.random() for _ in range(401)] + [-1.7e308, 1.7e308],
        "single": [7.0] + [None] * 402,
        "empty": [None] * 403,
    }
    df = table(
        ", ".join(f"{name} double" for name in columns),
        list(zip(*columns.values(), strict=True)),
    )
    distribution = Distribution(df, list(columns))
    percents = [0, 10, 50, 95, 99, 100]
    results = rows(distribution.percentiles(percents))
    assert len(results) == 4 * len(percents)
    for name, percent, value, count_below in results:
        values = np.array([x for x in columns[name] if x is not None])
        assert value == pytest.approx(np.percentile(values, percent))
        assert count_below == (values < value).sum()
    assert rows(distribution.summary.filter("feature = 'empty'")) == [
        ("empty", 403, 0, None, None, None)
    ]


def test_approximate_percentiles_are_within_rank_error_bound(spark):
    row_count = 100_003
    df = spark.range(0, row_count, 1, 37).selectExpr(
        f"id * 7919 % {row_count} AS rank", "double(NULL) AS empty"
    )
    for name, percent, n, value in rows(
        estimate_percentiles(df, ["rank", "empty"], range(10, 100, 10), 0.001)
    ):
        if name == "empty":
            assert (n, value) == (0, None)
        else:
            assert abs(value - n * percent / 100) <= 0.001 * n


def test_orphans_are_counted_per_foreign_key(table):
    tables = {
        "parents": table("id int, other int", [(1, 9), (2, 9), (None, 9)]),
        "children": table("a int, b int", [(1, 3), (9, 3), (9, 2), (None, 2)]),
    }
    foreign_keys = [
        ForeignKey("children", "a", "parents", "id"),
        ForeignKey("children", "b", "parents", "id"),
    ]
    foreign_keys.append(ForeignKey("children", "b", "parents", "other"))
    expected = {"children": 4}, dict(zip(foreign_keys, [3, 2, 4], strict=True))
    assert count_rows_and_orphans(tables, foreign_keys) == expected
    with override_spark_conf(tables["parents"].sparkSession, NO_BROADCAST_OR_AQE_CONF):
        assert count_rows_and_orphans(tables, foreign_keys) == expected


def test_foreign_key_checks_scan_fact_table_once_without_shuffling_it(
    spark, folder, monkeypatch
):
    plans = []

    def spy_union_all(dfs):
        union_df = frames.union_all(dfs)
        plans.append(get_physical_plan(union_df))
        return union_df

    monkeypatch.setattr(integrity, "union_all", spy_union_all)
    tables = {
        "parents": spark.range(5),
        "fact": folder.write_table(spark.range(9).selectExpr("id AS a", "-id AS b")),
    }
    count_rows_and_orphans(
        tables, [ForeignKey("fact", column, "parents", "id") for column in "ab"]
    )
    assert [
        plans[0].count(node)
        for node in ("FileScan", "BroadcastHashJoin", "SortMergeJoin")
    ] == [1, 2, 0]


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    skewed_df = spark.range(9_000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(0, 9_000, 3).selectExpr("id AS key", "-id AS value")
    with override_spark_conf(spark, NO_BROADCAST_OR_AQE_CONF):
        joined_df = lookup.salted_join(skewed_df, lookup_df, ["key"], "id", "left")
        assert rows(joined_df, "id", "value") == rows(
            skewed_df.join(lookup_df, "key", "left"), "id", "value"
        )
        assert max_partition_fraction(joined_df) < 0.3


def test_lookup_size_includes_nested_values(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 10_000)
    for length, is_broadcast in ((10, True), (1_000, False)):
        nested_df = spark.range(10).selectExpr(
            "id", f"struct(sequence(1, {length})) AS value"
        )
        joined_df = lookup.LookupTable(nested_df, ["id"]).attach(spark.range(5), ["id"])
        assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast


def reference_distance_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Compute the great-circle distance from the chord length, independently of the library's formula."""

    def to_unit_vector(point: tuple[float, float]) -> tuple[float, ...]:
        lat, lon = map(math.radians, point)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return 2 * 6371 * math.asin(math.dist(to_unit_vector(a), to_unit_vector(b)) / 2)


@pytest.mark.parametrize("radius", [0.7, 2, 9])
def test_radius_searches_match_brute_force(table, radius):
    rng = random.Random(3)
    points = [(rng.uniform(60.8, 61), rng.uniform(-0.1, 0.1)) for _ in range(150)] + [
        (60.9, 0.0)
    ] * 3
    points_df = table("latitude double, longitude double", points)
    expected_points = sorted(
        point
        for point in points
        if reference_distance_km(point, (60.9, -0.01)) <= radius
    )
    assert (
        rows(
            filter_within_radius(points_df, 60.9, -0.01, radius),
            "latitude",
            "longitude",
        )
        == expected_points
    )
    grid_steps = [
        (lat_step, lon_step)
        for lat_step in range(1210, 1226)
        for lon_step in range(-8, 9)
    ]
    expected_steps = (
        step
        for step in grid_steps
        for point in points
        if reference_distance_km(point, (step[0] / 20, step[1] / 20)) <= radius
    )
    assert Counter(
        rows(
            explode_nearby_grid_points(points_df, 0.05, radius), "lat_step", "lon_step"
        )
    ) == Counter(expected_steps)


def test_sample_depends_only_on_distinct_keys_and_seed(spark):
    keys_df = spark.range(2000).selectExpr("string(id) AS key")
    skewed_df = keys_df.union(
        spark.range(5000).selectExpr("IF(id % 2 = 0, string(id % 100), NULL)")
    ).repartition(7)
    sampled_keys = rows(sample_keys(keys_df, "key", 300, seed=42))
    assert rows(sample_keys(skewed_df, "key", 300, seed=42)) == sampled_keys
    assert rows(sample_keys(keys_df, "key", 300, seed=43)) != sampled_keys
    assert 120 < sum(int(key) < 1000 for (key,) in sampled_keys) < 180


def test_only_small_inputs_are_repartitioned(spark, folder, monkeypatch):
    single_file_df = folder.write_table(spark.range(0, 100, 1, 1))
    assert "Exchange" in get_physical_plan(
        frames.repartition_small_input(single_file_df, "id")
    )
    monkeypatch.setattr(frames, "MAX_COMPACT_BYTES", 10)
    assert frames.repartition_small_input(single_file_df, "id") is single_file_df


def test_count_rows_avoids_per_row_string_hashing(spark, monkeypatch):
    union_dfs = []
    original_union_all = frames.union_all

    def spy_union_all(dfs):
        union_dfs.append(original_union_all(dfs))
        return union_dfs[-1]

    monkeypatch.setattr(frames, "union_all", spy_union_all)
    counts = frames.count_rows(
        {"b": spark.range(3), "empty": spark.range(0), "a": spark.range(5)}
    )
    assert list(counts.items()) == [("b", 3), ("empty", 0), ("a", 5)]
    assert [dtype for df in union_dfs for _, dtype in df.dtypes] == ["int"]


def test_missing_expected_groups_are_filled_or_raise(table):
    summary_df = table("name string, n bigint", [("a", 1), ("other", 2)])
    assert collect_by_key(
        frames.collect_expected_groups(summary_df, "name", ["a", "b"], fill=0), "name"
    ).keys() == {"a", "b"}
    with pytest.raises(InvalidInputError, match="name b"):
        frames.collect_expected_groups(summary_df, "name", ["a", "b"])
