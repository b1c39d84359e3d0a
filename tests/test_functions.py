import math
import random
import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from safetylake import domain
from safetylake.functions import calendar, geo, parsing
from safetylake.functions.bands import Bands
from safetylake.functions.numbers import round_half_even, format_decimal, ratio
from safetylake.functions.sql import is_in, literal, map_lookup


@pytest.fixture
def evaluate(table):
    """Evaluate a SQL expression of ``x`` for each value, in Spark tasks rather than by constant folding."""

    def evaluate_expression(
        expression: str, values: list, dtype: str = "string"
    ) -> list:
        indexed_df = table(f"at int, x {dtype}", list(enumerate(values))).repartition(2)
        results = (
            indexed_df.selectExpr("at", f"{expression} AS y").toArrow().sort_by("at")
        )
        return results["y"].to_pylist()

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    def assert_results(expression: str, expected: dict, dtype: str = "string") -> None:
        assert (
            dict(
                zip(expected, evaluate(expression, list(expected), dtype), strict=True)
            )
            == expected
        )

    return assert_results


def test_number_parsing_matches_reference_implementation(evaluate):
    def parse_reference(text: str) -> float | None:
        trimmed = text.strip(parsing.WHITE_SPACE)
        well_formed = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", trimmed
        )
        return float(trimmed) if well_formed and math.isfinite(float(trimmed)) else None

    rng = random.Random(1)
    texts = [
        "".join(rng.choices("0011239..-+ee \t\xa0\n\x01dx٣", k=rng.randrange(6)))
        for _ in range(4000)
    ]
    texts += [
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
        "999999999",
        "1e999",
        "NaN",
        "Infinity",
        "0x1",
    ]
    doubles = [parse_reference(text) for text in texts]
    ints = [
        int(x) if x is not None and x.is_integer() and -(2**31) <= x < 2**31 else None
        for x in doubles
    ]
    assert evaluate(parsing.parse_finite_double("x"), texts) == doubles
    assert evaluate(parsing.parse_int("x"), texts) == ints
    assert evaluate(parsing.trim_whitespace("x"), texts) == [
        text.strip(parsing.WHITE_SPACE) for text in texts
    ]


def test_simple_numbers_use_the_parsing_fast_path(check, monkeypatch):
    monkeypatch.setattr(
        parsing, "decimal_number", lambda text: f"double(raise_error({text}))"
    )
    check(
        parsing.parse_finite_double("x"),
        {"51.514079": 51.514079, "-0.1": -0.1, "575850": 575850.0, None: None},
    )
    check(
        parsing.parse_int("x"),
        {"-1": -1, "7": 7, "007": 7, "-20": -20, "999999999": 999999999, None: None},
    )


def test_parse_bigint_preserves_precision(check):
    check(
        parsing.parse_bigint("x"),
        {
            " 12.0 ": 12,
            "1e3": 1000,
            "9007199254740993": 9007199254740993,
            "9223372036854775807": 2**63 - 1,
            "9223372036854775808": None,
            "1e-30": None,
            "1e400": None,
            "1.5": None,
            "n/a": None,
            "": None,
        },
    )


def test_date_parsing_accepts_only_valid_day_month_year_dates(check):
    invalid = [
        "29/02/2023",
        "17/05/23",
        "2023-05-17",
        "05/06/2024 x",
        "0/1/2024",
        "1/13/2024",
        "1/1/0000",
        "",
        None,
    ]
    valid = {
        "7/3/2024": date(2024, 3, 7),
        "29/02/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
    }
    check(parsing.parse_dmy_date("x"), valid | dict.fromkeys(invalid))


def test_hour_and_minute_are_both_parsed_or_both_null(check):
    invalid = dict.fromkeys(
        ["24:00", "08:60", "0830", "08:30:15", "008:30", "8:30\n", ""]
    )
    check(parsing.parse_hour("x"), {"8:5": 8, "23:59": 23, "00:00": 0} | invalid)
    check(parsing.parse_minute("x"), {"8:5": 5, "23:59": 59, "00:00": 0} | invalid)


def test_timestamps_with_offset_are_converted_to_utc(check):
    check(
        parsing.parse_utc_timestamp("x"),
        {
            "2025-03-30T01:30:00.123+00:00": datetime(2025, 3, 30, 1, 30, 0, 123000),
            "2025-07-01T00:10:00+02:30": datetime(2025, 6, 30, 21, 40),
            "2025-07-01T00:10-0100": datetime(2025, 7, 1, 1, 10),
            "2025-07-01T00:10:00Z": datetime(2025, 7, 1, 0, 10),
            "2025-07-01T00:10:00": None,
            "2025-02-30T00:10:00Z": None,
            "2025-07-01T00:10:00+99:00": None,
            "now": None,
        },
    )


def test_json_parsing_requires_exactly_one_complete_object(check):
    # Synthetic inputs, deliberately malformed.
    invalid = [
        '{"a": 1',
        '{"a": 1, "b": {"c": 2}',
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
    ]
    invalid += [
        '{"a": 1,}',
        '{"a": 1, "b": tru}',
        "{'a': 1}",
        '{"a": 1}, "b": 2',
        '[{"a": 1}]',
        "null",
        "5",
        '""',
        " ",
    ]
    invalid += [
        '{"a": 1}],"x":[1',
        '{"a": 1}],"complete":true} garbage',
        '{"a": 1},{}]',
        '{"a": 1}]',
        "",
    ]
    invalid += [
        '{"a": NaN}',
        '{"a": 1, "b": -Infinity}',
        '{"a": 1, "b": {"c": [NaN, 1]}}',
        '{"a": [Infinity]}',
    ]
    valid = {
        ' {"a": 1, "b": [{}]}\r': {"a": 1},
        '{"A": 1}': {"a": None},
        '{"a": "wrong type"}': {"a": None},
    }
    check(
        parsing.parse_json_object("x", "a INT"), valid | dict.fromkeys([*invalid, None])
    )


def test_rounds_half_to_even_and_normalises_negative_zero(evaluate):
    rounded = evaluate(
        round_half_even("x", 4), [0.03125, 0.09375, -0.00001, None], "double"
    )
    assert rounded == [0.0312, 0.0938, 0.0, None]
    assert math.copysign(1, rounded[2]) == 1


def test_ratio_is_null_for_zero_denominator(check):
    check(ratio("1", "x"), {4: 0.25, 0: None}, "int")


def test_format_decimal_avoids_scientific_notation(evaluate):
    def format_reference(value: float) -> str:
        text = format(Decimal(repr(value)), "f")
        return text if "." in text else f"{text}.0"

    values = [
        0.0,
        -0.0,
        51.5,
        -999.0,
        1e7,
        1e-5,
        -2.5e-7,
        12345678.9,
        99999999999.0,
        2e23,
        1e300,
        1 / 3e5,
    ]
    assert evaluate(format_decimal("x"), values, "double") == [
        format_reference(value) for value in values
    ]


def test_boundary_values_fall_in_the_configured_band(check):
    temperatures = {-0.1: "Below 0C", 0.0: "0-5C", 20.0: "Above 20C", None: "Unknown"}
    precipitation = {
        0.0: "Dry (0 mm/h)",
        0.5: "Light (<0.5 mm/h)",
        2.0: "Moderate (0.5-2 mm/h)",
        2.1: "Heavy (>2 mm/h)",
    }
    check(domain.TEMPERATURE_BANDS.label("x"), temperatures, "double")
    check(domain.PRECIPITATION_BANDS.label("x"), precipitation, "double")
    check(
        domain.TIME_BANDS.label("x"),
        {5: "Night (00-05)", 6: "Morning peak (06-09)"},
        "int",
    )
    with pytest.raises(ValueError, match="ascending"):
        Bands((2, 1), "abc")


def test_grid_snapping_rounds_half_to_even_without_negative_zero(check):
    point_id_expr = geo.point_id(
        geo.nearest_grid_line("x", 1), geo.nearest_grid_line("x", 0.5), 2
    )
    check(
        point_id_expr,
        {
            52.5: "52.00_52.50",
            51.5: "52.00_51.50",
            -0.1: "0.00_0.00",
            -0.26: "0.00_-0.50",
        },
        "double",
    )
    check(
        geo.cell_centre(geo.floor_grid_index("x", 0.05), 0.05),
        {-0.01: -0.025, 51.51: 51.525},
        "double",
    )


def test_distance_is_accurate_up_to_antipodal_points(evaluate):
    km_per_degree = math.pi * geo.EARTH_RADIUS_KM / 180
    actual = evaluate(
        geo.distance_km("0D", "0D", "0D", "x"), [0.0, 1.0, 180.0], "double"
    )
    assert actual == pytest.approx([0, km_per_degree, 180 * km_per_degree])


def test_local_timestamps_ignore_session_dst_transition(check):
    dst_gap_time = datetime(2024, 3, 31, 1, 30)
    check(
        calendar.at_clock_time("x", "1", "30"),
        {date(2024, 3, 31): dst_gap_time},
        "date",
    )
    check(
        calendar.hour_start("x"),
        {dst_gap_time: datetime(2024, 3, 31, 1)},
        "timestamp_ntz",
    )
    check(calendar.week_start("x"), {dst_gap_time: date(2024, 3, 25)}, "timestamp_ntz")
    check(
        parsing.parse_local_timestamp("x"),
        {
            "2024-03-31T01:30": dst_gap_time,
            "2024-03-31": None,
            "2024-03-31T25:00": None,
        },
    )


def test_special_characters_round_trip_through_sql_literals(check):
    texts = [
        "it's",
        "back\\slash",
        "\\u0041",
        "${spark.app.name}",
        "line\nbreak\x00",
        "%_",
        "tŷ 🚲",
        "",
        "--",
    ]
    check(
        map_lookup("x", {text: i for i, text in enumerate(texts)}),
        {text: i for i, text in enumerate(texts)},
    )
    check(f"{is_in('x', [])} OR x = {literal(None)}", {"a": None})
