import json

from safetylake.sources.requests import (
    coerce_records,
    parse_and_validate_requests,
    request_outcomes,
)
from tests.builders import VALID_REQUEST, requests
from tests.support import collect_by_key, rows


def get_invalid_fields(requests_df) -> list[list[str]]:
    return [
        fields
        for _, fields in rows(
            parse_and_validate_requests(requests_df), "request_id", "bad_fields"
        )
    ]


def test_validates_field_types_and_ranges(spark):
    valid_cases = [
        *({"hour": value} for value in (0, 23, 7.0, "7", "7.0")),
        *({"speed_limit": value} for value in (None, 10, 70, "30.5")),
        *({"involves_bus": value} for value in (True, 0, 1.0, "YES", "oFF", "t", "1")),
        *({"nation": value} for value in ("", "null", "Atlantis")),
        {"latitude": 49.8, "longitude": 1.9},
        {"Hour": 99, "unknown": {"deep": [None]}},
    ]
    invalid_cases = [
        *(
            {"hour": value}
            for value in (24, -1, 7.5, None, True, "seven", "", [7], "NaN")
        ),
        *(
            {"speed_limit": value}
            for value in (9.99, "fast", "", False, {}, "NaN", 1e308)
        ),
        *(
            {"involves_bus": value}
            for value in (None, 2, "maybe", "1.0", " yes", "", [])
        ),
        *({"nation": value} for value in (None, 5, True, ["Wales"])),
        {"weekday": None},
    ]
    actual = get_invalid_fields(
        requests(
            spark,
            *(VALID_REQUEST | overrides for overrides in valid_cases + invalid_cases),
        )
    )
    assert actual == [[] for _ in valid_cases] + [
        list(overrides) for overrides in invalid_cases
    ]


def test_non_object_body_is_reported_as_invalid_body(spark):
    # Synthetic request bodies, deliberately malformed.
    valid_body = json.dumps(VALID_REQUEST)
    bodies = [
        None,
        "",
        "hour=8",
        valid_body[:-1],
        valid_body + "x",
        f"[{valid_body}]",
        "null",
        json.dumps(valid_body),
    ]
    assert get_invalid_fields(requests(spark, *bodies, {})) == [["body"]] * len(
        bodies
    ) + [sorted(VALID_REQUEST)]


def test_batch_must_contain_1_to_1000_objects(spark):
    malformed = [[], [VALID_REQUEST] * 1001, None, VALID_REQUEST, "x", 5]
    malformed += [
        [VALID_REQUEST, non_object, VALID_REQUEST]
        for non_object in (None, 5, "", json.dumps(VALID_REQUEST), [VALID_REQUEST])
    ]
    malformed += [[VALID_REQUEST, 5], [VALID_REQUEST, []]]
    bodies = [{"records": records} for records in [[VALID_REQUEST] * 1000, *malformed]]
    assert get_invalid_fields(
        requests(spark, *bodies, VALID_REQUEST, is_batch=True)
    ) == [[]] + [["body"]] * (len(malformed) + 1)


def test_rejects_batch_with_any_invalid_record(spark):
    records = [
        VALID_REQUEST,
        VALID_REQUEST | {"month": 13, "hour": 31},
        VALID_REQUEST | {"month": 0},
    ]
    outcomes_df = request_outcomes(
        requests(
            spark, {"records": records}, {"records": [VALID_REQUEST] * 2}, is_batch=True
        )
    )
    assert rows(
        outcomes_df, "request_id", "record_no", "status", "bad_fields", "hour"
    ) == [
        (0, 0, "invalid_input", ["hour", "month"], None),
        (1, 1, "ok", [], 17),
        (1, 2, "ok", [], 17),
    ]


def test_accepted_records_are_cast_and_filled_with_defaults(spark):
    payload = VALID_REQUEST | {
        "hour": "8.0",
        "involves_bus": "On",
        "road_type": ' "tŷ"\n',
    }
    expected = {
        "hour": 8,
        "involves_bus": True,
        "road_type": ' "tŷ"\n',
        "speed_limit": None,
        "nation": "Unknown",
    }
    expected |= {
        "carriageway_hazards": "None",
        "involves_car": True,
        "involves_motorcycle": False,
    }
    assert (
        expected.items()
        <= collect_by_key(request_outcomes(requests(spark, payload)), "request_id")[
            0
        ].items()
    )


def test_coercion_never_rejects_records(spark):
    values = [
        True,
        1,
        1.0,
        "True",
        0,
        "false",
        "1",
        "yes",
        "FALSE",
        2.5,
        " 99 ",
        "1e999",
        None,
        [1, {"b": 2}],
    ]
    requests_df = requests(
        spark,
        *({"involves_car": value, "hour": value, "nation": value} for value in values),
    )
    _, flags, numbers, categories = zip(
        *rows(
            coerce_records(requests_df), "request_id", "involves_car", "hour", "nation"
        ),
        strict=True,
    )
    assert flags == (1, 1, 1, 1, 0, 0, *[None] * 8)
    assert numbers == (
        None,
        1,
        1,
        None,
        0,
        None,
        1,
        None,
        None,
        2.5,
        99,
        None,
        None,
        None,
    )
    assert categories[:4] + categories[-4:] == (
        "true",
        "1",
        "1.0",
        "True",
        " 99 ",
        "1e999",
        "Unknown",
        '[1,{"b":2}]',
    )


def test_coercion_skips_non_objects_and_preserves_batch_positions(spark):
    mixed_batch = {"records": [5, {"hour": 1}, None, '{"hour": 2}', [{"hour": 3}], {}]}
    requests_df = requests(
        spark,
        mixed_batch,
        json.dumps(mixed_batch)[:-1],
        {"hour": 4},
        {"records": {"hour": 5}},
        is_batch=True,
    )
    assert rows(coerce_records(requests_df), "request_id", "record_no", "hour") == [
        (0, 2, 1),
        (0, 6, None),
    ]


def test_rejects_body_with_trailing_text_or_unquoted_nan(spark):
    valid_body = json.dumps(VALID_REQUEST)
    # Synthetic JSON, deliberately malformed.
    bodies = [valid_body + '],"x":[1', valid_body + '],"complete":true} garbage']
    bodies += [
        VALID_REQUEST | {"temperature_c": float("nan")},
        VALID_REQUEST | {"unknown": [float("inf")]},
    ]
    assert rows(request_outcomes(requests(spark, *bodies)), "bad_fields") == [
        (["body"],)
    ] * len(bodies)
