from datetime import date, datetime
from pathlib import Path

from safetylake.sources import weather
from safetylake.sources.releases import COLLISIONS
from safetylake.warehouse.ingestion import land_weather
from safetylake.warehouse.staging import stage
from safetylake.warehouse.store import RunFolders
from tests.builders import make_raw_records, make_weather_body, weather_files
from tests.support import rows

HOURS = [f"2023-10-29T0{hour}:00" for hour in range(6)]


def test_invalid_entry_or_array_becomes_null_without_affecting_other_values(spark):
    body = make_weather_body(
        HOURS,
        temperature_2m=[1.5, "2.5", "n/a", True, "NaN", {"a": [1]}],
        precipitation="unavailable",
        cloud_cover={"a": [1]},
        rain=[0.1],
        snowfall=None,
        weather_code=list(range(9)),
    )
    readings_df = weather.extract_hourly_readings(weather_files(spark, body))
    actual = rows(
        readings_df,
        "weather_time",
        "temperature_2m",
        "rain",
        "precipitation",
        "weather_code",
    )
    _, temperature, rain, precipitation, code = zip(*actual, strict=True)
    assert temperature == (1.5, 2.5, None, None, None, None)
    assert rain == (0.1, None, None, None, None, None)
    assert precipitation == (None,) * 6
    assert code == (0, 1, 2, 3, 4, 5)


def test_deduplication_keeps_entire_first_reading_per_hour(spark):
    first_body = make_weather_body(
        [HOURS[1], HOURS[1], "soon", None],
        temperature_2m=[None, 2, 3, 4],
        rain=[1, 2, 3, 4],
    )
    second_body = make_weather_body(
        [HOURS[1], HOURS[2]], temperature_2m=[8, 9], rain=[8, 9]
    )
    readings_df = weather.extract_hourly_readings(
        weather_files(spark, first_body, second_body)
    )
    assert rows(readings_df, "weather_time", "temperature_2m", "rain") == [
        (None, 3, 3),
        (datetime(2023, 10, 29, 1), None, 1),
        (datetime(2023, 10, 29, 2), 9, 9),
    ]


def test_landed_responses_without_readings_are_reported(spark, folder):
    valid_body = make_weather_body(HOURS).replace(", ", ",\n")
    # Synthetic responses, deliberately truncated or empty.
    bodies = [
        valid_body,
        valid_body[:-1],
        "",
        make_weather_body([]),
        make_weather_body(HOURS, cell=None),
    ]
    bodies += [
        make_weather_body(HOURS, rain=[float("nan"), 1]),
        valid_body + '],"x":[1',
    ]
    weather.write_responses(
        weather.with_fetch_metadata(weather_files(spark, *bodies), "run"), folder
    )
    landed_df = weather.read_responses(folder)
    assert weather.extract_hourly_readings(landed_df).count() == len(HOURS)
    assert rows(weather.find_skipped_responses(landed_df)) == [
        ("cell_1.json", "not a complete JSON object"),
        ("cell_2.json", "not a complete JSON object"),
        ("cell_3.json", "holds no hours"),
        ("cell_4.json", "names no grid cell"),
        ("cell_5.json", "not a complete JSON object"),
        ("cell_6.json", "not a complete JSON object"),
    ]


def test_landed_responses_preserve_edge_case_file_names(table, folder):
    names = sorted(
        [
            "",
            "_x.json",
            ".y",
            "../b.json",
            "a b:c*?[1].json",
            "tŷ.json",
            "A%20+.json",
            "007",
        ]
    )
    responses_df = table(weather.RESPONSE_SCHEMA, [(name, "{}") for name in names])
    weather.write_responses(weather.with_fetch_metadata(responses_df, "run"), folder)
    assert [
        name for (name,) in rows(weather.read_responses(folder), "file_name")
    ] == names


def test_empty_input_returns_empty_table_with_full_schema(spark, folder):
    weather.write_responses(
        weather.with_fetch_metadata(weather_files(spark), "run"), folder
    )
    readings_df = weather.extract_hourly_readings(weather.read_responses(folder))
    assert readings_df.isEmpty()
    assert dict(readings_df.dtypes) == weather.READING_TYPES


def test_fetch_worklist_end_date_is_capped_at_archive_cutoff(spark, table):
    raw_df = make_raw_records(
        spark,
        COLLISIONS,
        {},
        {"latitude": "52.5"},
        {"date": "01/01/2025"},
        {"latitude": "61.01"},
        {"date": "x"},
    )
    landed_df = table(
        "file_name string", ["cell_52.00_0.00_2024.json", "cell_52.00_-0.00_2025.json"]
    )
    assert rows(
        weather.build_fetch_worklist(
            weather.get_required_files(stage(raw_df, COLLISIONS)),
            landed_df,
            date(2025, 1, 3),
        )
    ) == [
        ("52.00_0.00", 2024, 52, 0, date(2024, 1, 1), date(2024, 12, 27), "cached"),
        ("52.00_0.00", 2025, 52, 0, date(2025, 1, 1), date(2024, 12, 27), "fetch"),
    ]


def test_run_reuses_latest_response_fetched_by_another_run(table, folder):
    def land_responses(run_id: str, force: bool = False, **archive: str) -> list[tuple]:
        run = RunFolders(folder, run_id)
        archive_df = table(weather.RESPONSE_SCHEMA, list(archive.items()))
        manifest_df = land_weather(
            run, table("file_name string", ["a", "b"]), archive_df, force=force
        )
        files = rows(manifest_df, "file_name", "status", "fetched_by", "file_path")
        assert all(path is None or run.raw_weather.path in path for *_, path in files)
        return [
            (status, fetched_by, path and Path(path.removeprefix("file:")).read_bytes())
            for _, status, fetched_by, path in files
        ]

    for _ in range(2):
        assert land_responses("z", a="old\n", unwanted="x") == [
            ("SUCCESS", "z", b"old\n"),
            ("FAILED", None, None),
        ]
    assert land_responses("y", a="new", b="") == [
        ("CACHED", "z", b"old\n"),
        ("SUCCESS", "y", b""),
    ]
    assert land_responses("x", force=True, a="new") == [
        ("SUCCESS", "x", b"new"),
        ("FAILED", None, None),
    ]
    assert land_responses("w") == [("CACHED", "x", b"new"), ("CACHED", "y", b"")]
