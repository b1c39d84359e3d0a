import csv
import gzip
import hashlib
import io
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from safetylake.functions.sql import add_columns, ddl
from safetylake.operators.duplicates import flag_duplicates
from safetylake.operators.frames import create_local_df
from safetylake.sources import landing, releases
from safetylake.sources.pieces import read_pieces
from safetylake.sources.releases import COLLISIONS, HEADER_ALIASES, VEHICLES, Dataset
from safetylake.warehouse import ingestion, queries
from safetylake.warehouse.staging import stage
from safetylake.warehouse.store import RunFolders
from tests.support import assert_same_rows, collect_by_key, rows

FILE_SCHEMA = "file_name string, content string"
LANDED_FILE_SCHEMA = "file_path string, run_id string, file_name string, modified_at timestamp_ntz, content string"


def read_with_python(name: str, content: str, dataset: Dataset) -> list[dict]:
    records = [
        record
        for record in csv.reader(
            io.StringIO(content.removeprefix("\ufeff"), newline="")
        )
        if record
    ]
    column_names = [field.strip().lower() for field in records[0]] if records else []
    header = [HEADER_ALIASES.get(field, field) for field in column_names]
    null_record = dict.fromkeys(dataset.fields)
    return [
        null_record
        | dict(reversed(list(zip(header, record + [None] * len(header)))))
        | {"file_name": name, "record_no": i}
        for i, record in enumerate(records[1:], start=1)
    ]


def generate_random_release(rng: random.Random) -> str:
    """Generate a CSV with shuffled, padded and duplicate column names, edge-case values and mixed line endings."""
    header = rng.choices(
        [*list(VEHICLES.fields)[:4], " Accident_Index ", "VEHICLE_TYPE", "site\nnotes"],
        k=5,
    )
    values = [
        "1",
        "",
        " ",
        "a,b",
        'say "x"',
        '"',
        "two\nlines",
        "two\r\n\r\nlines",
        "tŷ",
        "back\\",
    ]
    buffer = io.StringIO()
    line_end = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    for record in [
        header,
        *(rng.choices(values, k=rng.randrange(8)) for _ in range(rng.randrange(6))),
    ]:
        line_end = rng.choice([line_end, line_end, "\n", "\r\n"])
        csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerow(record)
    prefix = rng.choice(["", "\ufeff", line_end, "\ufeff" + line_end])
    return prefix + buffer.getvalue().removesuffix(rng.choice(["", line_end]))


def test_release_parsing_matches_python_csv_module(table):
    rng = random.Random(4)
    contents = [generate_random_release(rng) for _ in range(300)]
    contents += ["", "\ufeff", "\n\n", 'vehicle_type,collision_index\n5" pipe,x\ny,z']
    contents.append(
        'vehicle_type,collision_index\n"' + 'long ""note"",\n' * 5000 + '",after'
    )
    files = [(f"vehicle-{i}.csv", content) for i, content in enumerate(contents)]
    expected = [
        record
        for name, content in files
        for record in read_with_python(name, content, VEHICLES)
    ]
    assert_same_rows(
        releases.parse_releases(table(FILE_SCHEMA, files), VEHICLES), expected
    )


def read_latest_releases(data_dir: str) -> dict[str, str]:
    landed_files = pq.read_table(f"{data_dir}/landed_files.parquet").to_pylist()
    landed_files.sort(key=lambda file: (file["modified_at"], file["file_path"]))
    return {
        file["file_name"]: file["content"]
        for file in landed_files
        if file["file_name"].endswith(".csv")
    }


def test_schema_gaps_list_columns_missing_from_latest_headers(spark, small_data):
    def get_missing_fields(name: str, content: str) -> list[str]:
        header = next(
            filter(
                None,
                csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline="")),
            ),
            [],
        )
        present_fields = {
            HEADER_ALIASES.get(field.strip().lower(), field.strip().lower())
            for field in header
        }
        (dataset,) = (
            dataset for dataset in releases.DATASETS if name.startswith(dataset.name)
        )
        return [field for field in dataset.fields if field not in present_fields]

    expected = [
        (name, get_missing_fields(name, content))
        for name, content in sorted(read_latest_releases(small_data).items())
    ]
    actual = rows(
        queries.release_schema_gaps(spark, small_data), "file_name", "missing_columns"
    )
    assert actual == [entry for entry in expected if entry[1]] != []


def test_stages_latest_landed_collision_files(spark, medium_data):
    latest_releases = read_latest_releases(medium_data)
    records = [
        record
        for name, content in latest_releases.items()
        if name.startswith("collision-") and name.endswith(".csv")
        for record in read_with_python(name, content, COLLISIONS)
    ]
    schema = "file_name string, record_no bigint, " + ddl(COLLISIONS.text_fields)
    expected_df = stage(
        create_local_df(spark, records, schema),
        COLLISIONS,
        lineage=("file_name", "record_no"),
    )
    assert_same_rows(
        queries.stage_csv_releases(spark, medium_data), expected_df.toArrow()
    )


def test_missing_columns_are_reported_per_file(table):
    complete_header = ",".join(VEHICLES.fields).replace(
        "collision_index", "ACCIDENT_INDEX"
    )
    renamed_header = complete_header.replace("vehicle_type", "kind")
    files = [
        ("vehicle-1.csv", complete_header),
        ("vehicle-2.csv", renamed_header),
        ("notes.csv", ""),
    ]
    assert rows(releases.missing_columns(table(FILE_SCHEMA, files))) == [
        ("vehicle-2.csv", ["vehicle_type"])
    ]


def test_row_ids_follow_file_name_then_position_with_large_offsets(table):
    files_df = table(
        FILE_SCHEMA,
        [
            ("vehicle-2024.csv", "collision_index\nc\nb"),
            ("vehicle-2023.csv", "accident_index\nb\na"),
        ],
    )
    # Set the first file's length to simulate 2 ** 25 files of 64 GB each.
    chunks_df = add_columns(
        files_df,
        piece="0",
        head="''",
        length=f"IF(file_name < 'vehicle-2024', {2**61}L, 19L)",
    )
    records_df = flag_duplicates(
        releases.parse_records_with_lineage(chunks_df, VEHICLES),
        ["collision_index"],
        "row_id",
        "again",
    )
    assert rows(records_df, "row_id", "collision_index", "again") == [
        (1, "b", False),
        (2, "a", False),
        (2**61 + 1, "c", False),
        (2**61 + 2, "b", True),
    ]


@pytest.mark.parametrize("piece_bytes", [1, 40, 1 << 20])
def test_landing_preserves_content_and_records_for_any_chunk_size(folder, piece_bytes):
    rng = random.Random(5)
    contents = [
        "collision_index,vehicle_type,extra\r\nA,30,keep\r\nB,40,keep\nC,50,keep\nD,60,keep\r\n",
        '"site\nnotes",collision_index,vehicle_type\nx,E,30\n',
        'vehicle_type,collision_index\n5" pipe,x\n\ufeffy,z\n6" pipe,"two\nlines"\n7,w',
        "\ufeffAccident_Index,x,vehicle_type\r\n"
        + "".join(f"A{i},,9\r\n" for i in range(300)),
        *filter(None, (generate_random_release(rng) for _ in range(60))),
    ]
    files = {
        f"vehicle-{i:02d} a+b%20.csv": content for i, content in enumerate(contents)
    }
    for name, content in files.items():
        (folder / "downloads").write_text(name, content)
    run = RunFolders(folder / "lake", "run")
    manifest_df = ingestion.DownloadFolderSource(
        folder / "downloads", piece_bytes
    ).land(run)

    whole_files_df = create_local_df(
        folder.spark,
        ({"file_name": name, "content": files[name]} for name in files),
        FILE_SCHEMA,
    )
    manifest_columns = ("file_name", "row_count", "bytes", "sha256")
    assert rows(manifest_df, *manifest_columns) == rows(
        landing.build_manifest(whole_files_df), *manifest_columns
    )
    chunks = rows(
        landing.read_landed_pieces(run.raw_releases), "file_name", "piece", "content"
    )
    assert {
        name: "".join(chunk[2] for chunk in chunks if chunk[0] == name)
        for name in files
    } == files
    assert (len(chunks) > len(files)) == (piece_bytes < 1 << 20)

    expected = [
        record
        for name, content in files.items()
        for record in read_with_python(name, content, VEHICLES)
    ]
    actual = rows(
        ingestion.read_landed_records(run, VEHICLES),
        "row_id",
        "source_file",
        *VEHICLES.fields,
    )
    columns = ["file_name", *VEHICLES.fields]
    assert [record[1:] for record in actual] == [
        tuple(map(record.get, columns)) for record in expected
    ]
    assert len({record[0] for record in actual}) == len(actual)
    report_df = (run.reports / "missing_columns_vehicles").read_table(
        "file_name string, missing_columns array<string>"
    )
    assert rows(report_df) == rows(releases.missing_columns(whole_files_df))


def test_single_file_is_split_across_tasks_without_breaking_quoted_fields(folder):
    header = '\ufeff"site\nnotes",vehicle_type\n'
    records = [
        '"' + 'a ""long"",\nnote' * (i + 5) + f'",{i}" pipe\n' for i in range(40)
    ]
    folder.write_text("vehicle-1.csv", header + "".join(records))
    chunks_df = add_columns(
        read_pieces(landing.read_files(folder), 61), task="spark_partition_id()"
    )
    _, chunk_headers, contents, partition_ids = zip(
        *rows(chunks_df, "piece", "head", "content", "task"), strict=True
    )
    assert len(set(partition_ids)) > 1
    assert [
        chunk_header + content for chunk_header, content in zip(chunk_headers, contents)
    ] == [header + record for record in records]


def test_manifest_counts_physical_lines_and_utf8_bytes(table):
    lines_after_header = {
        "": 0,
        "h": 0,
        "h\n": 0,
        "h\na": 1,
        "h\r\na\r\n\r\n": 2,
        "h\ra": 0,
        '\ufeffh\n"ŷ\nb"\n': 2,
    }
    manifest = collect_by_key(
        landing.build_manifest(
            table(FILE_SCHEMA, [(text, text) for text in lines_after_header])
        ),
        "file_name",
    )
    for text, count in lines_after_header.items():
        expected = {
            "row_count": count,
            "bytes": len(text.encode()),
            "sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
        assert manifest[text] == {"file_name": text} | expected


def test_latest_file_version_from_previous_runs_is_landed_unchanged(table, folder):
    january, february, march = (datetime(2025, month, 1) for month in (1, 2, 3))
    versions = [
        ("z", "a.csv", january, "older"),
        ("b", "a.csv", february, "loses the tie"),
        ("c", "a.csv", february, "\ufeffwins\r\n"),
        ("now", "a.csv", march, "the run's own"),
        ("b", "empty.csv", january, ""),
        ("b", "b.csv.tmp", march, "broken off"),
    ]
    files_df = table(
        LANDED_FILE_SCHEMA,
        [
            (f"raw/{run_id}/{name}", run_id, name, mtime, text)
            for run_id, name, mtime, text in versions
        ],
    )
    expected = [("a.csv", "c", "\ufeffwins\r\n"), ("empty.csv", "b", "")]
    for _ in range(2):
        landed_df = landing.land_latest_files(files_df, "now", folder.of_run("now"))
        assert rows(landed_df, "file_name", "source_run_id", "content") == expected


def test_landed_records_are_compressed_and_manifest_matches_stored_files(spark, folder):
    records_df = spark.range(0, 6_000, numPartitions=2).selectExpr(
        "id AS row_id",
        "'release-2024.csv' AS source_file",
        "IF(id = 7, 'two\\nlines', string(id)) AS collision_index",
    )
    run = RunFolders(folder, "run")
    tables = {
        "collisions": records_df,
        "vehicles": records_df,
        "casualties": records_df.limit(0),
    }
    manifest = rows(
        ingestion.RecordTableSource(tables).land(run),
        "file_name",
        "row_count",
        "bytes",
        "sha256",
    )
    root = Path(run.raw_releases.path)
    compressed = {
        file.relative_to(root).as_posix(): file.read_bytes()
        for file in sorted(root.glob("*/part-*"))
    }
    decompressed = {name: gzip.decompress(data) for name, data in compressed.items()}
    assert manifest == [
        (
            name,
            decompressed[name].count(b"\n") - 1,
            len(data),
            hashlib.sha256(data).hexdigest(),
        )
        for name, data in compressed.items()
    ]
    assert sum(map(len, compressed.values())) < sum(map(len, decompressed.values())) / 3
    assert rows(
        ingestion.read_landed_records(run, VEHICLES), *records_df.columns
    ) == rows(records_df)
