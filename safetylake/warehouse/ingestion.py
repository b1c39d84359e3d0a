"""Ingest a run's input into its raw layer, writing one ingestion log row per file."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from safetylake.errors import NotPublishedError
from safetylake.functions.sql import add_columns, ddl, literal, named_columns
from safetylake.operators.duplicates import deduplicate
from safetylake.operators.frames import (
    require_columns,
    select_or_null,
    create_local_df,
    repartition_small_input,
    write_skipped_report,
)
from safetylake.operators.lookup import LookupTable
from safetylake.session import checkpoint, parallel_map
from safetylake.sources import landing, releases, weather
from safetylake.sources.pieces import PIECE_BYTES, read_pieces
from safetylake.sources.releases import DATASETS, LINEAGE_COLUMNS, Dataset
from safetylake.storage import Folder
from safetylake.warehouse.audit import INGESTION_LOG, utc_now
from safetylake.warehouse.store import RunFolders

REGISTER_SOURCE = "road register"
WEATHER_SOURCE = "weather archive"

# This marker file records the storage format of the releases, so that staging depends only on the raw layer.
_RELEASE_FORMAT_FILE = "releases.json"
_RECORDS, _PIECES = "records", "pieces"


class ReleaseSource(Protocol):
    """A source of collision, vehicle and casualty data for a refresh."""

    def land(self, run: RunFolders) -> DataFrame:
        """Write the files to the raw layer, log them, and return their manifest."""


def _record_manifest(run: RunFolders, source: str, manifest: DataFrame) -> DataFrame:
    """Write a manifest (file_name, file_path, status, ...) to the run's reports and ingestion log, and return it."""
    saved_manifest = (run.reports / f"manifest_{source.replace(' ', '_')}").write_table(
        manifest
    )
    log_entries = add_columns(
        saved_manifest,
        run_id=literal(run.run_id),
        source=literal(source),
        dataset="file_name",
        extracted_at_utc=literal(utc_now()),
        local_path="file_path",
    )
    run.logs.append(INGESTION_LOG, log_entries)
    return saved_manifest


@dataclass(frozen=True)
class RecordTableSource:
    """Records already parsed into string columns, keyed by table name and landed as gzipped CSV with headers.

    The files include ``row_id``, which preserves the load order without a sort.
    """

    records: Mapping[str, DataFrame]

    def land(self, run: RunFolders) -> DataFrame:
        def write_dataset(dataset: Dataset) -> None:
            records = self.records[dataset.table]
            require_columns(
                records, LINEAGE_COLUMNS, f"the table of raw {dataset.table}"
            )
            projected = select_or_null(records, [*LINEAGE_COLUMNS, *dataset.fields])
            (run.raw_releases / dataset.table).write_csv(
                repartition_small_input(projected, "row_id"), gzip=True
            )

        parallel_map(run.raw.spark, DATASETS, write_dataset)
        run.raw.write_json(_RELEASE_FORMAT_FILE, _RECORDS)
        files = landing.read_files(run.raw_releases).selectExpr(
            "file_path",
            "substring_index(file_path, '/', -2) AS file_name",
            "'SUCCESS' AS status",
            "content",
        )
        return _record_manifest(
            run,
            REGISTER_SOURCE,
            landing.build_manifest(files, landing.count_file_lines(run.raw_releases)),
        )


@dataclass(frozen=True)
class LandingZoneSource:
    """Whole CSV files with arbitrary headers. The latest version of each file name is landed unchanged."""

    files: DataFrame

    def land(self, run: RunFolders) -> DataFrame:
        landed = landing.land_latest_files(self.files, run.run_id, run.raw_releases)
        run.raw.write_json(_RELEASE_FORMAT_FILE, _PIECES)
        with_status = add_columns(
            landed,
            status="IF(source_run_id IS NULL, 'SUCCESS', 'CACHED')",
            url="source_path",
        )
        return _record_manifest(
            run, REGISTER_SOURCE, landing.build_manifest(with_status)
        )


@dataclass(frozen=True)
class DownloadFolderSource:
    """A folder of CSV files of any size with arbitrary headers. The latest file of each name is landed unchanged.

    ``piece_bytes`` sets the chunk size for parallel parsing and does not affect the parsed records.
    """

    folder: Folder
    piece_bytes: int = PIECE_BYTES

    def land(self, run: RunFolders) -> DataFrame:
        latest_files = landing.select_latest_files(
            landing.read_files(self.folder).drop("content")
        )
        pieces = landing.write_pieces(
            read_pieces(latest_files, self.piece_bytes), run.raw_releases
        )
        run.raw.write_json(_RELEASE_FORMAT_FILE, _PIECES)
        path_cols = named_columns(
            file_path=f"concat({literal(f'raw/{run.run_id}/')}, file_name)",
            url="file_path",
        )
        manifest = pieces.filter("sha256 IS NOT NULL").select(
            "file_name", *path_cols, "row_count", "bytes", "sha256"
        )
        return _record_manifest(
            run, REGISTER_SOURCE, add_columns(manifest, status="'SUCCESS'")
        )


def read_landed_records(run: RunFolders, dataset: Dataset) -> DataFrame:
    """Read landed records as string columns with lineage, using only the raw layer, and report missing columns."""
    release_format = run.raw.read_json(_RELEASE_FORMAT_FILE)
    if release_format is None:
        raise NotPublishedError(f"run {run.run_id} has landed no files")
    if release_format == _RECORDS:
        schema = ddl(LINEAGE_COLUMNS | dataset.text_fields)
        return (
            (run.raw_releases / dataset.table)
            .read_csv(schema)
            .fillna({"source_file": ""})
        )
    pieces = releases.filter_dataset_files(
        landing.read_landed_pieces(run.raw_releases), dataset
    )
    report_dir = run.reports / f"missing_columns_{dataset.table}"
    write_skipped_report(
        releases.missing_columns(pieces.filter("piece = 0")),
        report_dir,
        f"{dataset.name} files lack columns",
    )
    return releases.parse_records_with_lineage(pieces, dataset)


def skip_weather(run: RunFolders) -> DataFrame:
    """Write an empty weather dataset, log the source as SKIPPED, and return the manifest."""
    spark = run.raw.spark
    empty_responses = weather.with_fetch_metadata(
        create_local_df(spark, [], weather.RESPONSE_SCHEMA), run.run_id
    )
    weather.write_responses(empty_responses, run.raw_weather)
    manifest_rows = [
        {
            "file_name": "hourly weather",
            "status": "SKIPPED",
            "message": "the run goes without weather",
        }
    ]
    schema = "file_name string, file_path string, status string, message string, row_count bigint"
    return _record_manifest(
        run, WEATHER_SOURCE, create_local_df(spark, manifest_rows, schema)
    )


def land_weather(
    run: RunFolders,
    requested_files: DataFrame,
    archive: DataFrame,
    *,
    force: bool = False,
) -> DataFrame:
    """Land and log the responses listed in ``requested_files``, and return a manifest with each file's ``status``.

    Unless ``force`` is set, the most recently fetched copy from another run in the lake is reused (CACHED).
    Otherwise the file is read from ``archive`` (SUCCESS). Unavailable files are marked FAILED without failing the run.
    """
    file_names = checkpoint(requested_files.select("file_name").distinct())
    cached = None if force else _find_latest_cached_weather(run, file_names)
    uncached = (
        file_names
        if cached is None
        else file_names.join(cached, "file_name", "left_anti")
    )
    responses = weather.with_fetch_metadata(
        LookupTable(uncached, ["file_name"]).attach(archive, ["body"], "left_semi"),
        run.run_id,
    )
    if cached is not None:
        responses = responses.unionByName(
            weather.with_bodies(cached).select(responses.columns)
        )
    index = weather.write_responses(responses, run.raw_weather)
    joined = file_names.join(index, "file_name", "left").join(
        add_columns(uncached, asked="TRUE"), "file_name", "left"
    )
    manifest = add_columns(
        joined,
        status="CASE WHEN fetched_by IS NULL THEN 'FAILED' WHEN asked THEN 'SUCCESS' ELSE 'CACHED' END",
        message="coalesce(concat('fetched by ', fetched_by), 'neither held nor in the archive')",
    ).drop("asked")
    return _record_manifest(run, WEATHER_SOURCE, manifest)


def _find_latest_cached_weather(
    run: RunFolders, file_names: DataFrame
) -> DataFrame | None:
    """Return each file's most recently fetched index row from other runs, or None if none has landed weather."""
    index_paths = [
        index.path
        for other_run in run.others()
        if (index := other_run.raw_weather / weather.INDEX).exists()
    ]
    if not index_paths:
        return None
    cached = (
        run.raw.spark.read.schema(weather.INDEX_SCHEMA)
        .parquet(*index_paths)
        .join(file_names, "file_name", "left_semi")
    )
    latest = deduplicate(cached, ["file_name"], [desc("fetched_at"), "file_path"])
    return checkpoint(latest.repartition(run.raw.spark.sparkContext.defaultParallelism))
