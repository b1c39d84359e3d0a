"""The landing zone, with one row per file (file_path, run_id, file_name, modified_at, content)."""

from pyspark.sql import DataFrame

from safetylake.functions.sql import add_columns, literal, named_columns
from safetylake.operators.frames import repartition_small_input
from safetylake.operators.lookup import LookupTable
from safetylake.session import checkpoint
from safetylake.storage import Folder

_PIECE_SCHEMA = (
    "file_name string, piece int, head string, content string, length bigint"
)
# Parquet's defaults assume small rows. With a whole file per row, they would produce multi-gigabyte row groups.
_WHOLE_FILE_PARQUET = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 10,
}


def read_files(folder: Folder) -> DataFrame:
    """Read all files under ``folder`` as landing zone rows, with their ``length`` and a null ``run_id``."""
    files = (
        folder.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder.path)
    )
    epoch_micros = "unix_micros(modificationTime)"
    return files.select(
        *named_columns(
            file_path="path",
            run_id="string(NULL)",
            file_name="split_part(path, '/', -1)",
            modified_at=f"timestampadd(MICROSECOND, {epoch_micros}, TIMESTAMP_NTZ '1970-01-01 00:00:00')",
            length="length",
            content="string(content)",
        )
    )


def size_and_checksum(content: str) -> dict[str, str]:
    return {
        "bytes": f"bigint(octet_length({content}))",
        "sha256": f"sha2({content}, 256)",
    }


def count_file_lines(folder: Folder) -> DataFrame:
    """Count the physical ``lines`` of each decompressed text file under ``folder``, by its unique ``base_name``."""
    lines = folder.spark.read.text(folder.path, lineSep="\n", recursiveFileLookup=True)
    return lines.groupBy(*named_columns(base_name="_metadata.file_name")).agg(
        *named_columns(lines="count(*)")
    )


def build_manifest(files: DataFrame, line_counts: DataFrame | None = None) -> DataFrame:
    """Build a manifest by replacing each file's content with its row_count, bytes and sha256.

    ``row_count`` is the physical line count minus the header, a cheap way to detect truncated deliveries.
    Lines cannot be counted in compressed content, so for such files pass ``line_counts`` from :func:`count_file_lines`.
    """
    if line_counts is not None:
        file_stats = add_columns(
            files,
            base_name="split_part(file_path, '/', -1)",
            **size_and_checksum("content"),
        )
        with_line_counts = file_stats.drop("content").join(
            line_counts, "base_name", "left"
        )
        return add_columns(with_line_counts, row_count="greatest(lines - 1L, 0L)").drop(
            "base_name", "lines"
        )
    line_feeds = r"octet_length(content) - octet_length(replace(content, '\n'))"
    unterminated_line = r"int(content <> '' AND NOT endswith(content, '\n'))"
    row_count = f"greatest({line_feeds} + {unterminated_line} - 1L, 0L)"
    return files.select(
        "*", *named_columns(row_count=row_count, **size_and_checksum("content"))
    ).drop("content")


def select_latest_files(files: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Select the most recently modified copy of each file, breaking ties by the greatest path.

    Files whose names do not end in ``suffix`` are incomplete downloads and are skipped.
    Deduplication uses only metadata, so the contents of a file's copies are never shuffled into one task.
    """
    complete_files = files.filter(f"endswith(file_name, {literal(suffix)})")
    latest = complete_files.groupBy("file_name").agg(
        *named_columns(file_path="max(struct(modified_at, file_path)).file_path")
    )
    latest_paths = LookupTable(checkpoint(latest.select("file_path")), ["file_path"])
    return repartition_small_input(
        latest_paths.attach(complete_files, ["file_path"], "left_semi"), "file_path"
    )


def land_latest_files(files: DataFrame, run_id: str, target: Folder) -> DataFrame:
    """Write the latest prior copy of each release, unchanged, to the raw layer of ``run_id`` and return that layer.

    The layer extends the landing zone schema with ``source_run_id`` and ``source_path``. Each file is one piece.
    """
    prior_files = files.filter(f"run_id IS DISTINCT FROM {literal(run_id)}")
    raw_files = select_latest_files(prior_files).select(
        *named_columns(
            file_path=f"concat({literal(f'raw/{run_id}/')}, file_name)",
            run_id=literal(run_id),
        ),
        "file_name",
        "modified_at",
        "content",
        *named_columns(
            source_run_id="run_id", source_path="file_path", piece="0", head="''"
        ),
    )
    return write_pieces(raw_files, target)


def write_pieces(pieces: DataFrame, target: Folder) -> DataFrame:
    """Write file pieces (file_name, piece, head, content, ...) with their byte ``length`` and return the table."""
    return target.write_table(
        add_columns(pieces, length="bigint(octet_length(content))"),
        **_WHOLE_FILE_PARQUET,
    )


def read_landed_pieces(folder: Folder) -> DataFrame:
    return folder.read_table(_PIECE_SCHEMA)
