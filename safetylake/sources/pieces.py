"""Split CSV files of any size into record-aligned chunks (pieces) that can be parsed in parallel.

Concatenating a file's pieces reproduces it byte for byte. Every piece after the first also includes the file's
``head``, its bytes up to the end of the header, so that it can be parsed as a standalone file.

Tasks scan a file in parallel by byte range. Whether a line feed ends a record depends on the preceding quotes, so each
range is summarised for every possible initial parser state. Chaining the summaries gives the actual states and splits.
"""

import codecs
import hashlib
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from safetylake.executor_files import open_file
from safetylake.session import get_shuffle_partitions

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_BYTES = 4 << 20
# Spark values must be under 2 GB. A record this long almost certainly indicates an unterminated quote.
MAX_RECORD_BYTES = 512 << 20

_FILE_SCHEMA = "file_name string, file_path string, length bigint"
_SUMMARY_SCHEMA = f"{_FILE_SCHEMA}, start bigint, stop bigint, line_feeds bigint, first_ends array<bigint>, closings array<int>"
_BOUNDS_SCHEMA = f"{_FILE_SCHEMA}, piece int, head_bytes bigint, start bigint, stop bigint, line_feeds bigint"
_PIECE_SCHEMA = """file_name string, file_path string, piece int, head binary, content binary,
    row_count bigint, bytes bigint, sha256 string"""

# A record is complete only if all of its quoted fields are closed.
_OPEN_QUOTE = rb'"(?:[^"]++|"")*+'
_FIELD = rb"(?:" + _OPEN_QUOTE + rb'"|(?!"))[^,\n]*+'
_RECORD = _FIELD + rb"(?:," + _FIELD + rb")*+\n"
_HEADER = re.compile(rb"(?:" + codecs.BOM_UTF8 + rb")?+(?:\r?\n)*+" + _RECORD)
_RECORDS = re.compile(rb"(?:" + _RECORD + rb")*+")
_FIELDS = re.compile(rb"(?:" + _FIELD + rb",)*+")

# Parser states at a byte boundary, each with a prefix that puts the parser in that state. The state immediately after
# a closing quote is equivalent to the start of a field.
_FIELD_START, _UNQUOTED, _QUOTED = range(3)
_PARSER_STATE_PREFIXES = (b"", b"x", b'"')


def read_pieces(files: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Read ``files`` (``file_name``, ``file_path``, ``length``) as numbered pieces.

    Each file's last piece holds the manifest statistics. A checksum must be computed sequentially, so the task for
    that piece also streams the whole file through the hash.
    """
    num_partitions = get_shuffle_partitions(files.sparkSession)
    start_offsets = (
        f"explode(sequence(0L, greatest(length - 1, 0L), {piece_bytes}L)) AS start"
    )
    ranges = files.selectExpr("file_name", "file_path", "length", start_offsets)
    summaries = _map_rows(
        ranges.repartition(num_partitions),
        partial(_summarise_ranges, piece_bytes),
        _SUMMARY_SCHEMA,
    )
    sorted_summaries = summaries.repartition("file_path").sortWithinPartitions(
        "file_path", "start"
    )
    bounds = _map_rows(
        sorted_summaries, partial(_plan_pieces, piece_bytes), _BOUNDS_SCHEMA
    )
    pieces = _map_rows(
        bounds.repartition(num_partitions),
        partial(_read_piece_contents, piece_bytes),
        _PIECE_SCHEMA,
    )
    return pieces.withColumns(
        {name: pieces[name].cast("string") for name in ("head", "content")}
    )


def _map_rows(
    frame: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Stream the rows of each partition through ``transform``, buffering at most one output row."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in transform(row for batch in batches for row in batch.to_pylist()):
            yield pa.RecordBatch.from_pylist([row], arrow_schema)

    return frame.mapInArrow(map_batches, schema)


def _read_byte_range(file_info: dict, start: int, stop: int) -> bytes:
    with open_file(file_info["file_path"]) as file:
        if file.size() != file_info["length"]:
            raise ValueError(
                f"{file_info['file_path']} has changed since it was listed"
            )
        return file.read_at(min(stop, file_info["length"]) - start, start)


def _summarise_ranges(piece_bytes: int, ranges: Iterator[dict]) -> Iterator[dict]:
    for byte_range in ranges:
        start = byte_range["start"]
        stop = min(byte_range["start"] + piece_bytes, byte_range["length"])
        if (
            start < len(codecs.BOM_UTF8)
            and _read_byte_range(byte_range, 0, len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
        ):
            start = min(len(codecs.BOM_UTF8), stop)
        yield byte_range | {"stop": stop} | _summarise_range(
            _read_byte_range(byte_range, start, stop), start
        )


def _summarise_range(data: bytes, offset: int) -> dict:
    """For each initial parser state, find the file offset where the first record ends, if any, and the final state."""
    first_record_ends = []
    final_states = []
    get_final_state = cache(_final_parser_state)
    for prefix in _PARSER_STATE_PREFIXES:
        text = prefix + data
        first_record = re.match(_RECORD, text)
        first_record_ends.append(
            offset + first_record.end() - len(prefix) if first_record else None
        )
        final_states.append(
            get_final_state(text[first_record.end() :] if first_record else text)
        )
    return {
        "line_feeds": data.count(b"\n"),
        "first_ends": first_record_ends,
        "closings": final_states,
    }


def _final_parser_state(data: bytes) -> int:
    """Return the parser state after ``data``, which must start at a record boundary."""
    end_of_records = (
        _RECORDS.match(data).end() if b'"' in data else data.rfind(b"\n") + 1
    )
    last_field = data[_FIELDS.match(data, end_of_records).end() :]
    if not last_field or re.fullmatch(_OPEN_QUOTE + b'"', last_field):
        return _FIELD_START
    return _QUOTED if re.fullmatch(_OPEN_QUOTE, last_field) else _UNQUOTED


def _plan_pieces(piece_bytes: int, summaries: Iterator[dict]) -> Iterator[dict]:
    for _, file_summaries in groupby(summaries, itemgetter("file_path")):
        for piece_index, bounds in enumerate(
            _split_at_record_boundaries(file_summaries, piece_bytes)
        ):
            yield bounds | {"piece": piece_index}


def _split_at_record_boundaries(
    summaries: Iterator[dict], piece_bytes: int
) -> Iterator[dict]:
    """Yield the bounds of one file's pieces, splitting each range after the first at its first record boundary."""
    state = _FIELD_START
    start = 0
    head_bytes = 0
    line_feeds = 0
    for summary in summaries:
        end = summary["first_ends"][state]
        state = summary["closings"][state]
        line_feeds += summary["line_feeds"]
        if (end or summary["stop"]) - start > MAX_RECORD_BYTES + piece_bytes:
            raise ValueError(
                f"a record after byte {start} of {summary['file_path']} is too long to be one"
            )
        is_split_point = (
            summary["start"] > 0 and end is not None and end < summary["length"]
        )
        if is_split_point and (
            header_end := head_bytes
            or _find_header_end(_read_byte_range(summary, 0, end))
        ):
            yield summary | {
                "head_bytes": head_bytes,
                "start": start,
                "stop": end,
                "line_feeds": None,
            }
            start, head_bytes = end, header_end
        if summary["stop"] == summary["length"]:
            yield summary | {
                "head_bytes": head_bytes,
                "start": start,
                "line_feeds": line_feeds,
            }


def _find_header_end(data: bytes) -> int:
    return header.end() if (header := _HEADER.match(data)) else 0


def _read_piece_contents(piece_bytes: int, bounds: Iterator[dict]) -> Iterator[dict]:
    for entry in bounds:
        content = _read_byte_range(entry, entry["start"], entry["stop"])
        piece = entry | {
            "head": _read_byte_range(entry, 0, entry["head_bytes"]),
            "content": content,
        }
        if entry["stop"] == entry["length"]:
            row_count = max(entry["line_feeds"] - content.endswith(b"\n"), 0)
            piece |= {
                "row_count": row_count,
                "bytes": entry["length"],
                "sha256": _compute_checksum(entry, piece_bytes),
            }
        yield piece


def _compute_checksum(file_info: dict, piece_bytes: int) -> str:
    checksum = hashlib.sha256()
    with open_file(file_info["file_path"]) as file:
        while chunk := file.read(piece_bytes):
            checksum.update(chunk)
    return checksum.hexdigest()
