"""Byte-exact file I/O on executors, which Spark's built-in sources and sinks do not support.

Uses Arrow file systems in Python workers, so it supports mounted directories, HDFS, S3, GCS and Azure.
"""

import posixpath
import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_NAME_LENGTH = 200


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading. Local files are memory-mapped for zero-copy access to Arrow data."""
    file_system, path = _resolve_uri(uri)
    return (
        pa.memory_map(path)
        if isinstance(file_system, fs.LocalFileSystem)
        else file_system.open_input_file(path)
    )


def create_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    file_system.create_dir(posixpath.dirname(path))
    return file_system.open_output_stream(path, compression=None)


def write_content_to_file(folder_uri: str, name_col: str, content_col: str) -> Column:
    """Build a column that writes each row's content to a file in the folder and returns its URI (null for null content).

    Every attempt uses a unique file name prefix, so the URIs a job commits refer only to complete files.
    """

    def write_file(name: str | None, data: bytes | None) -> str | None:
        if data is None:
            return None
        uri = f"{folder_uri}/{uuid.uuid4().hex}-{quote(name or '', safe='')[-_MAX_NAME_LENGTH:]}"
        with create_file(uri) as file:
            file.write(data)
        return uri

    def write_batch(names: pa.Array, contents: pa.Array) -> pa.Array:
        return pa.array(
            map(write_file, names.to_pylist(), contents.to_pylist()), pa.string()
        )

    return arrow_udf(write_batch, "string").asNondeterministic()(
        name_col, col(content_col).cast("binary")
    )


def with_file_content(files_df: DataFrame, uri_col: str, content_col: str) -> DataFrame:
    """Add ``content_col`` with the text of the file at ``uri_col`` (null for a null URI). Tasks load one file at a time."""

    def read_file(uri: str | None) -> bytes | None:
        if uri is None:
            return None
        with open_file(uri) as file:
            return file.read()

    def append_content(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            yield row.append_column(
                content_col, pa.array([read_file(row[uri_col][0].as_py())], pa.binary())
            )

    schema = files_df.withColumn(content_col, lit(None).cast("binary")).schema
    return files_df.mapInArrow(append_content, schema).withColumn(
        content_col, col(content_col).cast("string")
    )
