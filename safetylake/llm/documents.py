"""Shared corpus helpers for text access, tokenization and document keys.

A corpus is any table with ``doc_id`` and ``text`` columns. Null text is treated as empty. Ids may be null or
non-unique, so results are keyed by id and text hash. Other columns are never read, regardless of their names.
"""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

DOCUMENT_KEY_TYPE = "struct<doc_id: long, text_hash: long>"

# A word is a sequence of Unicode letters, combining marks and digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_OTHER_SEPARATOR = regex.compile(r"[^\x00-\x7f\p{L}\p{M}\p{N}]")
_BLANK_ASCII_SEPARATORS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)

# Approximate limits on how much of an Arrow batch is converted to Python objects at a time.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 256


def text_column() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def id_column() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Return the non-null composite key ``document``, which sorts by id. Only duplicate rows share a key."""
    return struct(id_column(), xxhash64(text_column()).alias("text_hash")).alias(
        "document"
    )


def words_column() -> Column:
    """Tokenize the full text into an array of lowercase words."""
    return regexp_extract_all(lower(text_column()), lit(WORD_PATTERN), 0).alias("words")


def split_words(text: str) -> list[bytes]:
    """Tokenize text into UTF-8 encoded words. Equivalent to ``words_column``, for use in Python workers."""
    normalized = (
        text.lower() if text.isascii() else _OTHER_SEPARATOR.sub(" ", text.lower())
    )
    return normalized.encode().translate(_BLANK_ASCII_SEPARATORS).split()


def to_keyed_words(docs: DataFrame) -> DataFrame:
    """Return ``document`` and ``words``. A generator emits the key so it is not recomputed for each exploded word."""
    return docs.select(explode(array(document_key())).alias("document"), "text").select(
        "document", words_column()
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return the ``document`` key and a ``row`` struct that nests the input columns to avoid name clashes in joins."""
    return docs.select(document_key(), struct("*").alias("row"))


def slice_by_size(sizes: Iterable[int], limit: int) -> Iterator[slice]:
    """Yield consecutive slices, ending each one once its cumulative size reaches ``limit`` or the input runs out."""
    start = stop = total = 0
    for stop, size in enumerate(sizes, start=1):
        total += size
        if total >= limit:
            yield slice(start, stop)
            start, total = stop, 0
    if start < stop:
        yield slice(start, stop)


def release_memory() -> None:
    """Release freed memory to the OS. Python workers outlive their tasks and would otherwise idle at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def apply_text_udf(
    func: Callable[[list[str]], Iterable[Any]], result_type: str
) -> Column:
    """Apply ``func`` to batches of full texts as an Arrow UDF. It must return one result per input text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array, sizes: pa.Array) -> pa.Array:
        chunks = (
            texts[bounds].to_pylist()
            for bounds in slice_by_size(sizes.to_pylist(), SLICE_BYTES)
        )
        results = pa.array(
            [result for chunk in chunks for result in func(chunk)], arrow_type
        )
        release_memory()
        return results

    text = make_valid_utf8(text_column())
    return arrow_udf(process_batch, spark_type)(text, octet_length(text_column()))


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as an iterator of row dicts, using Arrow batches for serialization."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, SLICE_ROWS)
            for batch in batches
            for start in range(0, len(batch), SLICE_ROWS)
        )
        buffer, buffer_size = [], 0
        for row in func(row for chunk in chunks for row in chunk.to_pylist()):
            buffer.append(row)
            buffer_size += sum(
                len(value)
                for value in row.values()
                if isinstance(value, bytes | str | list)
            )
            if len(buffer) == SLICE_ROWS or buffer_size >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, spark_schema)
