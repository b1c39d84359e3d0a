"""Write a corpus as token shards in ``doc_id`` order, and read it back.

The output folder contains ``shards``, the Arrow files described in ``shard_format``, and ``manifest``, a Parquet
table that lists them in order. Each task attempt writes uniquely named files, and only files in the manifest are
valid. A lost executor or speculative task can therefore leave an orphan file, but cannot corrupt the output.
"""

import os
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, xxhash64

from safetylake.llm.documents import (
    id_column,
    map_rows,
    release_memory,
    slice_by_size,
    text_column,
)
from safetylake.llm.shard_format import Shard, ShardWriter, shard_schema
from safetylake.llm.tokenizing import TextEncoder
from safetylake.operators.ordering import running_total
from safetylake.session import materialize, get_shuffle_partitions
from safetylake.storage import Folder

SEQUENCE_LENGTH = 2_048
SHARD_TOKENS = 1 << 27

_TEXT_BATCH_BYTES = 2 << 20
_WRITE_RESULT_SCHEMA = "task long, piece long, file string, n_documents long, n_sequences long, n_tokens long"
_MANIFEST_SCHEMA = (
    "file string, first_token long, n_documents long, n_sequences long, n_tokens long"
)

EncodedDocuments = tuple[list[int | None], np.ndarray, np.ndarray]


class _PickleByValue:
    """Unpickles as the wrapped value. A plain broadcast would pickle its class by reference instead of by value."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def write_token_shards(
    docs_df: DataFrame,
    folder: Folder,
    encoder: TextEncoder,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    shard_tokens: int = SHARD_TOKENS,
    pad_id: int = 0,
) -> DataFrame:
    """Encode each text in full, append ``eos_id``, write the shards to a new ``folder`` and return the manifest.

    The texts are range-partitioned and sorted by ``doc_id`` in a single shuffle. Each task streams its partition into
    shards, rolling over to a new one when ``shard_tokens`` is reached.

    A null or empty text encodes to just the EOS token. Null ids sort first, ties are broken by a hash of the
    text, and duplicate rows are preserved. Empty input produces no shards and an empty manifest.
    """
    schema = shard_schema(
        sequence_length, max(encoder.vocabulary_size - 1, eos_id, pad_id)
    )
    shards_uri = (folder / "shards").uri
    # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_encoder = docs_df.sparkSession.sparkContext.broadcast(
        _PickleByValue(encoder)
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core, but the tokenizer would start one thread per machine core, each with its own buffers.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        partition_id = TaskContext.get().partitionId()
        chunks = _encode_batches(
            batches,
            broadcast_encoder.value,
            eos_id,
            min(shard_tokens, _TEXT_BATCH_BYTES),
        )
        for shard_index, first_chunk in enumerate(chunks):
            filename = (
                f"shard-{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex}.arrow"
            )
            with ShardWriter(f"{shards_uri}/{filename}", schema, pad_id) as writer:
                for chunk in chain([first_chunk], chunks):
                    writer.add(*chunk)
                    if writer.n_tokens >= shard_tokens:
                        break
            counts = {
                "n_documents": writer.n_documents,
                "n_sequences": writer.n_sequences,
                "n_tokens": writer.n_tokens,
            }
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "task": partition_id,
                        "piece": shard_index,
                        "file": filename,
                        **counts,
                    }
                ]
            )

    sort_keys = ["doc_id", xxhash64("text")]
    texts_df = docs_df.select(id_column(), make_valid_utf8(text_column()).alias("text"))
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards_df = materialize(sorted_df.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA))
    totals_df = running_total(shards_df, "n_tokens", "end", ["task", "piece"])
    manifest_df = totals_df.selectExpr(
        "file",
        "end - n_tokens AS first_token",
        "n_documents",
        "n_sequences",
        "n_tokens",
    )
    return (folder / "manifest").write_table(manifest_df)


def _encode_batches(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    eos_id: int,
    chunk_bytes: int,
) -> Iterator[EncodedDocuments]:
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_pylist(), chunk_bytes
        ):
            ids, counts = encoder.encode(batch["text"][row_slice].to_pylist())
            yield batch["doc_id"][row_slice].to_pylist(), np.insert(
                ids, np.cumsum(counts), eos_id
            ), counts + 1
            release_memory()


def read_manifest(folder: Folder) -> DataFrame:
    """Return one row per shard: its ``file`` in ``shards``, its global ``first_token`` offset, and its counts."""
    return (folder / "manifest").read_table(_MANIFEST_SCHEMA)


def read_token_documents(folder: Folder) -> DataFrame:
    """Read the tokenized documents from the shards on the executors.

    Each row has ``doc_id``, ``start`` (the global token offset), ``n_tokens`` (including the EOS token), and
    ``ids``, packed as little-endian unsigned 32-bit integers.
    """
    shards_uri = (folder / "shards").uri

    def read_shards(entries: Iterator[dict]) -> Iterator[dict]:
        for entry in entries:
            start = entry["first_token"]
            with Shard(f"{shards_uri}/{entry['file']}") as shard:
                for doc_id, ids in shard.documents():
                    yield {
                        "doc_id": doc_id,
                        "start": start,
                        "n_tokens": len(ids),
                        "ids": ids.astype("<u4").tobytes(),
                    }
                    start += len(ids)

    manifest_df = (
        read_manifest(folder)
        .select("file", "first_token")
        .repartition(get_shuffle_partitions(folder.spark))
    )
    return map_rows(
        manifest_df, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )
