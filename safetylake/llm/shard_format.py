"""Token shards: Arrow files of fixed-length sequences that a trainer can memory-map.

A shard is an Arrow IPC file, that is, a record batch stream followed by a footer that locates each batch. Each row
is one sequence:

``input_ids``       fixed-size list of uint16, or of uint32 for a larger vocabulary
``attention_mask``  fixed-size list of booleans, false only where the shard's last sequence is padded
``documents``       the ``doc_id`` and ``offset`` of each document that starts in this sequence

Documents are packed contiguously. They can span sequences, but never shards.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from safetylake.executor_files import create_file, open_file

BATCH_TOKENS = 1 << 20

_DOCUMENT = pa.struct([("doc_id", pa.int64()), ("offset", pa.int32())])


def shard_schema(sequence_length: int, largest_id: int) -> pa.Schema:
    id_type = pa.uint16() if largest_id < 1 << 16 else pa.uint32()
    return pa.schema(
        {
            "input_ids": pa.list_(id_type, sequence_length),
            "attention_mask": pa.list_(pa.bool_(), sequence_length),
            "documents": pa.list_(_DOCUMENT),
        }
    )


class ShardWriter:
    """Packs documents into a new shard. Buffers less than one batch; only the last batch written can be partial."""

    def __init__(self, uri: str, schema: pa.Schema, pad_id: int) -> None:
        self._sink = create_file(uri)
        self._file = pa.ipc.new_file(self._sink, schema)
        self._schema = schema
        self._pad_id = pad_id
        self._length = schema.field("input_ids").type.list_size
        self._batch_tokens = max(1, BATCH_TOKENS // self._length) * self._length
        self._ids = np.empty(0, np.uint32)
        self._doc_ids: list[int | None] = []
        self._starts = np.empty(0, np.int64)
        self.n_documents = self.n_tokens = self.n_sequences = 0

    def __enter__(self) -> "ShardWriter":
        return self

    def __exit__(self, *_: object) -> None:
        with self._sink, self._file:
            if len(self._ids):
                self._write_batch(len(self._ids))

    def add(
        self, doc_ids: list[int | None], ids: np.ndarray, token_counts: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and per-document token counts (each at least 1)."""
        self._doc_ids += doc_ids
        self._starts = np.concatenate(
            [self._starts, len(self._ids) + np.cumsum(token_counts) - token_counts]
        )
        self._ids = np.concatenate([self._ids, ids])
        self.n_documents += len(doc_ids)
        self.n_tokens += len(ids)
        while len(self._ids) >= self._batch_tokens:
            self._write_batch(self._batch_tokens)

    def _write_batch(self, n_tokens: int) -> None:
        ids = np.pad(
            self._ids[:n_tokens],
            (0, -n_tokens % self._length),
            constant_values=self._pad_id,
        )
        doc_bounds = np.searchsorted(
            self._starts, np.arange(0, len(ids) + 1, self._length)
        )
        docs = [
            pa.array(self._doc_ids[: doc_bounds[-1]], pa.int64()),
            self._starts[: doc_bounds[-1]] % self._length,
        ]
        columns = [
            pa.FixedSizeListArray.from_arrays(ids, self._length),
            pa.FixedSizeListArray.from_arrays(
                np.pad(np.ones(n_tokens, bool), (0, len(ids) - n_tokens)), self._length
            ),
            pa.ListArray.from_arrays(
                doc_bounds, pa.StructArray.from_arrays(docs, _DOCUMENT.names)
            ),
        ]
        self._file.write_batch(
            pa.record_batch(columns, names=self._schema.names).cast(self._schema)
        )
        self.n_sequences += len(doc_bounds) - 1
        self._ids, self._doc_ids = self._ids[n_tokens:], self._doc_ids[doc_bounds[-1] :]
        self._starts = self._starts[doc_bounds[-1] :] - n_tokens


class Shard:
    """Random-access shard reader. Local files are memory-mapped, so sequence reads are zero-copy."""

    def __init__(self, uri: str) -> None:
        self._source = open_file(uri)
        self._file = pa.ipc.open_file(self._source)
        self._batch_rows = len(self._file.get_batch(0))

    def __enter__(self) -> "Shard":
        return self

    def __exit__(self, *_: object) -> None:
        self._source.close()

    def __len__(self) -> int:
        last_batch_index = self._file.num_record_batches - 1
        return last_batch_index * self._batch_rows + len(
            self._file.get_batch(last_batch_index)
        )

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.BooleanArray]:
        """Return the token ids and attention mask of one sequence as views into the file."""
        batch_index, row_index = divmod(range(len(self))[index], self._batch_rows)
        batch = self._file.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values,
            batch["attention_mask"][row_index].values,
        )

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield the ``doc_id`` and token ids of each document, in write order."""
        doc_id, chunks = None, []
        for batch in map(self._file.get_batch, range(self._file.num_record_batches)):
            ids = (
                batch["input_ids"]
                .flatten()
                .to_numpy()[: batch["attention_mask"].flatten().true_count]
            )
            new_docs = batch["documents"].flatten()
            sequence_indices = batch["documents"].value_parent_indices().to_numpy()
            starts = (
                sequence_indices * batch["input_ids"].type.list_size
                + new_docs.field("offset").to_numpy()
            )
            continuation, *first_chunks = np.split(ids, starts)
            chunks += [continuation] if len(continuation) else []
            for next_doc_id, first_chunk in zip(
                new_docs.field("doc_id").to_pylist(), first_chunks, strict=True
            ):
                if chunks:
                    yield doc_id, np.concatenate(chunks)
                doc_id, chunks = next_doc_id, [first_chunk]
        yield doc_id, np.concatenate(chunks)
