import itertools
import os
import random
import struct
import tracemalloc
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from safetylake.llm import queries, shard_format, tokenizing
from safetylake.llm.shard_format import Shard, ShardWriter, shard_schema
from safetylake.llm.token_output import read_token_documents, write_token_shards
from safetylake.llm.tokenizing import TextEncoder
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, stored_rows
from tests.support import rows


def read_tokenizer_definition(filename: str = queries.TOKENIZER_FILE) -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


def encode_with_reference_tokenizer(
    texts: list[str | None], filename: str = queries.TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(filename))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(0)
    parts = [
        *"   \n\n\t\r\x1c\x85\xa0\u2003\u3000.,'-—é😀7",
        "'s",
        "'ll",
        "the",
        "Word",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5_000)]
    encoder = TextEncoder(read_tokenizer_definition(name))
    expected = encode_with_reference_tokenizer(texts, name)
    for _ in range(2):
        ids, counts = encoder.encode(texts)
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected
    assert [part.tolist() for part in encoder.encode(["", ""])] == [[], [0, 0]]


def test_cache_has_low_memory_overhead_per_word():
    words = [
        "".join(letters) for letters in itertools.product("abcdefghijkl", repeat=4)
    ]
    encoder = TextEncoder(read_tokenizer_definition())
    text = " ".join(words)
    encoder.encode(["a first text"])
    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode([text])
        python_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert python_bytes + pa.total_allocated_bytes() - arrow_bytes_before < 50 * len(
        words
    )


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_CACHED_PIECES", 3)
    texts = [
        "one " + "long" * 20,
        "one two three four",
        "five four three two",
        "one two",
        "",
    ]
    encoder = TextEncoder(read_tokenizer_definition())
    assert [
        encoder.encode([text])[0].tolist() for text in texts
    ] == encode_with_reference_tokenizer(texts)


def test_query_round_trips_token_ids_in_document_order(spark, small_data):
    doc_ids, texts = zip(
        *sorted(stored_rows(small_data, "documents", "doc_id", "text")), strict=True
    )
    ids_with_eos = [[*ids, 2] for ids in encode_with_reference_tokenizer(texts)]
    offsets = itertools.accumulate(map(len, ids_with_eos), initial=0)
    expected = zip(
        doc_ids,
        offsets,
        map(len, ids_with_eos),
        (zlib.crc32(pack_token_ids(ids)) for ids in ids_with_eos),
        strict=False,
    )
    assert rows(queries.token_shards(spark, small_data)) == list(expected)


def test_random_access_to_sequences_and_masks_is_zero_copy(tmp_path, monkeypatch):
    monkeypatch.setattr(shard_format, "BATCH_TOKENS", 8)
    path = tmp_path / "shard.arrow"
    with ShardWriter(str(path), shard_schema(4, largest_id=70_000), pad_id=0) as writer:
        writer.add([7, 8], np.arange(1, 9), np.array([1, 7]))
        writer.add([None], np.array([*range(9, 18), 70_000]), np.array([10]))
    with Shard(str(path)) as shard:
        arrow_bytes_before = pa.total_allocated_bytes()
        sequences = [shard[i] for i in (4, 0, 3)]
        assert pa.total_allocated_bytes() <= arrow_bytes_before
        assert len(shard) == 5
        assert [ids.to_numpy().tolist() for ids, _ in sequences] == [
            [17, 70_000, 0, 0],
            [1, 2, 3, 4],
            [13, 14, 15, 16],
        ]
        assert [mask.to_pylist() for _, mask in sequences] == [
            [True, True, False, False],
            [True] * 4,
            [True] * 4,
        ]
        assert [(doc_id, len(ids)) for doc_id, ids in shard.documents()] == [
            (7, 1),
            (8, 7),
            (None, 10),
        ]
    stream_bytes = path.read_bytes().removeprefix(b"ARROW1").lstrip(b"\0")
    assert pa.ipc.open_stream(stream_bytes).read_all()["input_ids"].type == pa.list_(
        pa.uint32(), 4
    )


def test_round_trips_edge_case_rows_and_ignores_orphan_files(spark, folder):
    manifest = write_token_shards(
        make_corpus(spark, EDGE_CASE_ROWS),
        folder,
        TextEncoder(read_tokenizer_definition()),
        2,
        16,
        shard_tokens=100,
    )
    assert manifest.count() > 3
    (folder / "shards").write_text(
        "shard-000000-0000-of-a-lost-attempt.arrow", "half a file"
    )
    stored = rows(read_token_documents(folder), "start", "doc_id", "n_tokens", "ids")
    offsets, doc_ids, lengths, ids = zip(*stored, strict=True)
    assert doc_ids == (None, 1, 2, 3, 4, 5, 6, 6, 6)
    assert list(offsets) == [0, *itertools.accumulate(lengths)][:-1]
    assert sorted(ids) == sorted(
        pack_token_ids([*token_ids, 2])
        for token_ids in encode_with_reference_tokenizer(
            [text for _, text in EDGE_CASE_ROWS]
        )
    )


def test_empty_input_writes_no_shards(spark, folder):
    assert queries.write_and_verify_shards(make_corpus(spark, []), folder).isEmpty()
    assert (folder / "shards").is_empty()
