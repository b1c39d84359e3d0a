"""Synthetic texts, small test corpora, and reference implementations of tokenization and shingling."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from safetylake.operators.frames import create_local_df

# Column names that the operators use internally.
CLASHING_COLUMNS = "row document digest score words label rate copies page lines spans kept _salt".split()


def generate_text(
    seed: object, n_words: int, letters: str = "abcdefghiklmnoprstu"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given zero-based positions."""
    return " ".join(
        f"changed{i}" if i in positions else word for i, word in enumerate(text.split())
    )


LONG_TEXT = generate_text("long", 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n?! "),
    (4, LONG_TEXT),
    (5, "Tŷ 'Gwyn' 😀\x00 ${x}"),
    (6, generate_text("repeated", 40)),
    (6, generate_text("repeated", 40)),
    (6, generate_text("same id", 40)),
    (None, generate_text("no id", 40)),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))


def make_corpus(spark: SparkSession, rows: Iterable[tuple | str]) -> DataFrame:
    """Build a corpus from (doc_id, text) or (doc_id, text, lang) tuples, or from strings assigned IDs from 0."""
    tuples = (row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows))
    records = (
        dict(zip(("doc_id", "text", "lang"), row, strict=False)) for row in tuples
    )
    return with_clashing_columns(
        create_local_df(spark, records, "doc_id long, text string, lang string")
    )


def stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def tokenize_words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def get_shingles(text: str | None, shingle_size: int = 5) -> list[tuple[str, ...]]:
    tokens = tokenize_words(text)
    return list(zip(*(tokens[offset:] for offset in range(shingle_size)), strict=False))
