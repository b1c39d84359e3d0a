"""Text quality classification with a byte-level CNN trained on labelled documents."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from safetylake.llm import byte_cnn
from safetylake.llm.byte_cnn import CHUNK_BYTES, ByteCnn, chunk_text
from safetylake.llm.documents import apply_text_udf, id_column, map_rows
from safetylake.llm.labels import sample_labelled_documents

MAX_EXAMPLES = 6_000
MAX_CHUNKS_PER_EXAMPLE = 16
TRAINING_STEPS = 800
MIN_QUALITY = 0.3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> ByteCnn:
    """Train on the documents in ``labels`` (one row per ``doc_id``; ``label`` is 1 for high quality, 0 for low).

    Samples up to ``max_examples`` documents and up to ``MAX_CHUNKS_PER_EXAMPLE`` evenly spaced chunks from each.
    This caps each example at 4 KB, regardless of corpus or document size. The same rows produce the same model
    regardless of partitioning. With no training examples, every text scores 0.5.
    """
    sample_df = sample_labelled_documents(docs, labels, max_examples).withColumn(
        "text", make_valid_utf8("text")
    )
    rows = sorted(
        map_rows(
            sample_df, _training_chunks, "doc_id long, label int, chunks binary"
        ).collect()
    )
    examples = [
        np.frombuffer(row.chunks, np.uint16).reshape(-1, CHUNK_BYTES) for row in rows
    ]
    return byte_cnn.train(examples, [row.label for row in rows], steps, seed)


def _training_chunks(examples: Iterator[dict]) -> Iterator[dict]:
    for example in examples:
        chunks = chunk_text(example["text"])
        indices = (
            np.linspace(0, len(chunks) - 1, min(len(chunks), MAX_CHUNKS_PER_EXAMPLE))
            .round()
            .astype(int)
        )
        yield {
            "doc_id": example["doc_id"],
            "label": int(example["label"]),
            "chunks": chunks[indices].tobytes(),
        }


def quality_score(model: ByteCnn) -> Column:
    """Return the probability that the full ``text`` is high quality. Null and empty texts score as one padding chunk."""
    return apply_text_udf(lambda texts: map(model.probability, texts), "double")


def score_quality(docs: DataFrame, model: ByteCnn) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row, including duplicates and null ids, without a shuffle."""
    return docs.select(id_column(), quality_score(model).alias("score"))


def filter_by_quality_score(
    docs: DataFrame, model: ByteCnn, min_quality: float = MIN_QUALITY
) -> DataFrame:
    """Return the rows that score at least ``min_quality``, preserving all columns."""
    return docs.filter(quality_score(model) >= min_quality)
