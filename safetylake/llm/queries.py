"""Queries that run each operator with its production settings on a full table in a data directory.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``quality``, ``toxic``),
``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from safetylake.llm import (
    jaccard_join,
    licenses,
    mixing,
    page_differencing,
    pii,
    quality,
    token_output,
    toxicity,
)
from safetylake.llm.byte_cnn import ByteCnn
from safetylake.llm.decontamination import Benchmark
from safetylake.llm.domains import DomainClassifier
from safetylake.llm.exact_dedup import DigestIndex
from safetylake.llm.labels import is_held_out, training_labels
from safetylake.llm.pii_patterns import KINDS
from safetylake.llm.tokenizing import TextEncoder
from safetylake.session import create_scratch_folder
from safetylake.sources.tables import read_table
from safetylake.storage import Folder

MIN_TOXICITY = 0.5
LANGUAGE_MIXTURE = mixing.Mixture({"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2})
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
# Phrases whose exact matches are counted separately in the license report.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _select_predictions(
    scored_df: DataFrame, threshold: float, *extra_cols: Column
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus into a new digest index and map each document to the canonical document with the same text."""
    index = DigestIndex(create_scratch_folder(spark, "digest_index"))
    return index.add(_read_documents(spark, data_dir), batch="documents", instalments=2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using the grammar-based model and a lexicon learned from the training split."""
    docs = _read_documents(spark, data_dir)
    model = toxicity.fit_toxicity_model(
        docs, training_labels(read_table(spark, data_dir, "labels"), "toxic")
    )
    return _select_predictions(
        toxicity.score_toxicity(docs, model),
        MIN_TOXICITY,
        size("clauses").alias("n_clauses"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of exact base phrase matches, all notice labels and the best score for each document."""

    def format_labels(notices_col: str) -> Column:
        return array_join(array_sort(array_distinct(f"{notices_col}.label")), ",")

    base_matches = F.filter(
        "notices",
        lambda notice: (notice.edits == 0) & notice.phrase.isin(*BASE_PHRASES),
    )
    notices_df = licenses.find_notices(_read_documents(spark, data_dir)).withColumn(
        "base", base_matches
    )
    return notices_df.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("notices").alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> ByteCnn:
    """Train the quality model on the labelled rows of ``docs``, excluding the held-out split."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return quality.fit_quality_model(docs, training_labels(labels, "quality"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    docs = _read_documents(spark, data_dir)
    return _select_predictions(
        quality.score_quality(docs, train_quality_model(docs, data_dir)),
        quality.MIN_QUALITY,
    )


def write_and_verify_shards(
    docs: DataFrame, folder: Folder, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as token shards, then read them back and return each document's offset, length and checksum.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    with open(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        encoding="utf-8",
    ) as file:
        encoder = TextEncoder(file.read())
    token_output.write_token_shards(docs, folder, encoder, END_OF_DOCUMENT)
    stored_df = token_output.read_token_documents(folder)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards to a scratch folder and read them back."""
    return write_and_verify_shards(
        _read_documents(spark, data_dir), create_scratch_folder(spark, "token_shards")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (Jaccard threshold 0.8, five-word shingles)."""
    return jaccard_join.find_similarity_classes(_read_documents(spark, data_dir))


def load_benchmark(spark: SparkSession, data_dir: str) -> Benchmark:
    return Benchmark(read_table(spark, data_dir, "benchmark"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, along with the closest match and its position."""
    return load_benchmark(spark, data_dir).report(_read_documents(spark, data_dir))


def build_language_classifier(docs: DataFrame) -> DomainClassifier:
    """Fit a domain classifier using the ``lang`` labels of ``docs`` as its domains."""
    return DomainClassifier.fit(docs, training_labels(docs, "lang"))


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's posteriors, rate and copies for a same-size corpus with the target language weights."""
    docs = _read_documents(spark, data_dir)
    return mixing.build_mixing_plan(
        docs, build_language_classifier(docs), LANGUAGE_MIXTURE
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: counts by kind and a checksum of validated spans, and all spans as ``kind:start:end``."""

    def format_spans(spans_col: str) -> Column:
        return array_join(
            transform(
                spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_validated(kind: str) -> Column:
        return (
            size(F.filter("validated", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    spans_df = pii.detect_pii(_read_documents(spark, data_dir), pii.fit_pii_model())
    return spans_df.withColumn(
        "validated", F.filter("spans", lambda span: span.validated)
    ).select(
        "doc_id",
        *map(count_validated, KINDS),
        sha2(format_spans("validated"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    return page_differencing.extract_main_text(read_table(spark, data_dir, "pages"))
