"""Train/holdout splitting and sampling of labelled documents for the classifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, row_number

from safetylake.functions.sql import add_columns, map_lookup
from safetylake.llm.documents import id_column, text_column

FOLDS = 5

# Oversampling margin applied before ranking, so the chance of an undersized sample is negligible.
_SPARE_EXAMPLES = 100


def is_held_out() -> Column:
    """Flag one in five ids as holdout, by the CRC-32 of the id string. Null ids have no fold and no label."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(False))


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the training split, dropping null and conflicting labels."""
    train_labels = (
        labels.select(id_column(), col(label_col).alias("label"))
        .dropna()
        .filter(~is_held_out())
    )
    per_id = train_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("greatest")
    )
    return per_id.filter("label = greatest").drop("greatest")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int, per_label: bool = False
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents by id hash, returning ``doc_id``, ``text`` and ``label``.

    With ``per_label`` the limit applies to each label, so the caller must bound the label cardinality. Sampling
    uses ids only, and ranks just those with a low hash. An id with multiple texts yields a single example.
    """
    population = add_columns(
        labels.join(docs.select(id_column()).distinct(), "doc_id", "left_semi"),
        stratum="string(label)" if per_label else "'all'",
        draw="xxhash64(doc_id) / pow(2, 64) + 0.5",
    )
    stratum_sizes = dict(population.groupBy("stratum").count().collect())
    fractions = {
        stratum: (2 * max_examples + _SPARE_EXAMPLES) / size
        for stratum, size in stratum_sizes.items()
    }
    candidates = population.filter(f"draw <= {map_lookup('stratum', fractions)}")
    rank = row_number().over(Window.partitionBy("stratum").orderBy("draw", "doc_id"))
    sampled = (
        candidates.withColumn("rank", rank)
        .filter(col("rank") <= max_examples)
        .select("doc_id", "label")
    )
    examples = docs.select(id_column(), text_column()).join(
        broadcast(sampled), "doc_id"
    )
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
