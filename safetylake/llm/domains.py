"""Document-level naive Bayes domain classifier, trained and applied using only DataFrame functions."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    lit,
    ln,
    nvl,
    pmod,
    posexplode_outer,
    when,
    xxhash64,
)

from safetylake.errors import InvalidInputError
from safetylake.llm.documents import to_keyed_words, words_column
from safetylake.llm.labels import sample_labelled_documents
from safetylake.session import materialize

EXAMPLES_PER_DOMAIN = 1_000
MAX_DOMAINS = 256
# The model is broadcast, so feature hashing caps it at this many weights.
MAX_WEIGHTS = 1 << 20
MAX_FEATURES = 1 << 17

_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model with the sorted ``domains`` and a per-domain ``log_likelihood`` for each hashed ``feature``."""

    domains: tuple[str, ...]
    n_features: int
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        examples_per_domain: int = EXAMPLES_PER_DOMAIN,
    ) -> Self:
        """Fit on word counts from a bounded sample of each domain in ``labels`` (``doc_id``, ``label``)."""
        labels = materialize(labels.withColumn("label", col("label").cast("string")))
        domains = tuple(
            sorted(
                row.label
                for row in labels.select("label").distinct().take(MAX_DOMAINS + 1)
            )
        )
        if len(domains) > MAX_DOMAINS:
            raise InvalidInputError(f"the labels name more than {MAX_DOMAINS} domains")
        n_features = min(MAX_FEATURES, MAX_WEIGHTS // max(len(domains), 1))

        examples = sample_labelled_documents(
            docs, labels, examples_per_domain, per_label=True
        )
        words = examples.select("label", explode(words_column()).alias("word"))
        domain_counts = array(
            *(count_if(col("label") == domain) for domain in domains)
        ).cast("array<long>")
        feature = pmod(xxhash64("word"), lit(n_features)).alias("feature")
        counts = materialize(words.groupBy(feature).agg(domain_counts.alias("n")))
        smoothed = [col("n")[i] + _SMOOTHING for i in range(len(domains))]
        totals = counts.select(F.count("*"), *map(F.sum, smoothed)).first()[1:]
        log_likelihoods = array(
            *(ln(count / total) for count, total in zip(smoothed, totals, strict=True))
        )
        return cls(
            domains,
            n_features,
            counts.select("feature", log_likelihoods.alias("log_likelihood")),
        )

    def memberships(self, docs: DataFrame) -> DataFrame:
        """Return the row count (``rows``), word count (``n_tokens``) and domain ``posterior`` for each ``document``.

        The prior is uniform, so a text with no words gets a uniform posterior. Naive Bayes treats correlated words
        as independent; dividing log-likelihoods by sqrt(length) avoids overconfidence on short and mixed texts.
        """
        words = to_keyed_words(docs).select(
            "document.*", posexplode_outer("words").alias("at", "word")
        )
        feature = when(
            col("word").isNotNull(), pmod(xxhash64("word"), lit(self.n_features))
        )
        with_weights = words.withColumn("feature", feature).join(
            broadcast(self.weights), "feature", "left"
        )
        log_likelihoods = (
            F.sum(nvl(col("log_likelihood")[i], lit(0.0)))
            for i in range(len(self.domains))
        )
        doc_scores = with_weights.groupBy("doc_id", "text_hash").agg(
            expr("count_if(nvl(at, 0) = 0) AS rows"),
            F.count("at").alias("words"),
            array(*log_likelihoods).cast("array<double>").alias("evidence"),
        )
        odds = "transform(evidence, own -> exp((own - array_max(evidence)) / sqrt(rows * greatest(words, 1)))) AS odds"
        return doc_scores.selectExpr("*", odds).selectExpr(
            "struct(doc_id, text_hash) AS document",
            "rows",
            "words DIV rows AS n_tokens",
            "transform(odds, own -> own / aggregate(odds, 0D, (total, each) -> total + each)) AS posterior",
        )
