"""Toxicity scoring based on clauses matched by a weighted grammar, with a lexicon learned from labelled data."""

from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    col,
    count,
    desc,
    exp,
    lit,
    log1p,
    sqrt,
    transform,
    xxhash64,
)

from safetylake.llm.abuse_grammar import STEM_LETTERS, AbuseGrammar
from safetylake.llm.documents import (
    apply_text_udf,
    id_column,
    text_column,
    words_column,
)
from safetylake.llm.labels import sample_labelled_documents
from safetylake.operators.duplicates import deduplicate
from safetylake.session import Scratch

MAX_EXAMPLES = 20_000
MAX_LEARNED_INSULTS = 50_000

# Z-score for the Wilson lower bound on the fraction of a term's documents that are toxic.
_WILSON_Z_SCORE = 2.0
# A stem counts only if a text has at least _MIN_FORMS distinct forms of it, and at least one per _WORDS_PER_FORM words.
_MIN_FORMS = 2
_WORDS_PER_FORM = 500
_REFERENCE_LENGTH = 2_000
_BINS_PER_UNIT = 16
_NEWTON_STEPS = 50
_CLAUSES_TYPE = "array<struct<start: long, end: long, kind: string, weight: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Additional insults and insult stems for the grammar, and the logistic curve that maps matches to a score.

    ``curve`` holds the intercept and the coefficients for log total clause weight and log text length. Length is
    included because longer texts have more chance matches. The default needs no labels: it classifies a text as toxic
    above a total weight of about 0.75, slightly less than one standalone insult.
    """

    insults: dict[str, float] = field(default_factory=dict)
    curve: tuple[float, float, float] = (-4.5, 8.0, 0.0)
    stems: dict[str, float] = field(default_factory=dict)


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and the matched ``clauses`` for each row, in one pass without a shuffle.

    Null and empty texts have no clauses and are scored by the intercept alone. Rows with null or duplicate ids are
    preserved.
    """
    matched_df = docs_df.select(id_column(), _length(), _match_clauses(model))
    intercept, evidence_coef, length_coef = model.curve
    score = 1 / (
        1
        + exp(
            -intercept - evidence_coef * _evidence_score() - length_coef * col("length")
        )
    )
    return matched_df.select("doc_id", score.alias("score"), "clauses")


def _match_clauses(model: ToxicityModel) -> Column:
    grammar = AbuseGrammar(model.insults, model.stems)
    return apply_text_udf(
        lambda texts: map(grammar.clauses, texts), _CLAUSES_TYPE
    ).alias("clauses")


def _length() -> Column:
    return log1p(F.length(text_column()) / _REFERENCE_LENGTH).alias("length")


def _evidence_score() -> Column:
    return log1p(
        aggregate("clauses", lit(0.0), lambda acc, clause: acc + clause.weight)
    )


def fit_toxicity_model(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents labelled in ``labels_df`` (``doc_id``, ``label`` 1 for toxic).

    Word counts and clause weights are computed in Spark on the full texts; only the learned words and stems and a
    histogram are collected to the driver. Returns the default model if there are no examples.
    """
    with Scratch() as scratch:
        train_df = scratch.store(
            _deduplicate_examples(
                sample_labelled_documents(docs_df, labels_df, max_examples)
            )
        )
        words_df = train_df.select("label", words_column())
        base_rate = train_df.select(avg("label")).first()[0] or 0.0
        insults = _select_toxic_terms(
            words_df.selectExpr("label", "explode(array_distinct(words)) AS term"),
            base_rate,
        )
        stems = _select_toxic_terms(_extract_inflected_stems(words_df), base_rate)
        lexicon = ToxicityModel(
            insults, stems={stem: weight / _MIN_FORMS for stem, weight in stems.items()}
        )
        bins = (
            F.round(feature * _BINS_PER_UNIT) / _BINS_PER_UNIT
            for feature in (_evidence_score(), col("length"))
        )
        histogram = (
            train_df.select("label", _length(), _match_clauses(lexicon))
            .groupBy(*bins, "label")
            .count()
            .collect()
        )
    return replace(
        lexicon, curve=_fit_logistic_curve(np.array(histogram, float).reshape(-1, 4))
    )


def _deduplicate_examples(df: DataFrame) -> DataFrame:
    """Deduplicate by label and minimum shingle hash (MinHash), removing exact duplicates and most near duplicates.

    Otherwise every rare word in a heavily duplicated toxic text would look like an insult.
    """
    shingle_hashes = transform(
        "words", lambda _, i: xxhash64(F.slice("words", i + 1, 3))
    )
    minhash_df = (
        df.select("*", words_column())
        .withColumn("family", array_min(shingle_hashes))
        .drop("words")
    )
    return deduplicate(minhash_df, ["family", "label"], ["doc_id"]).select(
        "text", col("label").cast("int")
    )


def _extract_inflected_stems(words_df: DataFrame) -> DataFrame:
    """Return a (``label``, ``term``) row for each stem that has enough distinct forms in an example.

    An inflected insult has too many forms to learn individually, and a single word with its stem may be harmless.
    """
    forms = f"filter(array_distinct(words), word -> length(word) >= {STEM_LETTERS})"
    stems = (
        f"sort_array(transform({forms}, form -> left(form, {STEM_LETTERS}))) AS stems"
    )
    min_forms = (
        f"int(greatest({_MIN_FORMS}, ceil(size(words) / {_WORDS_PER_FORM}))) AS needed"
    )
    stems_df = words_df.selectExpr(
        "label", f"inline(array(struct({stems}, {min_forms})))"
    )
    frequent_stems = (
        "filter(stems, (stem, place) -> stem = get(stems, place + needed - 1))"
    )
    return stems_df.selectExpr(
        "label", f"explode(array_distinct({frequent_stems})) AS term"
    )


def _select_toxic_terms(
    occurrences_df: DataFrame, base_rate: float
) -> dict[str, float]:
    """Return the terms that predict toxicity, each weighted by the Wilson lower bound of its precision.

    The bound must lie more than a third of the way from ``base_rate``, the toxic fraction of all examples, to 1.
    """
    counts_df = occurrences_df.groupBy("term").agg(
        count("*").alias("n"), F.sum("label").alias("toxic")
    )
    n = col("n")
    n_toxic = col("toxic")
    z_sq = _WILSON_Z_SCORE**2
    bound = (
        n_toxic
        + z_sq / 2
        - _WILSON_Z_SCORE * sqrt(n_toxic * (n - n_toxic) / n + z_sq / 4)
    ) / (n + z_sq)
    toxic_terms_df = counts_df.select("term", bound.alias("weight")).filter(
        col("weight") > (1 + 2 * base_rate) / 3
    )
    return dict(
        toxic_terms_df.orderBy(desc("weight"), "term")
        .limit(MAX_LEARNED_INSULTS)
        .collect()
    )


def _fit_logistic_curve(histogram: np.ndarray) -> tuple[float, float, float]:
    """Fit logistic regression to (evidence, length, label, count) rows, with a unit normal prior at the default."""
    evidence, length, labels, counts = histogram.T
    features = np.stack([np.ones_like(evidence), evidence, length], axis=1)
    coefs = prior = np.array(ToxicityModel.curve)
    for _ in range(_NEWTON_STEPS):
        predicted = 0.5 + 0.5 * np.tanh(0.5 * features @ coefs)
        gradient = features.T @ (counts * (predicted - labels)) + coefs - prior
        hessian = features.T * (
            counts * predicted * (1 - predicted)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefs = coefs - step / max(1.0, np.abs(step).max())
    return tuple(coefs.round(6).tolist())
