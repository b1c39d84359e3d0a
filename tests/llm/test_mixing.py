import re
from collections import Counter

import numpy as np
import pytest

from safetylake.errors import InvalidInputError
from safetylake.llm import queries
from safetylake.llm.mixing import Mixture, fit_rates, build_mixing_plan, resample
from safetylake.session import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    stored_rows,
    tokenize_words,
)
from tests.support import collect_by_key, get_physical_plan, rows

MEMBERSHIP_SCHEMA = "number int, rows long, n_tokens long, posterior array<double>"


def fit_sampling_rates(table, token_counts, posteriors, mixture: Mixture) -> np.ndarray:
    documents = [
        (i, 1, int(token_counts[i]), list(map(float, posteriors[i])))
        for i in range(len(token_counts))
    ]
    rates_df = fit_rates(
        materialize(table(MEMBERSHIP_SCHEMA, documents)),
        "abc"[: len(posteriors[0])],
        mixture,
    )
    return np.array([rate for _, rate in rows(rates_df, "number", "rate")])


def test_query_classifies_languages_and_meets_target_weights(spark, medium_data):
    result = queries.domain_mixture(spark, medium_data)
    assert not re.search("Python|Arrow", get_physical_plan(result))
    plan = collect_by_key(result, "doc_id")
    docs = stored_rows(medium_data, "documents", "doc_id", "text", "lang")
    assert all(
        plan[doc_id]["n_tokens"] == len(tokenize_words(text))
        for doc_id, text, _ in docs
    )
    assert sum(
        plan[doc_id]["domain"] == lang for doc_id, _, lang in docs
    ) >= 0.98 * len(docs)
    assert all(abs(row["copies"] - row["rate"]) < 1 for row in plan.values())
    token_shares = Counter()
    total_tokens = sum(row["n_tokens"] for row in plan.values())
    for row in plan.values():
        token_shares.update(
            {
                lang: row["n_tokens"] * row["rate"] * posterior / total_tokens
                for lang, posterior in row["posteriors"]
            }
        )
    assert token_shares == pytest.approx(queries.LANGUAGE_MIXTURE.weights, abs=1e-4)


def test_soft_memberships_meet_target_with_some_zero_rates(table):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 500, 300)
    posteriors = rng.dirichlet([1, 1, 2], 300)
    rates = fit_sampling_rates(
        table,
        token_counts,
        posteriors,
        Mixture({"a": 6, "b": 3, "c": 1}, total_tokens=50_000),
    )
    assert rates.min() == 0
    assert (token_counts * rates) @ posteriors == pytest.approx(
        [30_000, 15_000, 5_000], abs=5
    )


def test_infeasible_target_returns_least_squares_rates(table):
    posteriors = [[0.75, 0.25], [0.25, 0.75]]
    assert fit_sampling_rates(
        table, [100, 100], posteriors, Mixture({"a": 1})
    ) == pytest.approx([2.4, 0], abs=1e-3)
    assert fit_sampling_rates(
        table, [100, 100], posteriors, Mixture({"a": 1}, max_rate=2)
    ) == pytest.approx([2, 0], abs=1e-3)


def test_resample_follows_plan_and_ignores_missing_domain(spark):
    texts = [
        (i, generate_text(i, 50, alphabet), alphabet)
        for i, alphabet in enumerate(["abc"] * 60 + ["xyz"] * 20)
    ]
    docs = make_corpus(spark, texts)
    classifier = queries.build_language_classifier(docs)
    mixture = Mixture({"abc": 1, "xyz": 1, "absent": 5})
    plan = rows(
        build_mixing_plan(docs, classifier, mixture), "doc_id", "rate", "copies"
    )
    assert [rate for _, rate, _ in plan] == pytest.approx(
        [2 / 3] * 60 + [2] * 20, abs=1e-3
    )
    resampled_df = resample(docs.repartition(5), classifier, mixture)
    assert resampled_df.columns == docs.columns
    assert rows(resampled_df, "doc_id") == [
        (doc_id,) for doc_id, _, copies in plan for _ in range(copies)
    ]

    edge_case_plan = build_mixing_plan(
        make_corpus(spark, EDGE_CASE_ROWS), classifier, mixture
    )
    actual = rows(edge_case_plan, "doc_id", "n_tokens", "posteriors.abc", "rate")
    assert [row[:2] for row in actual] == [
        (None, 40),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 60_000),
        (5, 3),
        *[(6, 40)] * 3,
    ]
    assert all(
        rate >= 0 and (n_tokens or posterior == 0.5)
        for _, n_tokens, posterior, rate in actual
    )


@pytest.mark.parametrize("texts", [[], ["no row has a label"]])
def test_unlabelled_corpus_keeps_one_copy_per_row(spark, texts):
    docs = make_corpus(spark, texts)
    plan = build_mixing_plan(
        docs, queries.build_language_classifier(docs), queries.LANGUAGE_MIXTURE
    )
    assert rows(plan, "domain", "rate", "copies") == [(None, 1, 1)] * len(texts)


def test_rejects_negative_weight():
    with pytest.raises(InvalidInputError):
        Mixture({"a": -1})
