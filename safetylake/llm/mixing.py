"""Corpus resampling to target domain weights with soft domain membership, using DataFrame functions.

A document of n tokens sampled at rate r adds n * r * p tokens to each domain, where p is its posterior for that domain.
Projected gradient descent finds rates r >= 0 that minimize the squared error between these totals and the targets.
Rates are stored in a DataFrame column. Each step runs one aggregation and collects only a few values per domain.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    when,
    xxhash64,
)

from safetylake.errors import InvalidInputError
from safetylake.llm.documents import to_keyed_rows
from safetylake.llm.domains import DomainClassifier
from safetylake.operators.frames import disable_broadcast
from safetylake.session import materialize

_STEPS_PER_TABLE = 12
_MAX_STEP_LENGTH = 1e4
_DRAW_BITS = 53

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """Target mixture: ``weights`` by domain and a ``total_tokens`` budget, which defaults to the corpus token count.

    A domain without a weight has a target of zero tokens. A domain that is not the most likely one for any document
    is excluded, and the remaining weights are renormalized. If no weighted domain remains, all documents get the same
    rate. Rates are capped at ``max_rate``. The fit converges when every domain is within ``tolerance`` of its target
    share. A warning is logged if it stops improving or reaches ``max_steps`` first.
    """

    weights: Mapping[str, float]
    total_tokens: float | None = None
    max_rate: float = math.inf
    tolerance: float = 1e-4
    max_steps: int = 200
    seed: int = 0

    def __post_init__(self) -> None:
        if not all(
            0 <= value < math.inf
            for value in (*self.weights.values(), self.total_tokens or 0)
        ):
            raise InvalidInputError(
                "the weights and the tokens of a mixture must be finite and not negative"
            )


def build_mixing_plan(
    docs: DataFrame, classifier: DomainClassifier, mixture: Mixture
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, most likely ``domain``, ``posteriors``, ``rate`` and sampled ``copies`` per row.

    ``copies`` is the rate stochastically rounded using a document hash, so its expected value is the rate and retries
    are deterministic. Null and empty texts have no tokens and a uniform posterior; ties are broken by domain name.
    Null ids are allowed. Duplicate rows each count toward the totals and get the same result.
    """
    domains = lit(list(classifier.domains)).cast("array<string>")
    plan_df = _sample_copy_counts(docs, classifier, mixture).withColumn(
        "repeat", expr("explode(sequence(1, rows))")
    )
    return plan_df.select(
        "document.doc_id",
        "n_tokens",
        get(domains, _argmax_domain()).alias("domain"),
        map_from_arrays(domains, "posterior").alias("posteriors"),
        "rate",
        "copies",
    )


def resample(
    docs: DataFrame, classifier: DomainClassifier, mixture: Mixture
) -> DataFrame:
    """Return the resampled corpus: each full row repeated ``copies`` times, as in ``build_mixing_plan``."""
    copy_counts_df = (
        _sample_copy_counts(docs, classifier, mixture)
        .filter("copies > 0")
        .select("document", "copies")
    )
    sampled_df = to_keyed_rows(docs).join(disable_broadcast(copy_counts_df), "document")
    return sampled_df.withColumn("copy", expr("explode(sequence(1, copies))")).select(
        "row.*"
    )


def _sample_copy_counts(
    docs: DataFrame, classifier: DomainClassifier, mixture: Mixture
) -> DataFrame:
    rates_df = fit_rates(
        materialize(classifier.memberships(docs)), classifier.domains, mixture
    )
    uniform = (
        shiftrightunsigned(xxhash64("document", lit(mixture.seed)), 64 - _DRAW_BITS)
        / 2.0**_DRAW_BITS
    )
    return rates_df.withColumn("rate", F.round("rate", 9)).withColumn(
        "copies", floor(col("rate") + uniform)
    )


def _argmax_domain() -> Column:
    return expr("int(array_position(posterior, array_max(posterior))) - 1")


def _token_count() -> Column:
    return col("rows") * col("n_tokens")


def _domain_token_totals(rate: Column, domain_ids: Sequence[int]) -> list[Column]:
    return [
        F.sum(_token_count() * rate * col("posterior")[domain]) for domain in domain_ids
    ]


def fit_rates(
    memberships: DataFrame, domains: Sequence[str], mixture: Mixture
) -> DataFrame:
    """Add the fitted ``rate`` to materialized ``memberships`` (``rows``, ``n_tokens``, per-domain ``posterior``)."""
    domain_ids = range(len(domains))
    top_domains_agg = collect_set(when(col("n_tokens") > 0, _argmax_domain()))
    n_tokens, top_domains, *masses = memberships.select(
        F.sum(_token_count()),
        top_domains_agg,
        *_domain_token_totals(lit(1.0), domain_ids)
    ).first()
    token_budget = n_tokens if mixture.total_tokens is None else mixture.total_tokens
    initial_rate = min(token_budget / n_tokens if n_tokens else 1.0, mixture.max_rate)
    weights = {
        domain: mixture.weights.get(domains[domain], 0.0)
        for domain in sorted(top_domains)
    }
    if not any(weights.values()):
        return memberships.withColumn("rate", lit(initial_rate))
    tokens_per_weight = token_budget / sum(weights.values())
    targets = [
        _DomainTarget(domain, masses[domain], weight * tokens_per_weight)
        for domain, weight in weights.items()
    ]
    return _run_gradient_descent(memberships, initial_rate, targets, mixture)


@dataclass(frozen=True)
class _DomainTarget:
    """A domain's index, its token count in the input corpus, and its target token count."""

    domain: int
    mass: float
    wanted: float


def _run_gradient_descent(
    memberships: DataFrame,
    initial_rate: float,
    targets: Sequence[_DomainTarget],
    mixture: Mixture,
) -> DataFrame:
    """Fit sampling rates by projected gradient descent, starting from a uniform rate.

    Errors are scaled by domain mass and updates by document token count, so a step size of 1 never overshoots.
    Larger steps use the Barzilai-Borwein method, with backtracking if they increase the error.
    """

    def weighted_squared_error(left: Sequence[float], right: Sequence[float]) -> float:
        return sum(
            (x - y) ** 2 / target.mass
            for x, y, target in zip(left, right, targets, strict=True)
        )

    target_totals = [target.wanted for target in targets]
    rates_df = memberships.withColumn("rate", lit(initial_rate))
    totals, step_size = [initial_rate * target.mass for target in targets], 1.0
    for step in range(1, mixture.max_steps + 1):
        errors = {
            target: total - target.wanted
            for total, target in zip(totals, targets, strict=True)
        }
        if max(map(abs, errors.values())) <= mixture.tolerance * sum(target_totals):
            return rates_df
        if step % _STEPS_PER_TABLE == 0:
            rates_df = materialize(rates_df)
        gradient = sum(
            col("posterior")[target.domain] * (error / target.mass)
            for target, error in errors.items()
        )
        new_rate = least(
            greatest(col("rate") - step_size * gradient, lit(0.0)),
            lit(mixture.max_rate),
        )
        squared_update_agg = F.sum(_token_count() * (new_rate - col("rate")) ** 2)
        squared_update, *new_totals = rates_df.select(
            squared_update_agg,
            *_domain_token_totals(new_rate, [target.domain for target in targets])
        ).first()
        if weighted_squared_error(new_totals, target_totals) < weighted_squared_error(
            totals, target_totals
        ) * (1 - mixture.tolerance**2):
            step_size = min(
                squared_update / weighted_squared_error(new_totals, totals),
                _MAX_STEP_LENGTH,
            )
            rates_df, totals = rates_df.withColumn("rate", new_rate), new_totals
        elif step_size > 1:
            step_size = max(1.0, step_size / 4)
        else:
            break
    _log.warning(
        "the mixture's tokens by domain are %s; wanted were %s", totals, target_totals
    )
    return rates_df
