import numpy as np
import pytest

from safetylake.llm import queries
from safetylake.llm.byte_cnn import CHUNK_BYTES, FILTER_BYTES, ByteCnn, chunk_text
from safetylake.llm.quality import (
    fit_quality_model,
    filter_by_quality_score,
    score_quality,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text, stored_rows
from tests.support import rows

LABEL_SCHEMA = "doc_id long, label int"


def generate_low_quality_text(seed: object, n_words: int) -> str:
    return generate_text(seed, n_words).replace(" ", "### ")


@pytest.fixture(scope="module")
def examples(spark, table):
    texts = [
        (generate_text if seed % 4 else generate_low_quality_text)(seed, 50)
        for seed in range(60)
    ]
    return make_corpus(spark, texts), table(
        LABEL_SCHEMA, [(seed, int(seed % 4 > 0)) for seed in range(60)]
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_quality_model(*examples, max_examples=40, steps=80)


@pytest.mark.parametrize("length", [0, 1, 127, 128, 129, 248, 249, 1_000])
def test_chunks_cover_every_convolution_window(length):
    text = generate_text(length, 300)[:length]
    chunks = [bytes(chunk[chunk < 256].tolist()).decode() for chunk in chunk_text(text)]
    assert text.startswith(chunks[0]) and text.endswith(chunks[-1])
    assert all(
        any(text[i : i + FILTER_BYTES] in chunk for chunk in chunks)
        for i in range(length)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCnn(
        *(rng.normal(0, 0.3, weights.shape) for weights in ByteCnn.untrained(rng))
    )
    batch = rng.integers(257, size=(3, 2, CHUNK_BYTES))
    labels = np.array([1.0, 0.0, 1.0])

    def loss(name: str, delta: np.ndarray) -> float:
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        log_odds = perturbed.log_odds(batch.reshape(6, -1)).reshape(3, 2).mean(axis=1)
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)

    for name, gradient in network.gradients(batch, labels)._asdict().items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        assert (loss(name, delta) - loss(name, -delta)) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=0
        )


def test_query_is_accurate_on_held_out_documents(spark, large_data):
    labels = dict(stored_rows(large_data, "labels", "doc_id", "quality"))
    scored = rows(queries.quality_scores(spark, large_data))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for *_, score, predicted in scored
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in scored
        if held_out and doc_id in labels
    ]
    assert outcomes.count((1, 0)) + outcomes.count((0, 1)) <= 0.05 * outcomes.count(
        (0, 0)
    )


def test_model_is_independent_of_partitioning(examples, model):
    docs, labels = examples
    retrained = fit_quality_model(
        docs.repartition(7), labels.repartition(3), max_examples=40, steps=80
    )
    assert all(map(np.array_equal, model, retrained))


def test_scores_full_text_and_handles_edge_case_rows(spark, model):
    docs = make_corpus(
        spark,
        [
            *EDGE_CASE_ROWS,
            (7, f"{generate_text(1, 2_000)} {generate_low_quality_text(2, 20_000)}"),
            (8, generate_low_quality_text(3, 50) + generate_text(4, 2_000)),
        ],
    )
    scores = rows(score_quality(docs, model), "score")
    assert len(scores) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= score <= 1 for (score,) in scores
    )
    long_docs = docs.filter("length(text) > 100")
    assert rows(filter_by_quality_score(long_docs, model)) == rows(
        long_docs.filter("NOT doc_id <=> 7")
    )


def test_untrained_model_keeps_all_documents(spark, table):
    untrained = fit_quality_model(make_corpus(spark, []), table(LABEL_SCHEMA, []))
    assert rows(
        score_quality(make_corpus(spark, [generate_low_quality_text(0, 50)]), untrained)
    ) == [(0, 0.5)]
    assert filter_by_quality_score(make_corpus(spark, []), untrained).isEmpty()
