"""The abusive sentences in this file are synthetic test data."""

import random
import zlib
from collections import Counter

import pytest

from safetylake.llm import queries
from safetylake.llm.abuse_grammar import AbuseGrammar
from safetylake.llm.labels import training_labels
from safetylake.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from safetylake.llm.transducers import Transducer
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    replace_words,
    generate_text,
    stored_rows,
)
from tests.support import rows

EXPECTED_WEIGHTS = {
    "Idiot": 1,
    "You're a complete idiot!": 5,
    "You are not an idiot.": 0.2,
    "You aren't an idiot.": 0.2,
    "It was not late, you idiot.": 4,
    "She said that you are an idiot.": 0.4,
    'He wrote "Go away. You idiot" and left.': 0.4,
    "She said hello. You idiot.": 4,
    "Can you take out the trash and kill the process?": 0,
    "You are trash.": 2,
    "I will kill you.": 4,
    "I will never hurt you.": 0.2,
}


def test_clause_weight_depends_on_target_negation_and_speaker():
    grammar = AbuseGrammar()
    actual = {
        text: sum(clause["weight"] for clause in grammar.clauses(text))
        for text in EXPECTED_WEIGHTS
    }
    assert actual == pytest.approx(EXPECTED_WEIGHTS)


def test_matched_clauses_report_text_offsets():
    text = "İyi 😀. I will hurt you; then tea.\nyou moron"
    actual = [
        (text[clause["start"] : clause["end"]], clause["kind"])
        for clause in AbuseGrammar().clauses(text)
    ]
    assert actual == [("I will hurt you", "threat"), ("you moron", "abuse")]


def test_composed_transducer_matches_sequential_application():
    rng = random.Random(0)

    def random_arc(*_):
        return rng.randrange(4), rng.choice("abc"), rng.random()

    first = Transducer("abc", 0, random_arc)
    second = Transducer("abc", 0, random_arc)
    symbols = rng.choices("abc", k=200)
    inner_arcs = list(first.run(symbols))
    arc_pairs = zip(
        inner_arcs, second.run(arc.output for arc in inner_arcs), strict=True
    )
    composed = [(arc.output, arc.weight) for arc in first.compose(second).run(symbols)]
    assert composed == [
        (outer.output, inner.weight * outer.weight) for inner, outer in arc_pairs
    ]


def test_learns_insults_but_ignores_words_from_near_duplicates(spark, table):
    toxic_texts = [f"{generate_text(seed, 30)} zorblat" for seed in range(12)]
    toxic_texts += [replace_words(generate_text("copied", 300), i) for i in range(12)]
    texts = toxic_texts + [generate_text(seed, 30) for seed in range(100, 200)]
    labels_df = table(
        "doc_id long, label int",
        [(i, int(text in toxic_texts)) for i, text in enumerate(texts)],
    )
    model = fit_toxicity_model(make_corpus(spark, texts), labels_df)
    unseen_df = make_corpus(
        spark, ["What a Zorblat.", "He is not a zorblat.", generate_text("copied", 300)]
    )
    assert [
        score >= 0.5
        for _, score in rows(score_toxicity(unseen_df, model), "doc_id", "score")
    ] == [True, False, False]


def test_unseen_insult_inflections_match_by_stem(spark, table):
    toxic_texts = [
        f"{generate_text(seed, 30)} zörbla{seed}x zörbla{seed}y zörbla{seed}z"
        for seed in range(12)
    ]
    texts = toxic_texts + [generate_text(seed, 30) for seed in range(100, 200)]
    labels_df = table(
        "doc_id long, label int",
        [(i, int(text in toxic_texts)) for i, text in enumerate(texts)],
    )
    model = fit_toxicity_model(make_corpus(spark, texts), labels_df)
    assert (model.insults, list(model.stems)) == ({}, ["zörbl"])
    unseen_texts = [
        "Zörblat, zörblish zörblers.",
        "You zörblat!",
        "You are not a zörblat.",
        "A trip to Zörblingen.",
        "Zörb",
    ]
    scores = rows(
        score_toxicity(make_corpus(spark, unseen_texts), model), "doc_id", "score"
    )
    assert [score >= 0.5 for _, score in scores] == [True, True, False, False, False]


def test_training_excludes_held_out_null_and_conflicting_labels(table):
    train_ids = [doc_id for doc_id in range(50) if zlib.crc32(str(doc_id).encode()) % 5]
    labels = [(doc_id, 1) for doc_id in range(50)] * 2 + [
        (train_ids[0], 0),
        (train_ids[1], None),
        (None, 1),
    ]
    assert rows(training_labels(table("doc_id long, toxic int", labels), "toxic")) == [
        (i, 1) for i in train_ids[1:]
    ]


def test_toxicity_query_is_accurate_on_held_out_documents(spark, large_data):
    scored = rows(
        queries.toxicity_scores(spark, large_data),
        "doc_id",
        "held_out",
        "score",
        "predicted",
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in scored
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in scored
    )
    predictions = {
        doc_id: predicted for doc_id, held_out, _, predicted in scored if held_out
    }
    labels = stored_rows(large_data, "labels", "doc_id", "quality", "toxic")
    confusion = Counter(
        (is_prose, toxic, predictions[doc_id])
        for doc_id, is_prose, toxic in labels
        if doc_id in predictions
    )
    assert (
        sum(
            count
            for (_, toxic, predicted), count in confusion.items()
            if toxic != predicted
        )
        <= 0.01 * confusion.total()
    )
    # Some low-quality documents are labelled toxic although no abusive word remains, so only prose gets a tighter bound.
    assert confusion[1, 1, 0] + confusion[1, 0, 1] <= 0.03 * confusion[1, 1, 1]


def test_scores_edge_case_rows_and_end_of_long_text(spark):
    scored = rows(
        score_toxicity(
            make_corpus(spark, [*EDGE_CASE_ROWS, (7, f"{LONG_TEXT} you idiot")]),
            ToxicityModel(),
        )
    )
    assert len(scored) == len(EDGE_CASE_ROWS) + 1
    assert [doc_id for doc_id, score, _ in scored if score >= 0.5] == [7]


def test_empty_training_set_falls_back_to_default_model(spark, table):
    model = fit_toxicity_model(
        make_corpus(spark, []), table("doc_id long, label int", [])
    )
    assert model == ToxicityModel()
    assert score_toxicity(make_corpus(spark, []), model).isEmpty()
