"""All names, addresses and numbers in this file are synthetic test data."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from safetylake.llm import queries
from safetylake.llm.crf import Crf, Graph
from safetylake.llm.pii import detect_pii, fit_pii_model, find_pii_spans
from safetylake.llm.pii_patterns import KINDS, find_pattern_spans
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_corpus, stored_rows
from tests.support import rows

FILLER = "The day was long. " * 300


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    matches = (
        (kind, match, rule[1])
        for kind, rule in REFERENCE_RULES.items()
        for match in re.finditer(rule[0], text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model():
    return fit_pii_model()


def extract_pii_matches(text: str, model: Crf) -> list[tuple[str, str]]:
    return [
        (span["kind"], text[span["start"] : span["end"]])
        for span in find_pii_spans([text], model)[0]
    ]


def test_linear_time_patterns_match_reference_regexes():
    rng = random.Random(0)
    parts = [
        *"a@._-+ (1",
        "b.c",
        "@x.y",
        "255.",
        "256.",
        "0001.",
        "1.2.3",
        "4111 1111",
        "11111111",
        "+44 20",
        "7946",
    ]
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(20_000)]
    assert [list(find_pattern_spans(text)) for text in texts] == list(
        map(find_reference_spans, texts)
    )
    assert {kind for text in texts for kind, *_ in find_pattern_spans(text)} == set(
        KINDS
    )
    assert not list(find_pattern_spans("a" * 10**6 + " @ " + "9" * 10**6 + ".1.1.1"))


def test_query_hashes_validated_spans_without_flagging_clean_documents(
    spark, medium_data
):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = sorted(find_reference_spans(text), key=lambda span: span[1])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in KINDS)
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    expected = sorted(
        itertools.starmap(
            build_expected_row, stored_rows(medium_data, "documents", "doc_id", "text")
        )
    )
    assert rows(queries.personal_data(spark, medium_data)) == expected


def test_name_label_propagates_to_all_mentions(model):
    text = f"Quillon left. {FILLER} Dr. Quillon arrived. {FILLER} Later we saw QUILLON."
    assert extract_pii_matches(text, model) == [
        ("name", "Quillon"),
        ("name", "Quillon"),
        ("name", "QUILLON"),
    ]
    assert extract_pii_matches(text.replace("Dr. ", ""), model) == []
    without_skip_edges = model._replace(agreements=model.agreements * [1, 1, 0, 0])
    assert extract_pii_matches(text, without_skip_edges) == [("name", "Quillon")]


def test_name_label_propagates_to_lowercase_mentions_in_same_document(model):
    text = f"quillon left. {FILLER} Dr. Quillon arrived. Arrived late. {FILLER} Later we saw quillon."
    assert extract_pii_matches(text, model) == [
        ("name", "quillon"),
        ("name", "Quillon"),
        ("name", "quillon"),
    ]
    assert extract_pii_matches(text.replace("Dr. ", ""), model) == []
    assert extract_pii_matches("Herr STRAUSS kam. dann ging strauß.", model) == [
        ("name", "STRAUSS"),
        ("name", "strauß"),
    ]
    assert find_pii_spans([text, "Later we saw quillon."], model)[1] == []


def test_learns_names_in_caseless_script(model):
    examples = [
        f"Dr. [name {name}] הגיע היום. אחר כך [name {name}] הלך הביתה."
        for name in ("לוי", "מזרחי", "פרץ")
    ]
    trained = fit_pii_model(examples)
    text = "Dr. כהן בא אתמול. מחר בבוקר כהן יחזור לעיר."
    assert extract_pii_matches(text, trained) == [("name", "כהן")] * 2
    assert (
        extract_pii_matches(text.replace("Dr. ", ""), trained)
        == extract_pii_matches(text.replace("Dr. ", ""), model)
        == []
    )


def test_validated_span_labels_propagate_to_similar_mentions(model):
    text = f"Use +1 (303) 555-0166 or zed.marlowe@example.com. {FILLER} Marlowe has 555-0166. Lot 555-0167 is sold."
    assert extract_pii_matches(text, model)[2:] == [
        ("name", "Marlowe"),
        ("phone", "555-0166"),
    ]


def test_repetition_alone_does_not_change_name_labels(model):
    assert extract_pii_matches("General Public License. " * 200, model) == []
    assert (
        len(
            extract_pii_matches(
                "Dear Zed Marlowe, hello. " + "Marlowe ran. " * 200, model
            )
        )
        == 201
    )


def test_labels_do_not_leak_across_documents(model):
    texts = ["We thanked Mr", "Quillon left.", "Mr Quillon came.", ""]
    assert find_pii_spans(texts, model) == [
        find_pii_spans([text], model)[0] for text in texts
    ]


@pytest.mark.parametrize(
    ("edges", "error"),
    [([(0, 1), (1, 2), (1, 3)], 1e-9), ([(0, 1), (2, 3), (0, 2), (1, 3)], 0.02)],
)
def test_belief_propagation_is_exact_on_tree_and_approximate_on_cycle(edges, error):
    rng = np.random.default_rng(0)
    crf = Crf(rng.normal(size=(3, 4)), rng.normal(size=(3, 3)), np.array([1.0]))
    left, right = np.array(edges).T
    ones = np.ones(len(edges))
    graph = Graph(
        np.arange(4)[None],
        np.ones((1, 4)),
        left,
        right,
        np.zeros(len(edges), int),
        ones,
        ones,
    )
    exact = np.zeros((3, 4))
    for labels in map(np.array, itertools.product(range(3), repeat=4)):
        pairwise_scores = crf.transitions[labels[left], labels[right]] + (
            labels[left] == labels[right]
        )
        exact[labels, range(4)] += np.exp(
            crf.emissions[labels, range(4)].sum() + pairwise_scores.sum()
        )
    assert crf.marginals(graph) == pytest.approx(exact / exact.sum(axis=0), abs=error)


def test_scans_edge_case_rows_and_end_of_long_text(spark, model):
    docs = make_corpus(spark, [*EDGE_CASE_ROWS, (7, f"😀{LONG_TEXT} a@b.c")])
    actual = rows(detect_pii(docs, model), "doc_id", "spans.start")
    assert len(actual) == len(EDGE_CASE_ROWS) + 1
    assert [row for row in actual if row[1]] == [(7, [len(LONG_TEXT) + 2])]
    assert detect_pii(make_corpus(spark, []), model).isEmpty()
