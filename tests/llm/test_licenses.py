"""The misspelt notices in this file are synthetic test data."""

import random

import pytest

from safetylake.llm import queries
from safetylake.llm.licenses import Notice, NoticeFinder, find_notices
from safetylake.specifications import Specifications
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import assert_same_rows, rows, run_sql


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_query_matches_reference_sql_phrase_counts_and_adds_labels(spark, small_data):
    expected = run_sql(Specifications().query("exact_license_phrases"), small_data)
    result = queries.license_notices(spark, small_data)
    assert_same_rows(result.select(expected.column_names), expected)
    outcomes = set(rows(result, "base_labels", "labels", "score"))
    assert all(
        base in labels and score == bool(labels) for base, labels, score in outcomes
    )
    assert any(base != labels for base, labels, _ in outcomes)


def test_seed_filter_has_no_false_negatives_within_max_edit_distance():
    rng = random.Random(0)
    phrase = "general public license"
    finder = NoticeFinder([Notice("gpl", phrase, 3)])
    for seed in range(300):
        chars = list(phrase)
        for position in sorted(rng.sample(range(len(phrase)), seed % 6), reverse=True):
            chars[position : position + rng.randrange(2)] = rng.choice(["", "x", " "])
        words = f"{generate_text(seed, 1)} {''.join(chars)} {generate_text(-seed, seed % 2)}".split()
        ngrams = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_edits = min(edit_distance(ngram, phrase) for ngram in ngrams)
        assert [
            notice["edits"] for notice in finder.scan(" ".join(words))["notices"]
        ] == [min_edits] * (min_edits <= 3)


def test_spans_are_code_point_offsets_into_original_text():
    text = "😀 É: ALL -- Rights\nresreved! CC-BY cc by; acc by cc byé"
    notices = NoticeFinder().scan(text)["notices"]
    assert [
        (
            notice["label"],
            notice["word"],
            text[notice["start"] : notice["end"]],
            notice["edits"],
        )
        for notice in notices
    ] == [
        ("reserved", 2, "ALL -- Rights\nresreved", 2),
        ("cc-by", 5, "CC-BY", 0),
        ("cc-by", 7, "cc by", 0),
    ]


def test_phrase_length_must_exceed_max_edits():
    with pytest.raises(ValueError, match="cannot take"):
        NoticeFinder([Notice("x", "ab", 2)])


def test_scans_edge_case_rows_and_end_of_long_text(spark):
    result = find_notices(
        make_corpus(spark, [*EDGE_CASE_ROWS, (7, f"{LONG_TEXT} CC BY")])
    )
    assert rows(result, "doc_id", "n_words", "notices.word") == [
        (None, 40, []),
        *((doc_id, 0, []) for doc_id in (1, 2, 3)),
        (4, 60_000, []),
        (5, 4, []),
        *[(6, 40, [])] * 3,
        (7, 60_002, [60_000]),
    ]
    assert find_notices(make_corpus(spark, [])).isEmpty()
