import hashlib

import pytest

from safetylake.llm import queries
from safetylake.llm.exact_dedup import DigestIndex
from safetylake.specifications import Specifications
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus
from tests.support import assert_same_rows, get_physical_plan, rows, run_sql

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_query_matches_reference_sql(spark, medium_data):
    expected = run_sql(Specifications().query("exact_duplicates"), medium_data)
    assert_same_rows(queries.exact_duplicates(spark, medium_data), expected)


def test_later_batch_is_deduplicated_against_index_idempotently(spark, folder):
    first = DigestIndex(folder, buckets=3).add(
        make_corpus(spark, [(1, "a"), (2, "a"), (3, "b")]), "first"
    )
    assert rows(first, *DECISION_COLUMNS) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
    ]
    for _ in range(2):
        reopened = DigestIndex(folder)
        second = reopened.add(
            make_corpus(spark, [(3, "b"), (8, "A"), (9, "a")]), "second"
        )
        assert rows(second, *DECISION_COLUMNS) == [
            (3, 3, 1, False),
            (8, 8, 1, True),
            (9, 2, 1, False),
        ]
        assert rows(reopened.entries(), "keep_id", "batch") == [
            (2, "first"),
            (3, "first"),
            (8, "second"),
        ]
    assert reopened.buckets == 3


def test_bucketed_anti_join_shuffles_only_new_data(spark, folder):
    index = DigestIndex(folder, buckets=3)
    index.add(make_corpus(spark, ["a", "b"]), "first")
    plan = get_physical_plan(
        index.unseen(
            spark.range(9).selectExpr("unhex(sha2(string(id), 256)) AS digest")
        )
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("instalments", [1, 3])
def test_returns_one_decision_per_edge_case_row(spark, folder, instalments):
    decisions = DigestIndex(folder).add(
        make_corpus(spark, EDGE_CASE_ROWS), "odd", instalments
    )
    assert rows(decisions, *DECISION_COLUMNS) == [
        (None, None, 1, True),
        (1, 2, 2, False),
        (2, 2, 2, True),
        *((doc_id, doc_id, 1, True) for doc_id in (3, 4, 5, 6)),
        (6, 6, 2, False),
        (6, 6, 2, True),
    ]
    digests = {
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text in EDGE_CASE_ROWS
    }
    assert set(rows(decisions, "doc_id", "text_sha256")) == digests


def test_empty_input_returns_no_decisions(spark, folder):
    assert (
        DigestIndex(folder)
        .add(make_corpus(spark, []), "empty", instalments=2)
        .isEmpty()
    )
