import math
import random
import re
from collections import Counter

import pytest

from safetylake.llm import queries
from safetylake.llm.decontamination import Benchmark
from safetylake.llm.simhash import HammingIndex, simhash
from safetylake.operators import lookup
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    replace_words,
    generate_text,
    get_shingles,
    stored_rows,
)
from tests.support import get_physical_plan, rows

ITEM_SCHEMA = "item_id long, text string"


def compute_max_similarities(
    texts: list[str], items: list[str]
) -> dict[tuple[int, int], float]:
    """Return the max weighted Jaccard similarity over item-sized windows for each (text, item) pair scoring >= 0.8."""
    item_frequency = Counter(
        shingle for item in items for shingle in set(get_shingles(item))
    )

    def total_weight(counts: Counter) -> int:
        return sum(
            n * math.ceil(1000 * math.log1p(len(items) / item_frequency.get(key, 1)))
            for key, n in counts.items()
        )

    def max_window_similarity(text: str, item: str) -> float:
        item_shingles = Counter(get_shingles(item))
        padded = get_shingles(text) + [None] * item_shingles.total()
        windows = (
            Counter(padded[i : i + item_shingles.total()])
            for i in range(len(get_shingles(text)))
        )
        return max(
            (
                total_weight(window & item_shingles)
                / total_weight(window | item_shingles)
                for window in windows
            ),
            default=0,
        )

    scores = {
        (doc_id, item_id): max_window_similarity(text, item)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    return {pair: score for pair, score in scores.items() if score >= 0.8}


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, medium_data
):
    items = [text for (text,) in stored_rows(medium_data, "benchmark", "text")]
    docs = stored_rows(medium_data, "documents", "doc_id", "text")
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in docs
    )
    report = queries.benchmark_contamination(spark, medium_data)
    assert rows(report, "doc_id", "contaminated") == expected
    assert any(contaminated for _, contaminated in expected)


@pytest.mark.parametrize("broadcast_bytes", [64 << 20, 0])
def test_matches_agree_with_brute_force_window_search(
    spark, table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    boilerplate = "which of the following statements about this is true "
    items = [
        boilerplate + generate_text(0, 12),
        boilerplate + generate_text(1, 60),
        generate_text(2, 120),
        generate_text(3, 9) + " " + generate_text(3, 9),
    ]
    passages = [
        items[0].upper().replace(" ", ",\n"),
        boilerplate + generate_text("other", 12),
        replace_words(items[1], 40),
        replace_words(items[1], 20, 40, 60),
        replace_words(items[2], 30, 90),
        items[2][: len(items[2]) * 19 // 20],
        generate_text(3, 9),
        f"{items[3]} {items[0]}",
        f"{items[0]} {generate_text('gap', 90)} {items[1]}",
    ]
    texts = [
        f"{generate_text(i + 10, 3 * i)} {text} {generate_text(i + 20, 10 * (i % 2))}"
        for i, text in enumerate(passages)
    ]
    matches = Benchmark(table(ITEM_SCHEMA, list(enumerate(items)))).matches(
        make_corpus(spark, texts)
    )
    actual = {
        (doc_id, item_id): score
        for doc_id, item_id, score in rows(
            matches, "document.doc_id", "item_id", "similarity"
        )
    }
    assert actual == pytest.approx(compute_max_similarities(texts, items))
    assert {doc_id for doc_id, _ in actual} == {0, 2, 4, 5, 7, 8}
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(matches)
    )


def test_hamming_index_finds_all_fingerprints_within_radius(table):
    rng = random.Random(1)

    def flip_bits(value: int, n_bits: int) -> int:
        return (
            (value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))) + 2**63
        ) % 2**64 - 2**63

    entries = [flip_bits(0, 32) for _ in range(20)]
    probes = {
        flip_bits(entry, n_bits)
        for entry in entries
        for n_bits in (0, 16, 17, 17, 17, 18)
    }
    index = HammingIndex(
        table("entry int, fingerprint long", list(enumerate(entries))),
        [],
        radius=17,
        blocks=6,
    )
    pairs = (
        (probe, i, ((probe ^ entry) % 2**64).bit_count())
        for probe in probes
        for i, entry in enumerate(entries)
    )
    matches = index.near(table("fingerprint long", list(probes)))
    assert rows(matches, "fingerprint", "entry", "distance") == sorted(
        pair for pair in pairs if pair[2] <= 17
    )


def test_simhash_sets_each_bit_by_weighted_majority(table):
    features = table(
        "feature long, weight long",
        [(0b0011, 3), (0b0101, 2), (0b1110 - 2**63, 2), (-(2**63), 1)],
    )
    assert rows(features.select(simhash("feature", "weight").alias("fingerprint"))) == [
        (0b0011,)
    ]


def test_handles_edge_case_documents_and_items(spark, table):
    suffix = " ".join(LONG_TEXT.split()[-20:])
    items = [
        (1, suffix),
        (1, suffix),
        (None, generate_text("repeated", 40)),
        (3, "tŷ gwyn"),
        (4, None),
        (5, "?!"),
    ]
    benchmark = Benchmark(table(ITEM_SCHEMA, items))
    docs = make_corpus(spark, EDGE_CASE_ROWS)
    report = rows(
        benchmark.report(docs),
        "contaminated",
        "doc_id",
        "item_id",
        "first_word",
        "n_words",
        "n_matches",
    )
    assert len(report) == len(EDGE_CASE_ROWS)
    assert [row[1:] for row in report if row[0]] == [
        (4, 1, 59_980, 20, 1),
        (5, 3, 0, 2, 1),
        *[(6, None, 0, 40, 1)] * 2,
    ]
    decontaminated_df = benchmark.remove_from(docs)
    assert decontaminated_df.columns == docs.columns
    assert rows(decontaminated_df, "doc_id") == [(None,), (1,), (2,), (3,), (6,)]


def test_handles_empty_benchmark_and_empty_corpus(spark, table):
    benchmark = Benchmark(table(ITEM_SCHEMA, []))
    assert rows(
        benchmark.report(make_corpus(spark, [generate_text(0, 30)])), "contaminated"
    ) == [(False,)]
    assert benchmark.report(make_corpus(spark, [])).isEmpty()
