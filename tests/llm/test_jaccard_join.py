import random

import numpy as np
import pytest

from safetylake.llm import jaccard_join, queries
from safetylake.llm.cliques import is_near_centre
from safetylake.llm.components import label_components, find_connected_components
from safetylake.llm.jaccard_join import (
    JaccardJoinSettings,
    deduplicate_by_class,
    find_similarity_classes,
)
from safetylake.llm.minhash import (
    BayesianMinHash,
    jaccard_matrix,
    min_required_matches,
    hash_shingles,
)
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
from tests.support import rows


def brute_force_dedup(docs: list[tuple[int, str]]) -> list[tuple]:
    shingles = {
        doc_id: set(map(hash, get_shingles(text))) or {text} for doc_id, text in docs
    }

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return 5 * overlap >= 4 * (len(left) + len(right) - overlap)

    neighbours = {
        doc: [other for other in shingles if is_similar(shingles[doc], shingles[other])]
        for doc in shingles
    }
    classes, previous = {doc: doc for doc in shingles}, None
    while classes != previous:
        previous, classes = classes, {
            doc: min(classes[other] for other in neighbours[doc]) for doc in shingles
        }
    return sorted(
        (doc, classes[doc], len(neighbours[doc]) - 1, classes[doc] == doc)
        for doc in shingles
    )


def test_query_matches_brute_force_dedup(spark, medium_data):
    expected = brute_force_dedup(
        stored_rows(medium_data, "documents", "doc_id", "text")
    )
    assert rows(queries.near_duplicate_classes(spark, medium_data)) == expected


def test_splitting_group_into_blocks_does_not_drop_or_duplicate_pairs(spark):
    rng = random.Random(2)
    cluster = [
        replace_words(
            generate_text("crowd", 150), *rng.sample(range(150), rng.randrange(4))
        )
        for _ in range(120)
    ]
    chain = [
        replace_words(generate_text("chain", 200), *range(5, 30 * step, 10))
        for step in range(7)
    ]
    texts = [*cluster, *chain, *(generate_text(seed, 60) for seed in range(20))]
    rng.shuffle(texts)
    expected = brute_force_dedup(list(enumerate(texts)))
    assert (
        rows(
            find_similarity_classes(
                make_corpus(spark, texts), JaccardJoinSettings(block_texts=8)
            )
        )
        == expected
    )
    assert len({class_id for _, class_id, *_ in expected}) == 22


def test_cliques_with_duplicates_and_outliers_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    templates = [
        generate_text("form", 200),
        replace_words(generate_text("form", 200), 30, 60, 90, 120),
        generate_text("other form", 90),
    ]
    variants = [f"{template} number{i}" for template in templates for i in range(30)]
    outliers = [
        replace_words(templates[0], *range(10, 10 + 25 * edits, 25))
        for edits in range(1, 8)
    ]
    texts = [*variants, *variants[::7], *outliers, *outliers[::2]]
    random.Random(4).shuffle(texts)
    result = find_similarity_classes(
        make_corpus(spark, texts), JaccardJoinSettings(block_texts=8)
    )
    assert rows(result) == brute_force_dedup(list(enumerate(texts)))


def test_tile_row_count_scales_linearly_for_templated_texts(spark, monkeypatch):
    tile_row_counts = []
    original_prune = jaccard_join._prune

    def prune_spy(members, hasher):
        tile_row_counts.append(members.count())
        return original_prune(members, hasher)

    monkeypatch.setattr(jaccard_join, "_prune", prune_spy)
    template = generate_text("form", 150)
    settings = JaccardJoinSettings(block_texts=16)
    texts = [
        *(f"{template} number{i}" for i in range(999)),
        replace_words(template, 20, 50, 80),
    ]
    assert rows(find_similarity_classes(make_corpus(spark, texts), settings)) == [
        (i, 0, 999, i == 0) for i in range(1_000)
    ]
    assert tile_row_counts[0] <= settings.bands * len(texts)


def test_sets_near_centre_meet_pairwise_similarity_threshold():
    rng = np.random.default_rng(5)
    centre = np.arange(90)
    changes = [
        (n_removed, n_added) for n_removed in range(12) for n_added in range(14)
    ] * 2
    sets = [
        np.append(rng.permutation(centre)[n_removed:], rng.integers(90, 2**60, n_added))
        for n_removed, n_added in changes
    ]
    assert (
        jaccard_matrix(
            [shingles for shingles in sets if is_near_centre(shingles, centre, 0.8)]
        ).min()
        == 0.8
    )


def test_prunes_candidates_by_posterior_probability():
    similarities = np.linspace(0, 1, 100_001)

    def posterior(matches: int) -> float:
        likelihood = similarities**matches * (1 - similarities) ** (32 - matches)
        return likelihood[similarities >= 0.8].sum() / likelihood.sum()

    min_matches = min_required_matches(32, threshold=0.8, tolerance=1e-3)
    assert posterior(min_matches - 1) < 1e-3 <= posterior(min_matches)

    hasher = BayesianMinHash(
        0.8, bands=32, band_rows=5, values_per_look=32, tolerance=1e-6
    )
    base = generate_text(0, 300)
    texts = [
        base,
        replace_words(base, *range(25, 300, 50)),
        replace_words(base, *range(5, 300, 12)),
    ]
    signatures = [hasher.signature(hash_shingles(text, 5)) for text in texts]
    assert np.argwhere(
        hasher.survivors(signatures, np.tri(3, k=-1, dtype=bool), band=0)
    ).tolist() == [[1, 0]]


def test_shuffled_chain_forms_one_connected_component(table):
    order = random.Random(3).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(order, order[1:], strict=False)] + [
        (42, 41)
    ]
    expected = [(member, 0) for member in range(1, 40)] + [(42, 41)]
    assert (
        rows(find_connected_components(table("member int, peer int", edges)))
        == expected
    )
    adjacency = np.zeros((43, 43), bool)
    adjacency[tuple(zip(*edges, strict=True))] = True
    assert label_components(adjacency | adjacency.T).tolist() == [0] * 40 + [40, 41, 41]


def test_handles_edge_case_rows_and_pair_at_exact_threshold(spark):
    extra_rows = [
        (7, replace_words(LONG_TEXT, 59_000)),
        (8, generate_text("edge", 14)),
        (9, generate_text("edge", 12)),
        (10, generate_text("edge", 10)),
    ]
    docs = make_corpus(spark, EDGE_CASE_ROWS + extra_rows)
    assert rows(find_similarity_classes(docs)) == [
        (None, None, 0, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 3, 0, True),
        (4, 4, 1, True),
        (5, 5, 0, True),
        (6, 6, 0, True),
        (6, 6, 1, False),
        (6, 6, 1, True),
        (7, 4, 1, False),
        (8, 8, 1, True),
        (9, 8, 1, False),
        (10, 10, 0, True),
    ]


@pytest.mark.parametrize("texts", [[], [(1, "twice"), (1, "twice")]])
def test_keeps_at_most_one_row_per_text(spark, texts):
    docs = make_corpus(spark, texts)
    assert rows(deduplicate_by_class(docs)) == rows(docs)[:1]
