"""PII detection using validated regex patterns and a document-level skip-chain CRF.

A name often appears once with a clear cue ("Dr. Lindqvist") and later without it. Skip edges link these mentions,
and loopy belief propagation labels them consistently. The same mechanism propagates the label of a validated phone
or card number to its truncated or reformatted mentions.
"""

import re
from collections.abc import Sequence
from importlib import resources
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame

from safetylake.llm.crf import Crf
from safetylake.llm.documents import apply_text_udf, id_column
from safetylake.llm.pii_patterns import KINDS, find_pattern_spans
from safetylake.llm.skip_chain import N_EDGE_TYPES, N_FEATURES, TOKEN, SkipChain

LABELS = ("none", "name", "phone", "card", "id")
# Most capitalized words are not names, so a probability just above 0.5 is not enough.
MIN_CONFIDENCE = 0.7

_KIND_ORDER = (*KINDS, "name", "id")
_ENTITY = re.compile(rf"\[({'|'.join(LABELS[1:])}) ([^\]]+)\]")
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, validated: boolean, confidence: double>>"


def load_seed_examples() -> list[str]:
    lines = (
        resources.files(__package__)
        .joinpath("pii_examples.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    return [line for line in lines if not line.startswith("#")]


def fit_pii_model(examples: Sequence[str] | None = None) -> Crf:
    """Train the CRF on examples annotated like ``[name Ada Byron]``. Defaults to ``load_seed_examples()``."""
    texts, labels = zip(
        *map(_parse_annotated_example, examples or load_seed_examples()), strict=True
    )
    chain = SkipChain(texts)
    node_labels = [
        labels[text_idx][token_idx]
        for text_idx, token_idx in zip(chain.texts, chain.places, strict=True)
    ]
    return Crf.fit(
        chain.graph, np.eye(len(LABELS))[:, node_labels], N_FEATURES, N_EDGE_TYPES
    )


def _parse_annotated_example(example: str) -> tuple[str, list[int]]:
    """Return the text with annotations stripped, and the label of each token."""
    text = _ENTITY.sub(r"\2", example)
    char_labels = np.zeros(len(text), int)
    n_removed_chars = 0
    for entity in _ENTITY.finditer(example):
        start = entity.start() - n_removed_chars
        char_labels[start : start + len(entity[2])] = LABELS.index(entity[1])
        n_removed_chars += len(entity[0]) - len(entity[2])
    return text, [char_labels[token.start()] for token in TOKEN.finditer(text)]


def find_pii_spans(texts: Sequence[str], model: Crf) -> list[list[dict]]:
    """Return the PII spans in each text, sorted by start offset and kind."""
    spans = [
        [_make_span(*match, True, 1.0) for match in find_pattern_spans(text)]
        for text in texts
    ]
    chain = SkipChain(texts)
    marginals = model.marginals(chain.graph)
    labels = np.where(
        marginals.max(axis=0) >= MIN_CONFIDENCE, marginals.argmax(axis=0), 0
    )
    for text_idx, nodes in groupby(np.flatnonzero(labels), chain.texts.__getitem__):
        predictions = [
            (chain.places[node], LABELS[labels[node]], marginals[labels[node], node])
            for node in nodes
        ]
        spans[text_idx] += _inferred_spans(
            texts[text_idx], predictions, spans[text_idx]
        )
    return [
        sorted(
            text_spans,
            key=lambda span: (span["start"], _KIND_ORDER.index(span["kind"])),
        )
        for text_spans in spans
    ]


def _make_span(
    kind: str, start: int, end: int, validated: bool, confidence: float
) -> dict:
    return {
        "kind": kind,
        "start": start,
        "end": end,
        "validated": validated,
        "confidence": float(confidence),
    }


def _inferred_spans(
    text: str, predictions: list[tuple[int, str, float]], validated_spans: list[dict]
) -> list[dict]:
    """Build spans from predicted tokens outside the validated spans, merging same-label tokens one space apart."""
    token_spans = [token.span() for token in TOKEN.finditer(text)]
    validated_mask = np.zeros(len(text), bool)
    for span in validated_spans:
        validated_mask[span["start"] : span["end"]] = True
    spans: list[dict] = []
    for token_idx, kind, confidence in predictions:
        start, end = token_spans[token_idx]
        if validated_mask[start:end].any():
            continue
        if (
            spans
            and spans[-1]["kind"] == kind
            and spans[-1]["end"] == start - 1
            and text[start - 1] == " "
        ):
            spans[-1] = _make_span(
                kind,
                spans[-1]["start"],
                end,
                False,
                min(confidence, spans[-1]["confidence"]),
            )
        else:
            spans.append(_make_span(kind, start, end, False, confidence))
    return spans


def detect_pii(docs: DataFrame, model: Crf) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` for each row, in one pass without a shuffle.

    A span has a ``kind``, ``start`` and ``end`` in code points, and a ``confidence``. Pattern matches (email, ip,
    card, phone) are marked ``validated``; other spans (name, phone, card, id) are model predictions and never overlap
    a validated span. Null and empty texts have no spans. Rows with null or duplicate ids are preserved.
    """
    return docs.select(
        id_column(),
        apply_text_udf(lambda texts: find_pii_spans(texts, model), _SPANS_TYPE).alias(
            "spans"
        ),
    )
