"""Jaccard similarity self-join over word shingles, with Bayesian candidate pruning.

1. Compute a MinHash signature for each text and deduplicate texts with identical shingle sets.
2. Assign texts to buckets by LSH banding. Large buckets are split into blocks, and each pair of blocks forms a
   tile, so a near-duplicate group of any size is distributed across tasks that each hold a bounded part of it.
3. Compare signatures incrementally within each tile. Prune a pair as soon as its posterior probability
   of meeting the threshold falls below the tolerance (BayesLSH-Lite; Satuluri and Parthasarathy, 2012).
4. Recompute shingles only for texts in the remaining candidate pairs, and verify those pairs exactly.
5. Emit per-text link counts and a spanning forest from each tile. The connected components are the classes.

Pairs are never materialized as rows: they exist within a task, and as one bit each between pruning and verification.
Texts in large buckets are first compared with a centre. Pairs of texts close to it are verified in bulk (see
``cliques``) and need no tiles, so the cost stays linear even for a billion documents generated from one template.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    greatest,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
)

from safetylake.llm.cliques import (
    MEMBERS_SCHEMA,
    find_clique_candidates,
    compute_clique_links,
    find_clique_members,
    same_clique_mask,
)
from safetylake.llm.components import label_components, find_connected_components
from safetylake.llm.documents import (
    DOCUMENT_KEY_TYPE,
    document_key,
    to_keyed_rows,
    map_rows,
    text_column,
)
from safetylake.llm.minhash import (
    VALUE_BYTES,
    BayesianMinHash,
    jaccard_matrix,
    hash_shingles,
)
from safetylake.operators.frames import disable_broadcast, create_local_df
from safetylake.operators.lookup import LookupTable, salted_join
from safetylake.session import Scratch, materialize

_DOCUMENT_FIELD = f"document {DOCUMENT_KEY_TYPE}"
_TILE_FIELD = "tile struct<bucket: long, band: int, low: int, high: int>"


@dataclass(frozen=True)
class JaccardJoinSettings:
    """Settings for the Jaccard similarity join.

    With the defaults, a pair exactly at the threshold is missed by LSH banding with probability 3e-6 and pruned with
    probability about 5e-6; at similarity 0.85 both are about 1e-8. Pairs below the threshold are never linked. A block
    holds about ``block_texts`` texts or ``block_shingles`` shingles, which bounds memory without affecting results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    values_per_look: int = 32
    tolerance: float = 1e-6
    block_texts: int = 512
    block_shingles: int = 500_000


def find_similarity_classes(
    docs: DataFrame, join: JaccardJoinSettings = JaccardJoinSettings()
) -> DataFrame:
    """Assign each row of ``docs`` to a class of directly or transitively similar documents.

    ``class_id`` is the minimum ``doc_id`` in the class. ``n_links`` counts the other rows that meet the threshold
    with this row, including exact duplicates. ``kept`` flags one row per class, the one with the minimum id.

    Matching ignores case and punctuation. Texts shorter than a shingle link only to texts with the same words, and
    texts with no words only to identical strings; null text is treated as empty. Null ids sort lowest. Duplicate
    rows are all returned and each counts as a link. Empty input produces empty output.
    """
    return _assign_classes(docs, join).select(
        "document.doc_id", "class_id", "n_links", "kept"
    )


def deduplicate_by_class(
    docs: DataFrame, join: JaccardJoinSettings = JaccardJoinSettings()
) -> DataFrame:
    """Return the canonical row of each similarity class, preserving all input columns."""
    canonical_keys = _assign_classes(docs, join).filter("kept").select("document")
    distinct_docs = to_keyed_rows(docs).dropDuplicates(["document"])
    return distinct_docs.join(
        disable_broadcast(canonical_keys), "document", "left_semi"
    ).select("row.*")


def _assign_classes(docs: DataFrame, join: JaccardJoinSettings) -> DataFrame:
    hasher = BayesianMinHash(
        join.threshold, join.bands, join.band_rows, join.values_per_look, join.tolerance
    )
    corpus = docs.select(document_key(), make_valid_utf8(text_column()).alias("text"))
    sketch_schema = f"{_DOCUMENT_FIELD}, digest binary, size long, signature binary"
    sketches = map_rows(corpus, partial(_compute_sketches, join, hasher), sketch_schema)
    rows = materialize(sketches.withColumn("row_no", monotonically_increasing_id()))
    first_row = F.min(struct("document", "row_no", "size", "signature")).alias("first")
    deduplicated = rows.groupBy("digest").agg(first_row, F.count("*").alias("copies"))
    texts = materialize(deduplicated.select("digest", "first.*", "copies"))

    with Scratch() as scratch:
        hot_buckets = scratch.store(
            _entries(texts, join)
            .groupBy("bucket")
            .agg(_bucket_load(join))
            .filter("load > 1")
        )
        cliques = _find_cliques(texts, hot_buckets, corpus, join, scratch)
        candidates = scratch.store(
            _prune(_assign_tiles(texts, hot_buckets, cliques, join, scratch), hasher)
        )
        links = materialize(
            _verify(candidates, corpus, join, scratch).unionByName(
                compute_clique_links(cliques)
            )
        )

    link_counts = links.groupBy("document").agg(F.sum("links").alias("links"))
    forest = links.filter("root != document").selectExpr(
        "document AS member", "root AS peer"
    )
    classes = find_connected_components(forest).selectExpr("member AS document", "peer")
    with_link_counts = texts.join(disable_broadcast(link_counts), "document", "left")
    assignments = with_link_counts.join(
        disable_broadcast(classes), "document", "left"
    ).selectExpr(
        "digest",
        "coalesce(peer, document).doc_id AS class_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "IF(peer IS NULL, row_no, NULL) AS keeper",
    )
    classified = salted_join(
        rows.select("document", "digest", "row_no"),
        assignments,
        ["digest"],
        spread_by="row_no",
    )
    return classified.selectExpr(
        "document", "class_id", "n_links", "row_no <=> keeper AS kept"
    )


def _compute_sketches(
    join: JaccardJoinSettings, hasher: BayesianMinHash, rows: Iterator[dict]
) -> Iterator[dict]:
    for row in rows:
        shingles = hash_shingles(row.pop("text"), join.shingle_words)
        digest = xxhash.xxh3_128_digest(shingles.tobytes())
        yield row | {
            "digest": digest,
            "size": len(shingles),
            "signature": hasher.signature(shingles),
        }


def _with_shingles(
    targets: DataFrame, corpus: DataFrame, join: JaccardJoinSettings
) -> DataFrame:
    """Add packed ``shingles`` to ``targets``, which must be materialized and have one row per ``document``."""

    def add_shingles(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            shingles = hash_shingles(row.pop("text"), join.shingle_words)
            yield row | {"shingles": shingles.tobytes()}

    with_text = (
        LookupTable(targets, ["document"])
        .attach(corpus, ["document"], "inner")
        .dropDuplicates(["document"])
    )
    return map_rows(
        with_text, add_shingles, f"{targets.schema.toDDL()}, shingles binary"
    )


def _entries(texts: DataFrame, join: JaccardJoinSettings) -> DataFrame:
    """Explode each text into one row per LSH ``band``, replacing its signature with the ``bucket`` hash."""
    band_bytes = join.band_rows * VALUE_BYTES
    bands = texts.selectExpr("*", f"explode(sequence(0, {join.bands - 1})) AS band")
    bucket = f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket"
    return bands.selectExpr("*", bucket).drop("signature")


def _bucket_load(join: JaccardJoinSettings) -> Column:
    """Return an aggregate expression for the size of a group of texts, measured in blocks."""
    return greatest(
        F.count("*") / join.block_texts, F.sum("size") / join.block_shingles
    ).alias("load")


def _find_cliques(
    texts: DataFrame,
    hot_buckets: DataFrame,
    corpus: DataFrame,
    join: JaccardJoinSettings,
    scratch: Scratch,
) -> DataFrame:
    """Return the texts in ``hot_buckets`` (buckets larger than one block) that belong to a ``clique``."""
    if hot_buckets.isEmpty():
        return create_local_df(texts.sparkSession, [], MEMBERS_SCHEMA)
    hot_entries = LookupTable(hot_buckets, ["bucket"]).attach(
        _entries(texts, join), ["document"], "inner"
    )
    shingled = scratch.store(
        _with_shingles(
            scratch.store(find_clique_candidates(hot_entries, scratch)), corpus, join
        )
    )
    return scratch.store(find_clique_members(shingled, join.threshold, scratch))


def _plan_bucket_layout(hot_entries: DataFrame, join: JaccardJoinSettings) -> DataFrame:
    """Return each bucket's largest clique (``main``) and block counts for it (``closed``) and the rest (``open``)."""
    clique_loads = hot_entries.groupBy("bucket", "clique").agg(_bucket_load(join))
    largest_clique = expr(
        "max(IF(clique IS NULL, NULL, struct(load, clique))) AS largest"
    )
    buckets = clique_loads.groupBy("bucket").agg(
        F.sum("load").alias("load"), largest_clique
    )
    return buckets.selectExpr(
        "bucket",
        "largest.clique AS main",
        "int(ceil(nvl(largest.load, 0))) AS closed",
        "int(ceil(load - nvl(largest.load, 0))) AS open",
    )


def _assign_tiles(
    texts: DataFrame,
    hot_buckets: DataFrame,
    cliques: DataFrame,
    join: JaccardJoinSettings,
    scratch: Scratch,
) -> DataFrame:
    """Return each text and its signature once per tile, skipping singleton tiles and pairs of ``closed`` blocks.

    Tiles are assigned using keys only, which avoids replicating signatures for the many texts that share no bucket.
    """
    entries = _entries(
        LookupTable(cliques.drop("copies"), ["document"]).attach(texts, ["document"]),
        join,
    )
    hot_entries = LookupTable(hot_buckets, ["bucket"]).attach(
        entries, ["document"], "left_semi"
    )
    layout = scratch.store(_plan_bucket_layout(hot_entries, join))
    with_layout = (
        LookupTable(layout, ["bucket"])
        .attach(entries, ["document"])
        .fillna({"open": 1, "closed": 0})
        .filter("open > 0")
    )
    block = "IF(clique = main, open + pmod(xxhash64(document), closed), pmod(xxhash64(document), open))"
    other_blocks = (
        "explode(sequence(0, IF(clique = main, open, open + closed) - 1)) AS other"
    )
    tiles = with_layout.selectExpr(
        "*", f"int({block}) AS block", other_blocks
    ).selectExpr(
        "document",
        "clique",
        "block < other AS in_low_block",
        "struct(bucket, band, least(block, other) AS low, greatest(block, other) AS high) AS tile",
    )
    candidates = tiles.withColumn(
        "members", F.count("*").over(Window.partitionBy("tile"))
    ).filter("members > 1")
    return candidates.drop("members").join(
        disable_broadcast(texts.select("document", "copies", "signature")), "document"
    )


def _partition_by_tile(members: DataFrame) -> DataFrame:
    return members.repartition("tile").sortWithinPartitions("tile", "document")


def _iter_tiles(rows: Iterator[dict]) -> Iterator[tuple[dict, list[dict]]]:
    return (
        (tile, list(members)) for tile, members in groupby(rows, itemgetter("tile"))
    )


def _prune(members: DataFrame, hasher: BayesianMinHash) -> DataFrame:
    """Prune candidate pairs and return the members that are still in at least one pair.

    ``partners`` is an adjacency bitmap with one bit per remaining member of the tile, in document key order.
    """

    def prune_tiles(rows: Iterator[dict]) -> Iterator[dict]:
        for tile, texts in _iter_tiles(rows):
            if tile["low"] == tile["high"]:
                eligible = np.tri(len(texts), k=-1, dtype=bool)
            else:
                in_low_block = np.array([text["in_low_block"] for text in texts])
                eligible = in_low_block[:, None] & ~in_low_block
            if any(text["clique"] is not None for text in texts):
                eligible &= ~same_clique_mask([text["clique"] for text in texts])
            pairs = hasher.survivors(
                [text["signature"] for text in texts], eligible, tile["band"]
            )
            pairs = pairs | pairs.T
            paired_indices = np.flatnonzero(pairs.any(axis=1))
            yield from (
                texts[i] | {"partners": np.packbits(pairs[i, paired_indices]).tobytes()}
                for i in paired_indices
            )

    return map_rows(
        _partition_by_tile(members),
        prune_tiles,
        f"{_TILE_FIELD}, {_DOCUMENT_FIELD}, copies long, partners binary",
    )


def _verify(
    candidates: DataFrame,
    corpus: DataFrame,
    join: JaccardJoinSettings,
    scratch: Scratch,
) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity, returning one row per linked text and tile.

    ``links`` is the number of linked rows, and ``root`` is the minimum key in the text's component within the tile.
    """

    def verify_tiles(rows: Iterator[dict]) -> Iterator[dict]:
        for _, texts in _iter_tiles(rows):
            bitmaps = np.stack(
                [np.frombuffer(text["partners"], np.uint8) for text in texts]
            )
            similarities = jaccard_matrix(
                [np.frombuffer(text["shingles"], np.uint64) for text in texts]
            )
            adjacency = np.unpackbits(bitmaps, axis=1, count=len(texts)).astype(
                bool
            ) & (similarities >= join.threshold)
            link_counts = adjacency @ np.array([text["copies"] for text in texts])
            for text, count, root in zip(
                texts, link_counts.tolist(), label_components(adjacency), strict=True
            ):
                if count:
                    yield {
                        "document": text["document"],
                        "links": count,
                        "root": texts[root]["document"],
                    }

    shingles = _with_shingles(
        scratch.store(candidates.select("document").distinct()), corpus, join
    )
    members = candidates.join(disable_broadcast(shingles), "document")
    return map_rows(
        _partition_by_tile(members),
        verify_tiles,
        f"{_DOCUMENT_FIELD}, links long, root {DOCUMENT_KEY_TYPE}",
    )
