"""Find cliques of near-duplicates that are close enough to a common centre to skip pairwise comparison.

If two documents are missing m and m' of a centre's c shingles and have e and e' extra shingles, their intersection
has at least c - m - m' shingles and their union at most c + e + e'. Their Jaccard similarity therefore meets a
threshold if (c - 2m) / (c + 2e) does for both. This holds for any centre, so the choice of centre affects only
performance, never the results.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, xxhash64

from safetylake.llm.documents import DOCUMENT_KEY_TYPE, map_rows
from safetylake.operators.duplicates import deduplicate
from safetylake.operators.lookup import LookupTable, salted_join
from safetylake.session import Scratch

MEMBERS_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, copies long, clique long"
# Maximum number of documents sampled per clique. The centre consists of the shingles found in most of them.
CONSENSUS_SAMPLE_SIZE = 31


def find_clique_candidates(hot_buckets: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign one candidate ``clique`` to each ``document``, given each hot ``bucket`` it is in and its ``load``.

    A group of near-duplicates creates a hot bucket in every band, and each document falls into most of them. A
    document's ``home`` is its largest bucket. Its clique is the most common ``home`` among the documents in that
    bucket, so that the whole group shares one centre.
    """
    largest_bucket = expr("max(struct(load, bucket)).bucket AS home")
    doc_buckets = scratch.store(
        hot_buckets.groupBy("document", "copies").agg(
            largest_bucket, collect_list("bucket").alias("buckets")
        )
    )
    clique_counts = (
        doc_buckets.selectExpr("home AS clique", "explode(buckets) AS home")
        .groupBy("home", "clique")
        .count()
    )
    top_cliques = clique_counts.groupBy("home").agg(
        expr("max(struct(count, clique)).clique AS clique")
    )
    return salted_join(
        doc_buckets.drop("buckets"), top_cliques, ["home"], "document"
    ).drop("home")


def find_clique_members(
    candidates: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Filter the materialised candidates to those whose ``shingles`` are close enough to their clique's centre."""

    def compute_centres(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield {
                "clique": row["clique"],
                "centre": compute_consensus(
                    list(map(_unpack_shingles, row["voters"]))
                ).tobytes(),
            }

    def filter_members(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            row
            for row in rows
            if is_near_centre(
                _unpack_shingles(row["shingles"]),
                _unpack_shingles(row["centre"]),
                threshold,
            )
        )

    with_sample_slot = candidates.selectExpr(
        "*", f"pmod(xxhash64(document), {CONSENSUS_SAMPLE_SIZE}) AS seat"
    )
    sampled = deduplicate(
        with_sample_slot, ["clique", "seat"], [xxhash64("document"), "document"]
    )
    clique_samples = sampled.groupBy("clique").agg(
        collect_list("shingles").alias("voters")
    )
    centres = LookupTable(
        scratch.store(
            map_rows(clique_samples, compute_centres, "clique long, centre binary")
        ),
        ["clique"],
    )
    return map_rows(
        centres.attach(candidates, ["document"], "inner"),
        filter_members,
        MEMBERS_SCHEMA,
    )


def compute_clique_links(members: DataFrame) -> DataFrame:
    """Return each member's ``links`` (row count of its clique's other documents) and ``root`` (minimum document)."""
    totals = members.groupBy("clique").agg(
        F.sum("copies").alias("rows"), F.min("document").alias("root")
    )
    return salted_join(members, totals, ["clique"], "document").selectExpr(
        "document", "rows - copies AS links", "root"
    )


def compute_consensus(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    return shingles[2 * counts > len(shingle_sets)]


def is_near_centre(shingles: np.ndarray, centre: np.ndarray, threshold: float) -> bool:
    shared = len(np.intersect1d(shingles, centre, assume_unique=True))
    missing = len(centre) - shared
    extra = len(shingles) - shared
    return (len(centre) - 2 * missing) / (len(centre) + 2 * extra) >= threshold


def same_clique_mask(cliques: Sequence[int | None]) -> np.ndarray:
    """Return a boolean matrix marking pairs in the same clique. None denotes a document with no clique."""
    code_by_clique = {
        clique: index for index, clique in enumerate(cliques) if clique is not None
    }
    codes = np.array(
        [code_by_clique.get(clique, index) for index, clique in enumerate(cliques)]
    )
    return codes[:, None] == codes


def _unpack_shingles(shingles: bytes) -> np.ndarray:
    return np.frombuffer(shingles, np.uint64)
