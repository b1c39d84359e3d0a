"""Detect benchmark contamination in documents using only DataFrame functions.

Sliding windows of each item's size are fingerprinted with SimHash. A multi-index Hamming search returns every item
within the radius as a candidate, and candidates are verified by exact weighted Jaccard similarity of the shingles.

Shingles are IDF-weighted across items so that common phrasing contributes little. Out-of-vocabulary shingles get
the maximum weight and are excluded from fingerprints, so a window can reach similarity t only if at least a fraction
t of its shingles is in the benchmark vocabulary. Windows below this bound are pruned before fingerprinting, which
loses no matches and allows a single corpus scan without shuffling text. Identical passages are searched only once.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    least,
    lit,
    log1p,
    md5,
    min_by,
    size,
    struct,
    to_json,
    unhex,
)

from safetylake.functions.sql import literal, literal_array, named_columns
from safetylake.llm.documents import (
    document_key,
    to_keyed_rows,
    to_keyed_words,
    words_column,
)
from safetylake.llm.simhash import HammingIndex, simhash
from safetylake.operators.frames import disable_broadcast, union_all
from safetylake.operators.lookup import LookupTable, salted_join
from safetylake.session import materialize

# Blocked Bloom filter with at most 2 ** 20 64-bit cells. Each shingle sets three bits in a single cell.
_BLOOM_CELL = "shingle & 1048575 AS cell"
_BLOOM_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))" for shift in (20, 26, 32)
)
# Weights are scaled to integers so that sums are exact regardless of aggregation order.
_WEIGHT_SCALE = 1_000


@dataclass(frozen=True)
class DecontaminationSettings:
    """Settings for the contamination search.

    A verbatim match has Hamming distance 0 and is always found. A window exactly at the threshold has an expected
    distance of 7 to 10 bits from its item, and falls within the default radius with over 99% probability.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 17
    blocks: int = 6


def _explode_shingles(texts: DataFrame, width: int, *keys: str) -> DataFrame:
    """Explode ``words`` into one row per hashed ``shingle`` of ``width`` words, with its start position in ``at``."""
    shifted = (
        f"slice(words, {offset + 1}, greatest(size(words) - {width - 1}, 0))"
        for offset in range(width)
    )
    ngrams = texts.selectExpr(
        *keys, f"posexplode(arrays_zip({', '.join(shifted)})) AS (at, run)"
    )
    return ngrams.selectExpr(
        *keys, f"{width} AS width", "at", "xxhash64(run) AS shingle"
    )


class Benchmark:
    """A search index over benchmark items (``item_id``, ``text``), built once and reusable across corpora.

    Matching ignores case and punctuation. Items shorter than a shingle must match verbatim, and items with null
    text or no words never match. Item ids may be null or non-unique; duplicate items are counted once.
    """

    def __init__(
        self,
        items: DataFrame,
        settings: DecontaminationSettings = DecontaminationSettings(),
    ) -> None:
        self._settings = settings
        distinct_items = (
            items.select("item_id", words_column()).filter("size(words) > 0").distinct()
        )
        tokenized = materialize(
            distinct_items.selectExpr(
                "struct(item_id, xxhash64(words) AS words_hash) AS item",
                f"least(size(words), {settings.shingle_words}) AS width",
                f"greatest(size(words) - {settings.shingle_words} + 1, 1) AS size",
                "words",
            )
        )
        # Safe to collect: the number of (width, size) pairs is bounded by the longest item's word count.
        shapes = tokenized.select("width", "size").distinct().collect() or [
            (settings.shingle_words, 1)
        ]
        self._widths, self._sizes = (
            sorted(set(values)) for values in zip(*shapes, strict=True)
        )

        by_width = {
            width: tokenized.filter(f"width = {width}") for width in self._widths
        }
        shingles = union_all(
            _explode_shingles(texts, width, "item", "size")
            for width, texts in by_width.items()
        )
        counts = shingles.groupBy("item", "width", "size", "shingle").count()
        n_items = tokenized.count()
        self._greatest_weight = math.ceil(_WEIGHT_SCALE * math.log1p(n_items))
        idf = least(
            ceil(_WEIGHT_SCALE * log1p(n_items / count("*"))),
            lit(self._greatest_weight),
        )
        vocabulary = materialize(counts.groupBy("shingle").agg(idf.alias("weight")))
        self._vocabulary = LookupTable(vocabulary, ["shingle"])
        self._filter = vocabulary.groupBy(expr(_BLOOM_CELL)).agg(
            expr(f"bit_or({_BLOOM_MASK}) AS bits")
        )

        weights = materialize(
            self._vocabulary.attach(counts, ["item"]).withColumn(
                "mass", expr("count * weight")
            )
        )
        self._item_shingles = LookupTable(
            weights.selectExpr("item", "shingle", "mass AS in_item"),
            ["item", "shingle"],
        )
        aggregations = [
            simhash("shingle", "mass").alias("fingerprint"),
            F.sum("mass").alias("item_mass"),
        ]
        fingerprints = weights.groupBy("item", "width", "size").agg(*aggregations)
        self._index = HammingIndex(
            fingerprints, ["width", "size"], settings.radius, settings.blocks
        )

    def matches(self, docs: DataFrame) -> DataFrame:
        """Return the most similar window for each matching pair of benchmark item and document passage.

        Output columns are the ``document`` key, ``item_id``, the window's ``first_word`` (0-based) and ``n_words``,
        the Hamming ``distance`` and ``similarity``. Null and empty texts never match. Duplicate rows count once.
        """
        occurrences = materialize(self._passages(self._known_shingles(docs)))
        passages = materialize(
            occurrences.select("passage", "width", "hits").dropDuplicates(["passage"])
        )
        candidates = self._index.near(self._windows(passages))
        verified = self._verify(candidates, passages)
        matched = salted_join(
            occurrences.select("document", "passage", "offset"),
            verified,
            ["passage"],
            "document",
        )
        return matched.selectExpr(
            "document",
            "item.item_id",
            "offset + origin AS first_word",
            "n_words",
            "distance",
            "similarity",
        )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``contaminated`` flag, ``n_matches`` and the best match, if any, for each input row."""
        columns = ["item_id", "first_word", "n_words", "distance", "similarity"]
        best_match = min_by(
            struct(*columns), struct(-col("similarity"), "first_word", "item_id")
        )
        summary = (
            self.matches(docs)
            .groupBy("document")
            .agg(count("*").alias("n"), best_match.alias("best"))
        )
        rows = LookupTable(materialize(summary), ["document"]).attach(
            docs.select(document_key()), ["document"]
        )
        return rows.selectExpr(
            "document.doc_id",
            "n IS NOT NULL AS contaminated",
            "nvl(n, 0) AS n_matches",
            "best.*",
        )

    def remove_from(self, docs: DataFrame) -> DataFrame:
        """Drop rows that match a benchmark item, preserving all input columns."""
        contaminated = LookupTable(
            materialize(self.matches(docs).select("document").distinct()), ["document"]
        )
        return contaminated.attach(
            to_keyed_rows(docs), ["document"], "left_anti"
        ).select("row.*")

    def _known_shingles(self, docs: DataFrame) -> DataFrame:
        """Return occurrences of in-vocabulary shingles. The Bloom filter keeps any shuffle in the join small."""
        shingles = union_all(
            _explode_shingles(to_keyed_words(docs), width, "document")
            for width in self._widths
        )
        probed = shingles.selectExpr("*", _BLOOM_CELL).join(
            broadcast(self._filter), "cell"
        )
        candidates = probed.filter(f"(~bits & ({_BLOOM_MASK})) = 0").drop(
            "cell", "bits"
        )
        return self._vocabulary.attach(candidates, ["document", "at"], "inner")

    def _passages(self, shingles: DataFrame) -> DataFrame:
        """Split in-vocabulary shingles at gaps no matching window can span, and key each passage by content hash."""
        threshold = self._settings.threshold
        max_gap = math.ceil((1 - threshold) * self._sizes[-1]) + 1
        hits = expr("sort_array(collect_set(struct(at, shingle, weight))) AS hits")
        splits = f"filter(sequence(0, size(hits)), i -> nvl(get(hits, i).at - get(hits, i - 1).at > {max_gap}, true))"
        df = (
            shingles.groupBy("document", "width")
            .agg(hits)
            .withColumn("cuts", expr(f"explode(array({splits}))"))
        )
        runs = "transform(slice(cuts, 2, size(cuts)), (stop, i) -> slice(hits, cuts[i] + 1, stop - cuts[i]))"
        eligible_runs = df.selectExpr(
            "document", "width", f"explode({runs}) AS run"
        ).filter(size("run") / self._sizes[0] >= threshold)
        relative_hits = "transform(run, hit -> struct(hit.at - run[0].at AS at, hit.shingle, hit.weight)) AS hits"
        passages = eligible_runs.selectExpr(
            "document", "width", "run[0].at AS offset", relative_hits
        )
        return passages.withColumn("passage", unhex(md5(to_json("hits"))))

    def _windows(self, passages: DataFrame) -> DataFrame:
        """Fingerprint each item-sized window that starts at an in-vocabulary shingle and meets the coverage bound.

        Running sums from each start position produce the fingerprints for all sizes in one pass. Other windows can
        be skipped: a window is never more similar than the one starting at its first in-vocabulary shingle.
        """
        starts = passages.selectExpr("*", "explode(sequence(1, size(hits))) AS first")
        lookahead = f"posexplode(slice(hits, first, {self._sizes[-1]})) AS (step, hit)"
        steps = starts.selectExpr(
            "passage", "width", "first", "hits[first - 1].at AS origin", lookahead
        )
        spec = "PARTITION BY passage, first ORDER BY step"
        prefixes = steps.select(
            "passage",
            "width",
            "first",
            "origin",
            expr("step + 1 AS known"),
            expr("hit.at - origin AS reach"),
            expr(
                f"lead(hit.at - origin, 1, {self._sizes[-1]}) OVER ({spec}) AS next_reach"
            ),
            simhash(
                "hit.shingle", "hit.weight", f"OVER ({spec} ROWS UNBOUNDED PRECEDING)"
            ).alias("fingerprint"),
        )
        is_valid = f"reach < size AND size <= next_reach AND known / size >= {literal(self._settings.threshold)}"
        windows = prefixes.selectExpr(
            "*",
            f"explode(filter({literal_array(self._sizes)}, size -> {is_valid})) AS size",
        )
        return windows.drop("reach", "next_reach")

    def _verify(self, candidates: DataFrame, passages: DataFrame) -> DataFrame:
        """Return the best window per passage and item whose weighted Jaccard similarity meets the threshold."""
        keys = [
            "passage",
            "item",
            "item_mass",
            "width",
            "size",
            "origin",
            "known",
            "distance",
        ]
        with_hits = candidates.join(
            disable_broadcast(passages.select("passage", "hits")), "passage"
        )
        window_hits = with_hits.selectExpr(*keys, "inline(slice(hits, first, known))")
        weights = window_hits.groupBy(*keys, "shingle").agg(
            F.sum("weight").alias("in_window")
        )
        grouped = self._item_shingles.attach(weights, ["passage", "origin"]).groupBy(
            *keys
        )
        sums = grouped.agg(
            *named_columns(
                shared="sum(least(in_window, nvl(in_item, 0)))", mass="sum(in_window)"
            )
        )
        union_weight = (
            f"item_mass + mass + (size - known) * {self._greatest_weight}L - shared"
        )
        scored = sums.selectExpr(
            "*",
            f"shared / ({union_weight}) AS similarity",
            "size + width - 1 AS n_words",
        )
        best_window = expr(
            "min_by(struct(origin, n_words, distance, similarity), struct(-similarity, origin))"
        )
        matched = scored.filter(col("similarity") >= self._settings.threshold)
        return (
            matched.groupBy("passage", "item")
            .agg(best_window.alias("best"))
            .select("passage", "item", "best.*")
        )
