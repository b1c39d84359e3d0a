"""Incremental exact deduplication against a persistent index of previously ingested texts."""

import hashlib
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    when,
)

from safetylake.functions.sql import literal
from safetylake.llm.documents import id_column, text_column
from safetylake.operators.frames import disable_broadcast
from safetylake.operators.lookup import salted_join
from safetylake.session import Scratch, materialize, get_shuffle_partitions
from safetylake.storage import Folder

_LAYOUT_FILE = "layout.json"
_QUANTILE_ERROR = 0.01


class DigestIndex:
    """An index with one row per distinct text: its SHA-256 ``digest``, canonical ``keep_id`` and source ``batch``.

    The index is a Parquet table bucketed and sorted by digest, so new data can be sort-merge joined without
    shuffling the index. All state is stored in ``folder``, so any session can reopen it.
    ``buckets`` is fixed at creation and defaults to the session's number of shuffle partitions.
    Concurrent writers are not supported.
    """

    def __init__(self, folder: Folder, buckets: int | None = None) -> None:
        self._spark = folder.spark
        data_dir = folder / "digests"
        data_dir.create()
        if folder.read_json(_LAYOUT_FILE) is None:
            folder.write_json(
                _LAYOUT_FILE,
                {"buckets": buckets or get_shuffle_partitions(self._spark)},
            )
        self.buckets: int = folder.read_json(_LAYOUT_FILE)["buckets"]
        self._table = (
            "digest_index_" + hashlib.sha256(data_dir.uri.encode()).hexdigest()[:24]
        )
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {literal(data_dir.uri)}"
        )

    def entries(self) -> DataFrame:
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, texts: DataFrame) -> DataFrame:
        """Return the rows of ``texts`` (one per ``digest``) that are not in the index. Each task joins one bucket."""
        bucketed = texts.repartition(self.buckets, "digest")
        return bucketed.join(disable_broadcast(self.entries()), "digest", "left_anti")

    def add(self, docs: DataFrame, batch: str, instalments: int = 1) -> DataFrame:
        """Append new texts from ``docs`` to the index and return a deduplication decision for each row.

        A text indexed by an earlier batch keeps its canonical document. For a new text, the row with the
        largest ``doc_id`` is kept. Output columns are ``doc_id``, ``keep_id``, ``group_size`` (the number of rows
        in this batch with that text), ``kept`` and ``text_sha256``.

        ``instalments`` splits a large batch into descending id ranges that are committed separately, which makes
        each join smaller without changing the result. Retries are idempotent: re-adding a batch under the same
        name appends only the entries a failed run missed and returns the same decisions.

        Texts are compared byte for byte, with null treated as empty. Null ids sort lowest. Duplicate rows are
        all counted and returned, and at most one is kept. Empty input produces empty output.
        """
        digests = docs.select(
            id_column(), unhex(sha2(text_column(), 256)).alias("digest")
        )
        rows = materialize(digests.withColumn("row_no", monotonically_increasing_id()))
        for in_range in _descending_id_ranges(rows, instalments):
            texts = (
                rows.filter(in_range)
                .groupBy("digest")
                .agg(F.max("doc_id").alias("keep_id"))
            )
            # Materialize first, or the optimizer would push the join with a small index below the aggregation.
            with Scratch() as scratch:
                new_entries = self.unseen(scratch.store(texts))
                new_entries.select("digest", "keep_id", lit(batch)).write.insertInto(
                    self._table
                )
        return self._decisions(rows, batch)

    def _decisions(self, rows: DataFrame, batch: str) -> DataFrame:
        max_id_row = F.max(struct("doc_id", "row_no")).alias("best")
        groups = rows.groupBy("digest").agg(count("*").alias("group_size"), max_id_row)
        indexed = groups.repartition(self.buckets, "digest").join(
            disable_broadcast(self.entries()), "digest"
        )
        is_canonical = (col("batch") == batch) & col("keep_id").eqNullSafe(
            col("best.doc_id")
        )
        canonical_row_no = when(is_canonical, col("best.row_no")).alias("keeper")
        decisions = indexed.select("digest", "keep_id", "group_size", canonical_row_no)
        return salted_join(rows, decisions, ["digest"], spread_by="row_no").select(
            "doc_id",
            "keep_id",
            "group_size",
            col("row_no").eqNullSafe(col("keeper")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )


def _descending_id_ranges(df: DataFrame, n_ranges: int) -> list[Column]:
    """Return predicates that split ``df`` into about ``n_ranges`` equal-sized id ranges, descending with nulls last."""
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    bounds = (
        sorted(
            set(df.approxQuantile("doc_id", quantiles, _QUANTILE_ERROR)), reverse=True
        )
        if quantiles
        else []
    )
    predicates = [
        lit(False),
        *(coalesce(col("doc_id") > bound, lit(False)) for bound in bounds),
        lit(True),
    ]
    return [
        above_lower & ~above_upper for above_upper, above_lower in pairwise(predicates)
    ]
