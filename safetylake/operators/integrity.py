"""Referential integrity checks. Spark tables may declare foreign keys but never enforce them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, broadcast, col, count_if, isnull, lit

from safetylake.operators.frames import union_all
from safetylake.operators.lookup import fits_broadcast
from safetylake.session import parallel_map, run_in_parallel


@dataclass(frozen=True)
class ForeignKey:
    table: str
    column: str
    parent_table: str
    parent_column: str

    @property
    def parent(self) -> tuple[str, str]:
        return self.parent_table, self.parent_column


def _select_key_values(
    tables: Mapping[str, DataFrame], table: str, column: str
) -> DataFrame:
    return tables[table].select(col(column).alias("_value"))


def _count_large_parent_orphans(
    tables: Mapping[str, DataFrame], keys: Sequence[ForeignKey]
) -> dict[ForeignKey, int]:
    """Count orphan rows for all foreign keys to one parent. Each task emits one row per value, regardless of skew."""
    parent_df = _select_key_values(tables, *keys[0].parent).withColumn(
        "_key", lit(None).cast("int")
    )
    child_dfs = (
        _select_key_values(tables, key.table, key.column).withColumn("_key", lit(i))
        for i, key in enumerate(keys)
    )
    reference_counts = (
        count_if(col("_key") == i).alias(f"_uses_{i}") for i in range(len(keys))
    )
    per_value_df = (
        union_all([parent_df, *child_dfs])
        .groupBy("_value")
        .agg(bool_or(isnull("_key")).alias("_found"), *reference_counts)
    )
    total_exprs = (f"coalesce(sum(_uses_{i}), 0)" for i in range(len(keys)))
    return dict(
        zip(
            keys,
            per_value_df.filter("_value IS NULL OR NOT _found")
            .selectExpr(*total_exprs)
            .first(),
            strict=True,
        )
    )


def count_rows_and_orphans(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> tuple[dict[str, int], dict[ForeignKey, int]]:
    """Count the rows of each child table and the orphans (null or missing from the parent) of each foreign key.

    Foreign keys to small parents are checked in the same pass that counts the child table. A parent that is too
    large to broadcast needs one shuffle of just the key values, shared by all foreign keys that reference it.
    """

    def build_child_counts(name: str) -> DataFrame:
        child_df = tables[name]
        for i, key in enumerate(broadcast_keys[name]):
            parent_df = (
                _select_key_values(tables, *key.parent)
                .distinct()
                .withColumn(f"_found_{i}", lit(True))
            )
            child_df = child_df.withColumn("_value", col(key.column)).join(
                broadcast(parent_df), "_value", "left"
            )
        orphan_aggs = (
            count_if(isnull(f"_found_{i}")) for i in range(len(broadcast_keys[name]))
        )
        return child_df.select(
            lit(name).alias("name"), array(F.count("*"), *orphan_aggs).alias("counts")
        )

    def count_orphans_for_parent(parent: tuple[str, str]) -> dict[ForeignKey, int]:
        return _count_large_parent_orphans(
            tables, [key for key in foreign_keys if key.parent == parent]
        )

    spark = next(iter(tables.values())).sparkSession
    parents = {key.parent for key in foreign_keys}
    can_broadcast = parallel_map(
        spark,
        parents,
        lambda parent: fits_broadcast(_select_key_values(tables, *parent)),
    )
    child_tables = sorted({key.table for key in foreign_keys})
    broadcast_keys = {
        name: [
            key
            for key in foreign_keys
            if key.table == name and can_broadcast[key.parent]
        ]
        for name in child_tables
    }
    counts, large_parent_orphans = run_in_parallel(
        spark,
        lambda: dict(union_all(map(build_child_counts, child_tables)).collect()),
        lambda: parallel_map(
            spark,
            (parent for parent in parents if not can_broadcast[parent]),
            count_orphans_for_parent,
        ),
    )
    small_parent_orphans = {
        key: count
        for name in child_tables
        for key, count in zip(broadcast_keys[name], counts[name][1:], strict=True)
    }
    orphan_counts = {
        key: large_parent_orphans.get(key.parent, small_parent_orphans)[key]
        for key in foreign_keys
    }
    return {name: counts[name][0] for name in child_tables}, orphan_counts
