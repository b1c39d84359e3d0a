"""Skew-resistant deduplication and duplicate flagging that never shuffle all rows of a key to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, row_number, struct

from safetylake.operators.lookup import LookupTable
from safetylake.session import checkpoint


def deduplicate(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key in the given order. Null keys are treated as equal.

    Spark also applies the rank limit before the shuffle, so each task emits at most one row per key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def flag_duplicates(
    df: DataFrame, keys: Sequence[str], id_column: str, flag_column: str
) -> DataFrame:
    """Keep all rows and add ``flag_column``, true where a row with a smaller ``id_column`` has the same key.

    Duplicate keys are found by a partially aggregated shuffle on the key columns, and only those keys are joined
    back. Full rows are therefore shuffled only if there are very many duplicate keys. Null keys are treated as equal.
    """
    keyed_df = df.withColumn("_key", struct(*keys))
    key_stats_df = keyed_df.groupBy("_key").agg(
        F.min(id_column).alias("_first"), count("*").alias("_rows")
    )
    duplicate_lookup = LookupTable(
        checkpoint(key_stats_df.filter("_rows > 1").drop("_rows")), ["_key"]
    )
    is_duplicate = coalesce(col(id_column) > col("_first"), lit(False))
    return (
        duplicate_lookup.attach(keyed_df, [id_column])
        .withColumn(flag_column, is_duplicate)
        .drop("_key", "_first")
    )
