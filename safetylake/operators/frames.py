"""Utilities for creating, unioning, counting, validating and repartitioning DataFrames."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from safetylake.errors import InvalidInputError
from safetylake.functions.sql import is_in, literal, named_columns
from safetylake.storage import Folder, get_file_size

MAX_COMPACT_FILES = 16
MAX_COMPACT_BYTES = 256 << 20
MAX_SKETCHES = 4_000

_log = logging.getLogger(__name__)


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a local relation from a small number of summary rows. Missing fields are null."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def collect_summary(summary: DataFrame) -> list[dict[str, Any]]:
    """Collect a fixed-size aggregate, such as one row per feature or per class, to the driver as dicts."""
    return [row.asDict() for row in summary.collect()]


def select_or_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` in order, adding any that are missing from ``df`` as null string columns."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"`{name}`" if name in existing_columns else f"string(NULL) AS `{name}`"
            for name in columns
        )
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def stack_levels(
    rows: DataFrame,
    variable_column: str,
    levels: Mapping[str, str],
    keep: Sequence[str],
) -> DataFrame:
    """Unpivot ``levels``, putting each entry's key in ``variable_column`` and its value, as a string, in ``level``.

    Grouping the result computes the same aggregate for many columns in a single scan and shuffle.
    """
    strings_df = rows.select(
        *keep,
        *named_columns(**{key: f"string({level})" for key, level in levels.items()}),
    )
    return strings_df.unpivot(list(keep), None, variable_column, "level")


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of several tables in one job, grouping by table index as it is far cheaper than a string key."""
    tagged_df = union_all(
        df.select(*named_columns(place=literal(i)))
        for i, df in enumerate(tables.values())
    )
    counts = dict(tagged_df.groupBy("place").count().collect())
    return {name: counts.get(i, 0) for i, name in enumerate(tables)}


def require_columns(df: DataFrame, columns: Iterable[str], subject: str) -> None:
    existing_columns = set(df.columns)
    if missing := [name for name in columns if name not in existing_columns]:
        raise InvalidInputError(f"{subject} lacks the columns {', '.join(missing)}")


def require_non_empty(df: DataFrame, subject: str) -> DataFrame:
    if df.isEmpty():
        raise InvalidInputError(f"{subject} has no rows")
    return df


def require_unique(df: DataFrame, keys: Sequence[str], subject: str) -> None:
    if (
        duplicate_key := df.groupBy(*keys)
        .count()
        .where("count > 1")
        .drop("count")
        .first()
    ):
        raise InvalidInputError(
            f"{subject} has more than one row for {duplicate_key.asDict()}"
        )


def collect_expected_groups(
    summary: DataFrame, key: str, expected: Sequence[str], fill: int | None = None
) -> DataFrame:
    """Eagerly collect only the expected groups of an aggregate. Missing groups get ``fill``, or raise if it is None."""
    rows_by_key = {
        row[key]: row for row in collect_summary(summary.where(is_in(key, expected)))
    }
    missing = [name for name in expected if name not in rows_by_key]
    if missing and fill is None:
        raise InvalidInputError(f"there are no rows for {key} {', '.join(missing)}")
    rows_by_key |= {
        name: dict.fromkeys(summary.columns, fill) | {key: name} for name in missing
    }
    return create_local_df(
        summary.sparkSession, (rows_by_key[name] for name in expected), summary.schema
    )


def write_skipped_report(
    skipped_df: DataFrame, folder: Folder, description: str
) -> None:
    """Write a report of skipped input and log a warning if it is not empty."""
    if count := folder.write_table(skipped_df).count():
        _log.warning("%d %s; see %s", count, description, folder.path)


def repartition_small_input(df: DataFrame, *by: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work, such as parsing or scoring.

    A few small, highly compressed files would otherwise yield only a few tasks. Other inputs are returned
    unchanged, so large inputs are never shuffled. ``by`` names high-cardinality columns to partition on.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    files = [] if df.isStreaming else df.inputFiles()
    is_small = 0 < len(files) < min(parallelism, MAX_COMPACT_FILES) and (
        sum(get_file_size(spark, file) for file in files) <= MAX_COMPACT_BYTES
    )
    return df.repartition(parallelism, *by) if is_small else df


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a join side that grows with the data.

    Spark's size estimate is based on compressed bytes and can be far too low.
    """
    return df.hint("merge")


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Cap the partition count of a very large scan to limit the number of sketches to merge."""
    return df.coalesce(MAX_SKETCHES)
