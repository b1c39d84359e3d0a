"""Running totals and consecutive row numbers over data that may be too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from safetylake.session import checkpoint

MAX_ROWS_IN_ONE_TASK = 200_000


def _cumulative_sum(
    weight: str, within: Sequence[str], order: Sequence[str | Column]
) -> Column:
    window = (
        Window.partitionBy(*within)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(expr(weight)).over(window)


def running_total(
    rows: DataFrame,
    weight: str,
    output_column: str,
    order: Sequence[str | Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_column`` with the inclusive cumulative sum of ``weight``, per group of non-null ``within`` keys.

    The input is counted first. Small inputs use a plain window function, and larger ones are range-partitioned.
    """
    rows = checkpoint(rows)
    if rows.count() <= MAX_ROWS_IN_ONE_TASK:
        return rows.withColumn(output_column, _cumulative_sum(weight, within, order))
    return range_partitioned_running_total(rows, weight, output_column, order, within)


def range_partitioned_running_total(
    rows: DataFrame,
    weight: str,
    output_column: str,
    order: Sequence[str | Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute ``running_total`` for an input that is known to grow with the data.

    Range partitions are summed in parallel, each offset by the total of the preceding partitions. The
    partitions are checkpointed first, so that a retried task cannot see different range boundaries.
    """
    partitioned_df = checkpoint(
        rows.repartitionByRange(*within, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_keys = [*within, "_range"]
    totals_df = partitioned_df.groupBy(*partition_keys).agg(
        F.sum(expr(weight)).alias("_total")
    )
    offsets_df = totals_df.select(
        *partition_keys,
        (_cumulative_sum("_total", within, ["_range"]) - col("_total")).alias("_start"),
    )
    total = col("_start") + _cumulative_sum(weight, partition_keys, order)
    return partitioned_df.join(offsets_df, partition_keys).select(
        *rows.columns, total.alias(output_column)
    )


def add_row_numbers(
    rows: DataFrame,
    output_column: str,
    order: Sequence[str | Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_column`` with consecutive row numbers in the given order, starting at 1 in each group."""
    return running_total(rows, "1", output_column, order, within).withColumn(
        output_column, col(output_column).cast("int")
    )
