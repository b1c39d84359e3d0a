"""Backfill a streaming job with historical data, so that it can resume from its checkpoint on live files."""

from itertools import pairwise

from pyspark.sql import DataFrame

from safetylake.functions.sql import literal_array
from safetylake.operators.frames import coalesce_for_sketches, repartition_small_input
from safetylake.streaming.jobs import StreamJob

DEFAULT_NUM_BATCHES = 3

_QUANTILE_ACCURACY = 100


def split_into_batches(
    df: DataFrame, order_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into at most ``num_batches`` similarly sized, consecutive ranges of the integer ``order_col``."""
    quantiles = literal_array(i / num_batches for i in range(num_batches))
    bounds = (
        coalesce_for_sketches(df)
        .selectExpr(
            f"percentile_approx({order_col}, {quantiles}, {_QUANTILE_ACCURACY})"
        )
        .first()[0]
    )
    predicates = [
        "TRUE",
        *(f"{order_col} >= {bound}" for bound in sorted(set(bounds or ()))[1:]),
        "FALSE",
    ]
    return [
        df.filter(f"{lower} AND NOT {upper}") for lower, upper in pairwise(predicates)
    ]


def backfill(
    job: StreamJob,
    history: DataFrame,
    order_col: str,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay ``history`` in batches, restarting the job from its checkpoint for each, and return the job's output."""
    for batch_df in split_into_batches(history, order_col, deliveries):
        job.deliver(repartition_small_input(batch_df, order_col))
        job.catch_up()
    return job.result()
