"""Multi-column quantiles, computed exactly from a distributed histogram or approximated in a single pass."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from safetylake.functions.numbers import ratio_or_zero
from safetylake.functions.sql import (
    add_columns,
    literal,
    literal_array,
    named_columns,
    explode_structs,
    struct,
)
from safetylake.operators.frames import (
    coalesce_for_sketches,
    create_local_df,
    collect_summary,
)
from safetylake.operators.ordering import running_total
from safetylake.session import checkpoint

_SLICES = 4096
# Merging sketches increases their error, so accuracy is scaled by this factor to stay within the allowed error.
_SKETCH_HEADROOM = 4


def histogram(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (feature, value, frequency) for each distinct value of each column, including null, in one scan."""
    doubles_df = rows.select(
        *named_columns(**{name: f"double({name})" for name in columns})
    )
    unpivoted_df = doubles_df.unpivot([], list(columns), "feature", "value")
    return unpivoted_df.groupBy("feature", "value").agg(
        *named_columns(frequency="count(*)")
    )


def _covers_percentile_rank(position_hundredths: str) -> str:
    """Build a predicate: the ``frequency`` ranks starting at ``below`` include the position's floor or ceiling."""
    return f"({position_hundredths} > (below - 1) * 100 AND {position_hundredths} < (below + frequency) * 100)"


class Distribution:
    """The value distributions of several columns, stored as a distributed frequency table.

    Spark's exact ``percentile`` holds all distinct values of a column in one task's memory. This class sorts only
    the values near a requested percentile, and aggregates only the two that bracket it.

    ``summary`` has one row per feature: row_count, value_count (excluding nulls), min_value, max_value, mean_value.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str]) -> None:
        self._histogram = checkpoint(histogram(rows, columns))
        value_count = "sum(IF(value IS NULL, 0, frequency))"
        per_feature_df = self._histogram.groupBy("feature").agg(
            *named_columns(
                row_count="sum(frequency)",
                value_count=value_count,
                min_value="min(value)",
                max_value="max(value)",
                mean_value=f"try_divide(sum(value * frequency), {value_count})",
            )
        )
        self.summary = create_local_df(
            rows.sparkSession, collect_summary(per_feature_df), per_feature_df.schema
        )

    def _ranked_near(self, percents: Sequence[int]) -> DataFrame:
        """Rank each feature's values in the equal-width buckets (``slice``) that contain a requested percentile.

        ``below`` is the count of smaller values. If outliers push most values into one bucket, little is
        pruned, but the ranking is still distributed.
        """
        # Halve before subtracting to avoid floating-point overflow.
        normalized_value = ratio_or_zero(
            "value / 2 - min_value / 2", "max_value / 2 - min_value / 2"
        )
        values_df = self._histogram.filter("value IS NOT NULL").join(
            broadcast(self.summary), "feature"
        )
        bucketed_df = values_df.selectExpr(
            "feature",
            "value",
            "frequency",
            f"floor({normalized_value} * {_SLICES}) AS slice",
        )
        bucket_counts_df = add_columns(
            bucketed_df.groupBy("feature", "slice").agg(
                *named_columns(frequency="sum(frequency)")
            ),
            below="sum(frequency) OVER (PARTITION BY feature ORDER BY slice) - frequency",
            value_count="sum(frequency) OVER (PARTITION BY feature)",
        )
        target_buckets_df = bucket_counts_df.filter(
            f"exists({literal_array(percents)}, p -> {_covers_percentile_rank('(value_count - 1) * p')})"
        )
        bucket_offsets_df = target_buckets_df.selectExpr(
            "feature", "slice", "value_count", "below AS below_slice"
        )
        # Safe to broadcast: each feature has at most two buckets per percentile.
        candidates_df = bucketed_df.join(
            broadcast(bucket_offsets_df), ["feature", "slice"]
        )
        ranked_df = running_total(
            candidates_df,
            "frequency",
            "within_slice",
            ["value"],
            within=["feature", "slice"],
        )
        return add_columns(ranked_df, below="below_slice + within_slice - frequency")

    def percentiles(self, percents: Sequence[int]) -> DataFrame:
        """Return exact percentiles as (feature, percent, value, values_below) for features with non-null values.

        A percentile is linearly interpolated at position ``(n - 1) * percent / 100`` of the n sorted values.
        Positions are represented as integer hundredths to avoid floating-point rounding errors.
        """
        candidates_df = self._ranked_near(percents).selectExpr(
            "*", f"explode({literal_array(percents)}) AS percent"
        )
        neighbours_df = add_columns(
            candidates_df, hundredths="(value_count - 1) * percent"
        ).filter(_covers_percentile_rank("hundredths"))
        bounds_df = neighbours_df.groupBy("feature", "percent", "hundredths").agg(
            *named_columns(
                low="min(value)",
                high="max(value)",
                below_low="min(below)",
                below_high="max(below)",
            )
        )
        interpolated_df = add_columns(
            bounds_df,
            value="IF(low = high, low, low + (high - low) * (hundredths % 100 / 100))",
        )
        return interpolated_df.select(
            "feature",
            "percent",
            "value",
            *named_columns(values_below="IF(value > low, below_high, below_low)"),
        )


def estimate_percentiles(
    rows: DataFrame, columns: Sequence[str], percents: Sequence[int], rank_error: float
) -> DataFrame:
    """Return approximate percentiles as (feature, percent, value_count, value) in one scan, without shuffling values.

    The rank error of each estimate is at most ``rank_error`` times the number of values.
    """
    probabilities = literal_array(percent / 100 for percent in percents)
    accuracy = math.ceil(_SKETCH_HEADROOM / rank_error)
    sketch_exprs = {
        name: struct(
            feature=literal(name),
            value_count=f"count({name})",
            estimates=f"percentile_approx(double({name}), {probabilities}, {accuracy})",
        )
        for name in columns
    }
    per_feature_df = (
        coalesce_for_sketches(rows.select(*columns))
        .agg(*named_columns(**sketch_exprs))
        .selectExpr(explode_structs(columns))
    )
    per_percentile_df = per_feature_df.selectExpr(
        "*", f"posexplode({literal_array(percents)}) AS (slot, percent)"
    )
    return per_percentile_df.select(
        "feature", "percent", "value_count", *named_columns(value="estimates[slot]")
    )
