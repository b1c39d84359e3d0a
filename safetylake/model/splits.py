"""Chronological splits of the labelled table, so a model is always evaluated on collisions after its training period."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from safetylake.domain import RAW_FEATURES, SEVERITIES
from safetylake.errors import InvalidInputError
from safetylake.functions.numbers import round_half_even
from safetylake.functions.sql import add_columns, literal, map_lookup, named_columns
from safetylake.operators.frames import collect_expected_groups, require_columns

TRAIN, VALID, TEST = "train", "valid", "test"
HELD_OUT_SPLITS = (VALID, TEST)


@dataclass(frozen=True)
class TimeWindows:
    """Boundaries of the contiguous training, validation and test windows."""

    valid_from: datetime = datetime(2024, 7, 1)
    test_from: datetime = datetime(2024, 10, 1)

    def __post_init__(self) -> None:
        if self.valid_from >= self.test_from:
            raise InvalidInputError(
                "the validation window must start before the test window"
            )

    def with_split(self, df: DataFrame) -> DataFrame:
        split_expr = f"""CASE
            WHEN collision_datetime < {literal(self.valid_from)} THEN '{TRAIN}'
            WHEN collision_datetime < {literal(self.test_from)} THEN '{VALID}'
            WHEN collision_datetime IS NOT NULL THEN '{TEST}' END"""
        return add_columns(df, split=split_expr)

    def train_rows(self, df: DataFrame) -> DataFrame:
        return df.filter(f"collision_datetime < {literal(self.valid_from)}")

    def held_out_rows(self, df: DataFrame) -> DataFrame:
        """Return the validation and test rows with a ``split`` column."""
        return self.with_split(
            df.filter(f"collision_datetime >= {literal(self.valid_from)}")
        )

    def test_rows(self, df: DataFrame) -> DataFrame:
        return df.filter(f"collision_datetime >= {literal(self.test_from)}")


DEFAULT_WINDOWS = TimeWindows()
# Monitoring covers collisions after the start of the last validation day.
RECENT_AFTER = datetime(2024, 9, 30)


def filter_rows_after(df: DataFrame, cutoff: datetime) -> DataFrame:
    return df.filter(f"collision_datetime > {literal(cutoff)}")


def describe_splits(df: DataFrame, windows: TimeWindows = DEFAULT_WINDOWS) -> DataFrame:
    """Return each split's row count, time range and class distribution. Raise if the table is invalid for training."""
    required_cols = ("collision_index", "collision_datetime", *RAW_FEATURES, "severity")
    require_columns(df, required_cols, "the labelled table")
    proportions = {
        f"share_{name.lower()}": round_half_even(
            f"count_if(severity = {code}) / count(*)", 4
        )
        for code, name in enumerate(SEVERITIES, start=1)
    }
    time_range = {
        "first_time": "min(collision_datetime)",
        "last_time": "max(collision_datetime)",
    }
    summary_df = (
        windows.with_split(df)
        .groupBy("split")
        .agg(*named_columns(row_count="count(*)", **time_range, **proportions))
    )
    return collect_expected_groups(summary_df, "split", (TRAIN, VALID, TEST))


def with_class_weights(train_df: DataFrame, power: float = 1.0) -> DataFrame:
    """Add ``label`` (0 to 2) and a ``weight`` that gives every observed class the same total weight.

    A ``power`` below 1 only partially balances the classes.
    """
    labelled_df = add_columns(train_df, label="severity - 1")
    counts = dict(labelled_df.groupBy("label").count().take(len(SEVERITIES) + 1))
    if not counts.keys() <= set(range(len(SEVERITIES))):
        raise InvalidInputError("every training row needs a severity of 1, 2 or 3")
    weights = {
        label: (sum(counts.values()) / (len(counts) * count)) ** power
        for label, count in counts.items()
    }
    return add_columns(labelled_df, weight=f"double({map_lookup('label', weights)})")
