"""Preprocessing fitted on the training data before the classifier: median imputation and one-hot encoding."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from safetylake.domain import CATEGORY_FEATURES
from safetylake.functions.sql import (
    add_columns,
    array,
    is_in,
    literal,
    named_columns,
    fill_null,
    position_in,
)
from safetylake.operators.frames import collect_summary
from safetylake.operators.lookup import CodeMapper
from safetylake.operators.ordering import add_row_numbers
from safetylake.operators.quantiles import Distribution
from safetylake.session import checkpoint
from safetylake.storage import Folder

MIN_CATEGORY_ROWS = 30
INFREQUENT = "<infrequent>"


@dataclass(frozen=True)
class MedianImputer:
    """Imputer that fills nulls with each column's exact training median.

    The median is None for a column with no values. ``had_gaps`` lists the columns that had nulls in training.
    """

    medians: Mapping[str, float | None]
    had_gaps: Sequence[str]

    @classmethod
    def fit(cls, distribution: Distribution, columns: Sequence[str]) -> "MedianImputer":
        medians = {
            row["feature"]: row["value"]
            for row in collect_summary(distribution.percentiles([50]))
        }
        cols_with_nulls = {
            row["feature"]
            for row in collect_summary(distribution.summary)
            if row["value_count"] < row["row_count"]
        }
        return cls(
            {name: medians.get(name) for name in columns},
            sorted(cols_with_nulls.intersection(columns)),
        )

    @classmethod
    def load(cls, folder: Folder) -> "MedianImputer":
        return cls(**folder.read_json("medians.json"))

    def save(self, folder: Folder) -> None:
        folder.write_json("medians.json", asdict(self))

    def filled(self) -> dict[str, str]:
        """Return a SQL expression per column that replaces nulls with the median."""
        return {name: fill_null(name, median) for name, median in self.medians.items()}

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute nulls and add ``missing_indicators``, listing the row's null columns that also had nulls in training."""
        indicators = array(
            [
                "string(NULL)",
                *(f"IF({name} IS NULL, '{name}', NULL)" for name in self.had_gaps),
            ]
        )
        return add_columns(
            add_columns(df, missing_indicators=f"array_compact({indicators})"),
            **self.filled(),
        )


@dataclass(frozen=True)
class CategoryEncoder:
    """One-hot encoder with a vector slot per frequent training level and a shared slot per feature with rare levels.

    ``slots`` is a materialized lookup table (feature, level, slot) in which shared slots have a null level.
    """

    slots: DataFrame
    shared_slots: Mapping[str, int]
    slot_count: int

    @classmethod
    def fit(
        cls, counts_df: DataFrame, min_rows: int = MIN_CATEGORY_ROWS
    ) -> "CategoryEncoder":
        """Assign slot indices in feature order from the training counts (feature, level, row_count)."""
        categories_df = counts_df.filter(is_in("feature", CATEGORY_FEATURES))
        levels_df = categories_df.select(
            "feature", *named_columns(level=f"IF(row_count >= {min_rows}, level, NULL)")
        ).distinct()
        sort_cols = [
            expr(position_in("feature", CATEGORY_FEATURES)),
            asc_nulls_last("level"),
        ]
        slots_df = checkpoint(
            add_columns(add_row_numbers(levels_df, "slot", sort_cols), slot="slot - 1")
        )
        summary_df = slots_df.groupBy("feature").agg(
            *named_columns(n="count(*)", shared="max(IF(level IS NULL, slot, NULL))")
        )
        summary_rows = summary_df.collect()
        shared_slots = {
            row.feature: row.shared for row in summary_rows if row.shared is not None
        }
        return cls(slots_df, shared_slots, sum(row.n for row in summary_rows))

    @classmethod
    def load(cls, folder: Folder) -> "CategoryEncoder":
        slots_df = (folder / "slots").read_table(
            "feature string, level string, slot int"
        )
        return cls(slots_df, **folder.read_json("slot_layout.json"))

    def save(self, folder: Folder) -> None:
        (folder / "slots").write_table(self.slots)
        folder.write_json(
            "slot_layout.json",
            {"shared_slots": self.shared_slots, "slot_count": self.slot_count},
        )

    @cached_property
    def _own_slots(self) -> CodeMapper:
        return CodeMapper(
            self.slots.filter("level IS NOT NULL"), "feature", "level", "slot"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Group rare and unseen levels, then add ``hot_slots`` (active indices, ascending) and ``slot_count``."""
        slot_cols = {name: f"_{name}_slot" for name in CATEGORY_FEATURES}
        indexed_df = self._own_slots.translate(
            df, {slot_col: (name, name) for name, slot_col in slot_cols.items()}
        )
        level_exprs = {
            name: f"IF({slot_col} IS NULL, {literal(INFREQUENT if name in self.shared_slots else None)}, {name})"
            for name, slot_col in slot_cols.items()
        }
        slots_expr = array(
            fill_null(slot_col, self.shared_slots.get(name))
            for name, slot_col in slot_cols.items()
        )
        encoded_df = add_columns(
            indexed_df,
            **level_exprs,
            hot_slots=f"array_compact({slots_expr})",
            slot_count=literal(self.slot_count),
        )
        return encoded_df.drop(*slot_cols.values())
