"""Training data profile, stored with a model as the reference for drift detection."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from safetylake.domain import (
    CATEGORY_FEATURES,
    FLAG_FEATURES,
    NUMERIC_FEATURES,
    SEVERITIES,
    UNKNOWN,
)
from safetylake.errors import InvalidInputError
from safetylake.functions.numbers import round_half_even, ratio, ratio_or_zero
from safetylake.functions.sql import (
    add_columns,
    array,
    literal,
    named_columns,
    explode_structs,
    struct,
)
from safetylake.model.features import count_levels
from safetylake.operators.frames import create_local_df, collect_summary
from safetylake.operators.quantiles import Distribution
from safetylake.session import checkpoint, run_in_parallel
from safetylake.storage import Folder

DECILES = range(0, 101, 10)
LEVEL_FEATURES = CATEGORY_FEATURES + FLAG_FEATURES

_BIN_SCHEMA = """feature string, bin int, lower_edge double, upper_edge double, share double, missing_rate double,
    min_value double, max_value double, mean_value double"""
_LEVEL_SCHEMA = (
    "feature string, level string, row_count bigint, share double, missing_rate double"
)
_OVERVIEW_FILE = "overview.json"
# Maps each class distribution to its source column and that column's values for the three classes.
_CLASS_COLUMNS = {
    "actual": ("severity", (1, 2, 3)),
    "predicted": ("predicted_severity", SEVERITIES),
}


def compute_decile_bins(
    distribution: Distribution, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Bin each feature on its distinct deciles, returning bin proportions and its missing rate, range and mean.

    Lower edges are inclusive and the outer bins are unbounded, so new values always fall into a bin.
    Proportions are derived from the ranks of the edges, which avoids another scan of the data.
    """
    grouped_deciles = distribution.percentiles(DECILES).groupBy("feature")
    edges_df = grouped_deciles.agg(
        *named_columns(edges="sort_array(collect_set(struct(value, values_below)))")
    )
    feature_names_df = create_local_df(
        edges_df.sparkSession,
        ({"feature": name} for name in features),
        "feature string",
    )
    stats_df = add_columns(
        feature_names_df.join(distribution.summary, "feature", "left").join(
            edges_df, "feature", "left"
        ),
        edges="filter(coalesce(edges, array()), (edge, at) -> at > 0 AND at < size(edges) - 1)",
    )
    count_below_lower = "coalesce(get(edges, bin - 1).values_below, 0)"
    count_below_upper = "coalesce(get(edges, bin).values_below, value_count)"
    return stats_df.selectExpr("*", "explode(sequence(0, size(edges))) AS bin").select(
        "feature",
        "bin",
        *named_columns(
            lower_edge="get(edges, bin - 1).value",
            upper_edge="get(edges, bin).value",
            share=ratio_or_zero(
                f"{count_below_upper} - {count_below_lower}", "value_count"
            ),
            missing_rate=ratio("row_count - value_count", "row_count"),
        ),
        "min_value",
        "max_value",
        "mean_value",
    )


def compute_single_bins(
    df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute the :func:`compute_decile_bins` statistics with one unbounded bin per feature, which avoids sorting."""
    bin_exprs = {
        name: struct(
            feature=literal(name),
            bin="0",
            lower_edge="double(NULL)",
            upper_edge="double(NULL)",
            share=f"double(count({name}) > 0)",
            missing_rate=ratio(f"count(*) - count({name})", "count(*)"),
            min_value=f"double(min({name}))",
            max_value=f"double(max({name}))",
            mean_value=f"avg({name})",
        )
        for name in features
    }
    return df.agg(*named_columns(**bin_exprs)).selectExpr(explode_structs(features))


def compute_level_proportions(counts_df: DataFrame) -> DataFrame:
    """Add each level's proportion and its feature's missing ('Unknown') rate to (feature, level, row_count) counts."""
    totals_df = counts_df.groupBy("feature").agg(
        *named_columns(
            total="sum(row_count)",
            missing=f"sum(IF(level = '{UNKNOWN}', row_count, 0))",
        )
    )
    proportion_cols = named_columns(
        share=round_half_even("row_count / total", 6), missing_rate="missing / total"
    )
    return counts_df.join(totals_df.hint("broadcast"), "feature").select(
        *counts_df.columns, *proportion_cols
    )


@dataclass(frozen=True)
class FeatureProfile:
    """Stored output of :func:`compute_decile_bins` for numeric features and :func:`compute_level_proportions` for the rest."""

    bins: DataFrame
    levels: DataFrame

    @classmethod
    def store(
        cls, bins_df: DataFrame, counts_df: DataFrame, folder: Folder
    ) -> "FeatureProfile":
        """Write a profile to ``folder`` from precomputed bins and level counts."""
        stored_dfs = run_in_parallel(
            folder.spark,
            lambda: (folder / "bins").write_table(bins_df),
            lambda: (folder / "levels").write_table(
                compute_level_proportions(counts_df)
            ),
        )
        return cls(*stored_dfs)

    @classmethod
    def fit(
        cls, df: DataFrame, folder: Folder, *, deciles: bool = True
    ) -> "FeatureProfile":
        """Profile ``df`` and save it to ``folder``. Without ``deciles``, it supports quality checks but not numeric drift."""
        bins_df, counts_df = run_in_parallel(
            folder.spark,
            lambda: (
                compute_decile_bins(Distribution(df, NUMERIC_FEATURES))
                if deciles
                else compute_single_bins(df)
            ),
            lambda: checkpoint(count_levels(df, LEVEL_FEATURES)),
        )
        return cls.store(bins_df, counts_df, folder)

    @classmethod
    def load(cls, folder: Folder) -> "FeatureProfile":
        return cls(
            (folder / "bins").read_table(_BIN_SCHEMA),
            (folder / "levels").read_table(_LEVEL_SCHEMA),
        )

    @cached_property
    def bins_by_feature(self) -> dict[str, list[dict]]:
        """The ordered bins of each numeric feature, at most ten per feature."""
        bins = sorted(collect_summary(self.bins), key=lambda row: row["bin"])
        if any(row["missing_rate"] is None for row in bins):
            raise InvalidInputError(
                "the profile was made from no rows, so nothing can be compared with it"
            )
        return {
            name: [row for row in bins if row["feature"] == name]
            for name in NUMERIC_FEATURES
        }


@dataclass(frozen=True)
class Overview:
    """Summary statistics for a set of collisions: row count, centroid, and actual and predicted class proportions."""

    rows: int
    latitude: float | None
    longitude: float | None
    class_shares: Mapping[str, Mapping[str, float]]

    @classmethod
    def of(cls, df: DataFrame, dataset_name: str) -> "Overview":
        """Summarize ``df``, with 'actual' proportions if it has ``severity`` and 'predicted' if it has ``predicted_severity``."""
        available_cols = set(df.columns)
        count_exprs = {
            kind: array(f"count_if({column} = {literal(value)})" for value in values)
            for kind, (column, values) in _CLASS_COLUMNS.items()
            if column in available_cols
        }
        centroid_exprs = {"latitude": "avg(latitude)", "longitude": "avg(longitude)"}
        stats = df.agg(
            *named_columns(n="count(*)", **centroid_exprs, **count_exprs)
        ).first()
        if not stats.n:
            raise InvalidInputError(f"{dataset_name} has no rows")
        proportions = {
            kind: {
                label: n / max(sum(stats[kind]), 1)
                for label, n in zip(SEVERITIES, stats[kind], strict=True)
            }
            for kind in count_exprs
        }
        return cls(stats.n, stats.latitude, stats.longitude, proportions)

    @classmethod
    def at_training(cls, train_df: DataFrame, scored_test_df: DataFrame) -> "Overview":
        """Summarize the training data, taking predicted class proportions from the test split to avoid in-sample bias."""
        train_overview, test_overview = run_in_parallel(
            train_df.sparkSession,
            lambda: cls.of(train_df, "the training window"),
            lambda: cls.of(scored_test_df, "the test window"),
        )
        return replace(
            train_overview,
            class_shares={
                **train_overview.class_shares,
                "predicted": test_overview.class_shares["predicted"],
            },
        )

    @classmethod
    def load(cls, folder: Folder) -> "Overview":
        return cls(**folder.read_json(_OVERVIEW_FILE))

    def save(self, folder: Folder) -> None:
        folder.write_json(_OVERVIEW_FILE, asdict(self))
