"""Drift between a batch and the training profile, measured by the population stability index (PSI)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from safetylake.domain import RAW_FEATURES, SEVERITIES, UNKNOWN
from safetylake.functions import geo
from safetylake.functions.bands import Bands
from safetylake.functions.numbers import round_half_even, ratio
from safetylake.functions.sql import is_in, let, literal, named_columns, position_in
from safetylake.model.features import level_expr
from safetylake.monitoring.profile import LEVEL_FEATURES, FeatureProfile, Overview
from safetylake.operators.frames import create_local_df
from safetylake.session import checkpoint

# The features whose drift counts towards retraining.
KEY_FEATURES = (
    "hour",
    "speed_limit",
    "number_of_vehicles",
    "number_of_casualties",
    "temperature_c",
    "precipitation_mm",
    "light_conditions",
    "road_surface_conditions",
    "urban_or_rural",
    "first_road_class",
    "weather_conditions",
    "pedestrian_involved",
    "involves_motorcycle",
)
LOCATION_FEATURES = ("police_force", "nation")
DRIFT_STATUS = Bands(
    (0.1, 0.2), ("stable", "moderate", "significant"), cut_in_lower_band=True
)
# Lower bound on proportions, since PSI is infinite when a level is absent from one distribution.
MIN_PROPORTION = 0.0001
REPORT_DECIMALS = 4


def psi_term(current_expr: str, reference_expr: str) -> str:
    """Build one level's PSI term from its current and reference proportions. A null proportion is treated as 0."""
    current, reference = (
        f"greatest({expr}, {literal(MIN_PROPORTION)})"
        for expr in (current_expr, reference_expr)
    )
    return f"(({current} - {reference}) * ln({current} / {reference}))"


def _bucket_expr(level: str, out_of_range: str = "FALSE") -> str:
    """Build a (level, outside) struct, cast so that all features share one type with a nullable level."""
    return f"CAST(struct({level}, {out_of_range}) AS STRUCT<level: STRING, outside: BOOLEAN>)"


def _numeric_bucket_expr(feature: str, bins: Sequence[Mapping]) -> str:
    bands = Bands(
        [row["lower_edge"] for row in bins[1:]], [str(row["bin"]) for row in bins]
    )
    out_of_range = f"({feature} < {literal(bins[0]['min_value'])} OR {feature} > {literal(bins[0]['max_value'])}) IS TRUE"
    return _bucket_expr(
        let(f"double({feature})", "x", bands.label("x", missing=None)), out_of_range
    )


def _categorical_bucket_exprs(features: Sequence[str]) -> dict[str, str]:
    return {name: _bucket_expr(level_expr(name)) for name in features}


def _compare_to_reference(
    batch_df: DataFrame,
    bucket_exprs: Mapping[str, str],
    reference_df: DataFrame,
    by: Sequence[str],
) -> DataFrame:
    """Count batch rows by feature and level in one scan, then compare them with the reference proportions.

    Levels absent from a group are not zero-filled, as that would need a row per group and reference level.
    Instead, PSI starts from a baseline with every level absent, and each observed level corrects its own term.
    """
    unpivoted_df = batch_df.select(*by, *named_columns(**bucket_exprs)).unpivot(
        list(by), None, "feature", "cell"
    )
    by_level = unpivoted_df.groupBy(*by, "feature", "cell.level")
    counts_df = checkpoint(
        by_level.agg(*named_columns(n="count(*)", outside="count_if(cell.outside)"))
    )
    totals_df = counts_df.groupBy(*by, "feature").agg(
        *named_columns(placed="sum(IF(level IS NULL, 0, n))")
    )
    joined_df = counts_df.join(totals_df, [*by, "feature"]).join(
        reference_df.drop("missing_rate"), ["feature", "level"], "left"
    )
    correction_expr = (
        f"{psi_term(ratio('n', 'placed'), 'share')} - {psi_term('0D', 'share')}"
    )
    observed_df = joined_df.groupBy(*by, "feature").agg(
        *named_columns(
            records="sum(n)",
            correction=f"sum(IF(level IS NULL, NULL, {correction_expr}))",
            missing=f"sum(IF(level IS NULL OR level = '{UNKNOWN}', n, 0))",
            outside="sum(outside)",
            unseen="sum(IF(level IS NOT NULL AND share IS NULL, n, 0))",
        )
    )
    baseline_df = reference_df.groupBy("feature").agg(
        *named_columns(
            psi_of_nothing=f"sum({psi_term('0D', 'share')})",
            reference_missing_rate="max(missing_rate)",
        )
    )
    return observed_df.join(baseline_df, "feature").select(
        *by,
        "feature",
        "records",
        "reference_missing_rate",
        *named_columns(
            psi="psi_of_nothing + correction",
            missing_rate="missing / records",
            out_of_range_rate="outside / records",
            unseen_category_rate="unseen / records",
        ),
    )


def compare_features(
    batch_df: DataFrame, profile: FeatureProfile, by: Sequence[str] = ()
) -> DataFrame:
    """Compute unrounded PSI and missing, out-of-range and unseen category rates per group and raw feature."""
    bucket_exprs = _categorical_bucket_exprs(LEVEL_FEATURES) | {
        name: _numeric_bucket_expr(name, bins)
        for name, bins in profile.bins_by_feature.items()
    }
    bins_df = profile.bins.selectExpr(
        "feature", "string(bin) AS level", "share", "missing_rate"
    )
    return _compare_to_reference(
        batch_df,
        bucket_exprs,
        bins_df.unionByName(profile.levels.drop("row_count")),
        by,
    )


def compare_levels(
    batch_df: DataFrame, levels_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the :func:`compare_features` metrics for the given categorical or flag features, without needing deciles."""
    return _compare_to_reference(
        batch_df,
        _categorical_bucket_exprs(features),
        levels_df.drop("row_count"),
        by=(),
    )


def _psi_report_exprs() -> dict[str, str]:
    return {
        "psi": round_half_even("psi", REPORT_DECIMALS),
        "status": DRIFT_STATUS.label("psi", missing="n/a"),
    }


def rank_features_by_drift(comparison_df: DataFrame) -> DataFrame:
    """Rank the 35 features of a single batch by descending PSI."""
    drift_df = comparison_df.select(
        "feature",
        *named_columns(
            **_psi_report_exprs(), key_feature=is_in("feature", KEY_FEATURES)
        ),
    )
    order_by = f"psi DESC NULLS LAST, {position_in('feature', RAW_FEATURES)}"
    return drift_df.selectExpr(
        "*", f"row_number() OVER (ORDER BY {order_by}) AS position"
    )


def drift_by_group(comparison_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return comparison_df.select(
        *by, "feature", "records", *named_columns(**_psi_report_exprs())
    )


def input_quality(comparison_df: DataFrame) -> DataFrame:
    """Return data quality metrics per feature. Issues found here need an upstream fix rather than retraining."""
    rate_exprs = {
        "missing_rate": "missing_rate",
        "reference_missing_rate": "reference_missing_rate",
        "missing_rate_increase": "missing_rate - reference_missing_rate",
        "out_of_range_rate": "out_of_range_rate",
        "unseen_category_rate": "unseen_category_rate",
    }
    rounded_exprs = {
        name: round_half_even(expr, REPORT_DECIMALS)
        for name, expr in rate_exprs.items()
    }
    return comparison_df.select("feature", *named_columns(**rounded_exprs))


def class_drift(
    spark: SparkSession, reference: Overview, current: Overview
) -> DataFrame:
    """Return reference and current class proportions with their PSI, for actual and predicted classes where available."""
    rows = (
        {
            "distribution": distribution,
            "severity_label": label,
            "reference_share": reference.class_shares[distribution][label],
            "current_share": proportions[label],
        }
        for distribution, proportions in current.class_shares.items()
        for label in SEVERITIES
    )
    schema = "distribution string, severity_label string, reference_share double, current_share double"
    psi_expr = f"sum({psi_term('current_share', 'reference_share')}) OVER (PARTITION BY distribution)"
    return create_local_df(spark, rows, schema).select(
        "*", *named_columns(psi=round_half_even(psi_expr, REPORT_DECIMALS))
    )


def location_drift(
    comparison_df: DataFrame, reference: Overview, current: Overview
) -> DataFrame:
    """Return one row with the police force and nation PSI, both centroids and the distance between them."""
    psi_exprs = {
        f"{name}_psi": round_half_even(
            f"max(IF(feature = '{name}', psi, NULL))", REPORT_DECIMALS
        )
        for name in LOCATION_FEATURES
    }
    centroid_exprs = {
        f"{prefix}_{axis}": f"double({literal(getattr(overview, axis))})"
        for prefix, overview in (("reference", reference), ("current", current))
        for axis in ("latitude", "longitude")
    }
    shift_expr = round_half_even(geo.distance_km(*centroid_exprs.values()), 2)
    return comparison_df.agg(*named_columns(**psi_exprs)).select(
        "*", *named_columns(**centroid_exprs, centroid_shift_km=shift_expr)
    )
