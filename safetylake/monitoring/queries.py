"""Feature profile, drift and service metric queries over the labelled table and prediction log in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from safetylake.domain import NUMERIC_FEATURES
from safetylake.functions.calendar import week_start
from safetylake.functions.sql import add_columns
from safetylake.model.features import count_levels
from safetylake.model.splits import DEFAULT_WINDOWS, RECENT_AFTER, filter_rows_after
from safetylake.monitoring import drift
from safetylake.monitoring.profile import (
    DECILES,
    LEVEL_FEATURES,
    FeatureProfile,
    Overview,
    compute_decile_bins,
    compute_level_proportions,
)
from safetylake.monitoring.service import service_summary
from safetylake.operators.frames import (
    require_non_empty,
    repartition_small_input,
    write_skipped_report,
)
from safetylake.operators.quantiles import Distribution, estimate_percentiles
from safetylake.session import run_in_parallel, materialize, create_scratch_folder
from safetylake.sources import prediction_log
from safetylake.sources.tables import read_table

DECILE_RANK_ERROR = 0.001


def _read_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return DEFAULT_WINDOWS.train_rows(read_table(spark, data_dir, "collision_features"))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the exact decile bins, missing rate, range and mean of each numeric training feature."""
    distribution = Distribution(_read_train_rows(spark, data_dir), NUMERIC_FEATURES)
    return create_scratch_folder(spark, "profile_bins").write_table(
        compute_decile_bins(distribution)
    )


def numeric_deciles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the nine inner deciles of each numeric training feature in one scan, with at most 0.1% rank error."""
    estimates_df = estimate_percentiles(
        _read_train_rows(spark, data_dir),
        NUMERIC_FEATURES,
        DECILES[1:-1],
        DECILE_RANK_ERROR,
    )
    return estimates_df.selectExpr(
        "feature", "int(percent / 10) AS decile", "value_count", "value AS edge"
    )


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the level proportions and missing rates of the categorical and flag training features."""
    counts_df = count_levels(_read_train_rows(spark, data_dir), LEVEL_FEATURES)
    return create_scratch_folder(spark, "profile_levels").write_table(
        compute_level_proportions(counts_df)
    )


def _compare_recent_to_training(
    spark: SparkSession, data_dir: str, after: datetime, *, deciles: bool
) -> DataFrame:
    features_df = read_table(spark, data_dir, "collision_features")
    batch_df, profile = run_in_parallel(
        spark,
        lambda: require_non_empty(filter_rows_after(features_df, after), "the batch"),
        lambda: FeatureProfile.fit(
            DEFAULT_WINDOWS.train_rows(features_df),
            create_scratch_folder(spark, "profile"),
            deciles=deciles,
        ),
    )
    return drift.compare_features(
        repartition_small_input(batch_df, "collision_index"), profile
    )


def feature_drift(
    spark: SparkSession, data_dir: str, after: datetime = RECENT_AFTER
) -> DataFrame:
    """Rank the 35 raw features by drift between recent collisions and the training profile."""
    return drift.rank_features_by_drift(
        _compare_recent_to_training(spark, data_dir, after, deciles=True)
    )


def input_quality_report(
    spark: SparkSession, data_dir: str, after: datetime = RECENT_AFTER
) -> DataFrame:
    """Report missing, out-of-range and unseen values per raw feature for recent collisions."""
    return drift.input_quality(
        _compare_recent_to_training(spark, data_dir, after, deciles=False)
    )


def location_drift(
    spark: SparkSession, data_dir: str, after: datetime = RECENT_AFTER
) -> DataFrame:
    """Measure geographic drift between recent collisions and the training data."""
    features_df = read_table(spark, data_dir, "collision_features")
    train_df = DEFAULT_WINDOWS.train_rows(features_df)
    batch_df = filter_rows_after(features_df, after)
    proportions_df = compute_level_proportions(
        count_levels(train_df, drift.LOCATION_FEATURES)
    )
    return drift.location_drift(
        *run_in_parallel(
            spark,
            lambda: drift.compare_levels(
                batch_df, proportions_df, drift.LOCATION_FEATURES
            ),
            lambda: Overview.of(train_df, "the training window"),
            lambda: Overview.of(batch_df, "the batch"),
        )
    )


def weekly_log_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute input drift for every week of the prediction log, to show when each feature began to drift."""
    profile = FeatureProfile.fit(
        _read_train_rows(spark, data_dir), create_scratch_folder(spark, "profile")
    )
    records_df = prediction_log.parse_log_records(
        read_table(spark, data_dir, "prediction_log")
    )
    successful_df = records_df.filter(
        f"{prediction_log.IS_OK} AND logged_at IS NOT NULL"
    )
    with_week_df = add_columns(successful_df, week_start=week_start("logged_at"))
    return drift.drift_by_group(
        drift.compare_features(with_week_df, profile, by=["week_start"]), ["week_start"]
    )


def prediction_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the prediction log into typed rows. Malformed lines are skipped and written to a report."""
    parsed_df = materialize(
        prediction_log.parse_lines(read_table(spark, data_dir, "prediction_log"))
    )
    malformed_df = parsed_df.select("line_no", "unreadable_line").dropna()
    write_skipped_report(
        malformed_df,
        create_scratch_folder(spark, "unreadable_log_lines"),
        "log lines cannot be read",
    )
    return prediction_log.drop_malformed_lines(parsed_df)


def service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request volume, error rate, exact latency percentiles and predicted class counts for the whole log."""
    lines_df = read_table(spark, data_dir, "prediction_log")
    return service_summary(
        prediction_log.parse_log_records(lines_df, prediction_log.OUTCOME_FIELDS)
    )
