"""Queries that prepare a data directory's labelled table and scoring requests for the classifier."""

from pyspark.sql import DataFrame, SparkSession

from safetylake.domain import CATEGORY_FEATURES
from safetylake.functions.sql import named_columns
from safetylake.model.features import (
    DERIVED_FEATURES,
    NULLABLE_INPUTS,
    engineer_features,
    count_levels,
)
from safetylake.model.preparation import CategoryEncoder, MedianImputer
from safetylake.model.splits import DEFAULT_WINDOWS, describe_splits, with_class_weights
from safetylake.operators.quantiles import Distribution
from safetylake.session import create_scratch_folder
from safetylake.sources import requests
from safetylake.sources.tables import read_table


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, time range and class distribution of the training, validation and test splits."""
    return describe_splits(read_table(spark, data_dir, "collision_features"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's label and a weight that corrects for class imbalance."""
    train_df = DEFAULT_WINDOWS.train_rows(
        read_table(spark, data_dir, "collision_features")
    )
    return with_class_weights(train_df).select("collision_index", "label", "weight")


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the 17 time, light, weather, road and road-user features for each collision."""
    return engineer_features(read_table(spark, data_dir, "collision_features")).select(
        "collision_index", *DERIVED_FEATURES
    )


def median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a median imputer on the training split, save it, then impute and flag nulls in all rows."""
    features_df = engineer_features(read_table(spark, data_dir, "collision_features"))
    imputer = MedianImputer.fit(
        Distribution(DEFAULT_WINDOWS.train_rows(features_df), NULLABLE_INPUTS),
        NULLABLE_INPUTS,
    )
    imputer.save(create_scratch_folder(spark, "imputer"))
    return imputer.transform(features_df.select("collision_index", *NULLABLE_INPUTS))


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a one-hot encoder on the training split, save it, then encode all rows."""
    features_df = read_table(spark, data_dir, "collision_features")
    encoder = CategoryEncoder.fit(
        count_levels(DEFAULT_WINDOWS.train_rows(features_df), CATEGORY_FEATURES)
    )
    encoder.save(create_scratch_folder(spark, "encoder"))
    return encoder.transform(features_df.select("collision_index", *CATEGORY_FEATURES))


def coerce_raw_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce every scoring request record, valid or not, to the model's 35 typed input columns."""
    return requests.coerce_records(read_table(spark, data_dir, "scoring_requests"))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status, invalid fields and accepted record count for each scoring request."""
    validated_df = requests.parse_and_validate_requests(
        read_table(spark, data_dir, "scoring_requests")
    )
    count_cols = named_columns(accepted_records="coalesce(array_size(records), 0)")
    return validated_df.select("request_id", "status", "bad_fields", *count_cols)
