"""Training job: fit on historical data, evaluate on later windows, register the model and apply the promotion gate."""

from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame

from safetylake.domain import RAW_FEATURES
from safetylake.model import metrics
from safetylake.model.classifier import (
    ForestSettings,
    FeaturePreprocessor,
    SeverityModel,
)
from safetylake.model.features import NUMERIC_INPUTS, engineer_features, count_levels
from safetylake.model.preparation import (
    MIN_CATEGORY_ROWS,
    CategoryEncoder,
    MedianImputer,
)
from safetylake.model.registry import MIN_MACRO_F1_GAIN, ModelBundle, ModelRegistry
from safetylake.model.splits import (
    DEFAULT_WINDOWS,
    TEST,
    TimeWindows,
    describe_splits,
    with_class_weights,
)
from safetylake.monitoring.profile import (
    LEVEL_FEATURES,
    FeatureProfile,
    Overview,
    compute_decile_bins,
)
from safetylake.operators.frames import repartition_small_input, collect_summary
from safetylake.operators.quantiles import Distribution
from safetylake.session import checkpoint, run_in_parallel


@dataclass(frozen=True)
class TrainingSettings:
    windows: TimeWindows = DEFAULT_WINDOWS
    forest: ForestSettings = ForestSettings()
    class_weight_power: float = 1.0
    min_category_rows: int = MIN_CATEGORY_ROWS
    min_macro_f1_gain: float = MIN_MACRO_F1_GAIN


DEFAULT_TRAINING = TrainingSettings()


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the timestamps in logs and metadata."""
    return datetime.now(UTC).replace(tzinfo=None)


def train_model_version(
    labelled_df: DataFrame,
    registry: ModelRegistry,
    settings: TrainingSettings = DEFAULT_TRAINING,
    now: datetime | None = None,
) -> ModelBundle:
    """Train, register and return a new model version. It becomes the champion if it passes the promotion gate."""
    spark = labelled_df.sparkSession
    windows = settings.windows
    splits = {
        row.pop("split"): row
        for row in collect_summary(describe_splits(labelled_df, windows))
    }
    train_df = windows.train_rows(labelled_df).select(
        "collision_index", *RAW_FEATURES, "severity"
    )
    bundle = registry.new_bundle()

    # The preprocessor and the monitoring profile share the training set's numeric distribution and level counts.
    def fit_imputer() -> tuple[Distribution, MedianImputer]:
        distribution = Distribution(engineer_features(train_df), NUMERIC_INPUTS)
        return distribution, MedianImputer.fit(distribution, NUMERIC_INPUTS)

    def fit_encoder() -> tuple[DataFrame, CategoryEncoder]:
        counts_df = checkpoint(count_levels(train_df, LEVEL_FEATURES))
        return counts_df, CategoryEncoder.fit(counts_df, settings.min_category_rows)

    (numeric_distribution, imputer), (level_counts_df, encoder), weighted_df = (
        run_in_parallel(
            spark,
            fit_imputer,
            fit_encoder,
            lambda: with_class_weights(train_df, settings.class_weight_power),
        )
    )
    model, _ = run_in_parallel(
        spark,
        lambda: SeverityModel.fit(
            weighted_df, FeaturePreprocessor(imputer, encoder), settings.forest
        ),
        lambda: FeatureProfile.store(
            compute_decile_bins(numeric_distribution),
            level_counts_df,
            bundle.profile_folder,
        ),
    )

    def evaluate() -> dict[str, Any]:
        scored_df = model.score(
            repartition_small_input(
                windows.held_out_rows(labelled_df), "collision_index"
            )
        )
        held_out_df = checkpoint(
            scored_df.select(
                "split", "severity", "predicted_severity", "latitude", "longitude"
            )
        )
        Overview.at_training(train_df, held_out_df.filter(f"split = '{TEST}'")).save(
            bundle.profile_folder
        )
        return metrics.summarize_evaluation(metrics.held_out_counts(held_out_df))

    def evaluate_champion(champion: ModelBundle) -> float:
        return metrics.compute_overall_metrics(
            champion.score(
                repartition_small_input(
                    windows.test_rows(labelled_df), "collision_index"
                )
            )
        )["macro_f1"]

    evaluation, _ = run_in_parallel(
        spark, evaluate, lambda: model.save(bundle.model_folder)
    )
    metadata = {
        "trained_at": now or utc_now(),
        "settings": asdict(settings),
        "splits": splits,
        **evaluation,
    }
    macro_f1 = evaluation["metrics"][TEST]["macro_f1"]
    registry.register(
        bundle, metadata, macro_f1, evaluate_champion, settings.min_macro_f1_gain
    )
    return bundle
