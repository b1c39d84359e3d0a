"""The severity model: feature engineering, fitted preprocessing and a random forest, saved and applied as a unit."""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json
from pyspark.sql.types import StructType

from safetylake.domain import SEVERITIES
from safetylake.functions.numbers import round_half_even
from safetylake.functions.sql import add_columns, array, named_columns, nth, struct
from safetylake.model.features import engineer_features
from safetylake.model.preparation import INFREQUENT, CategoryEncoder, MedianImputer
from safetylake.operators.frames import create_local_df
from safetylake.session import run_in_parallel
from safetylake.sources.prediction_log import PROBABILITY_COLUMNS
from safetylake.storage import Folder

MIN_TRAIN_TASKS = 8
TRAIN_ROWS_PER_TASK = 500_000
PROBABILITY_DECIMALS = 5

# Weights are quantised to multiples of a binary fraction so that sums are exact regardless of task completion order.
_WEIGHT_STEPS = 2**20


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 40
    max_depth: int = 8
    min_leaf_rows: int = 20
    seed: int = 42


def _sparse_binary_vector(indices: str, size: int) -> Column:
    """Build a sparse vector with ones at ``indices``. Spark SQL has no constructor for it, so parse it from JSON."""
    udt_struct = struct(
        type="0",
        size=str(size),
        indices=indices,
        values=f"array_repeat(1, size({indices}))",
    )
    return from_json(
        F.expr(f"to_json({struct(vector=udt_struct)})"),
        StructType().add("vector", VectorUDT()),
    )["vector"]


@dataclass(frozen=True)
class FeaturePreprocessor:
    """Transforms raw features into the classifier's feature vector."""

    imputer: MedianImputer
    encoder: CategoryEncoder

    @cached_property
    def _numbers(self) -> dict[str, str]:
        """SQL expressions for the imputed inputs (except those all-null in training) and missing-value indicators."""
        medians = self.imputer.medians
        imputed = {
            name: expr
            for name, expr in self.imputer.filled().items()
            if medians[name] is not None
        }
        return imputed | {
            f"{name} is missing": f"double({name} IS NULL)"
            for name in self.imputer.had_gaps
        }

    def input_names(self) -> list[str]:
        slots = sorted(self.encoder.slots.select("slot", "feature", "level").collect())
        return [
            *self._numbers,
            *(
                f"{name} = {INFREQUENT if level is None else level}"
                for _, name, level in slots
            ),
        ]

    def vectorise(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols`` and a ``features`` vector of the numeric inputs followed by the sparse one-hot slots."""
        vectors_df = self.encoder.transform(engineer_features(df)).select(
            *keep_cols,
            array_to_vector(F.expr(array(self._numbers.values()))).alias("numbers"),
            _sparse_binary_vector("hot_slots", self.encoder.slot_count).alias(
                "one_hot"
            ),
        )
        for stage in (
            VectorSizeHint(
                inputCol="numbers", size=len(self._numbers), handleInvalid="optimistic"
            ),
            VectorSizeHint(
                inputCol="one_hot",
                size=self.encoder.slot_count,
                handleInvalid="optimistic",
            ),
            VectorAssembler(inputCols=["numbers", "one_hot"], outputCol="features"),
        ):
            vectors_df = stage.transform(vectors_df)
        return vectors_df.select(*keep_cols, "features")


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model. It takes raw features and preprocesses them itself, which prevents training-serving skew."""

    preparation: FeaturePreprocessor
    forest: RandomForestClassificationModel

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        preprocessor: FeaturePreprocessor,
        settings: ForestSettings,
    ) -> "SeverityModel":
        """Fit the model to ``label``, using the ``weight`` column as sample weights.

        The forest's sampling depends on partitioning and row order, so rows are repartitioned and sorted by id.
        The same rows and seed then give the same model, regardless of storage layout or cluster size.
        """
        n_partitions = max(
            MIN_TRAIN_TASKS, math.ceil(train_df.count() / TRAIN_ROWS_PER_TASK)
        )
        partitioned_df = train_df.repartition(
            n_partitions, "collision_index"
        ).sortWithinPartitions("collision_index")
        weighted_df = add_columns(
            partitioned_df, weight=f"rint(weight * {_WEIGHT_STEPS}) / {_WEIGHT_STEPS}"
        )
        estimator = RandomForestClassifier(
            weightCol="weight",
            rawPredictionCol="",
            predictionCol="",
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_leaf_rows,
            seed=settings.seed,
        )
        vectors_df = preprocessor.vectorise(weighted_df, "label", "weight").persist()
        try:
            return cls(preprocessor, estimator.fit(vectors_df))
        finally:
            vectors_df.unpersist()

    @classmethod
    def load(cls, folder: Folder) -> "SeverityModel":
        preprocessor, forest = run_in_parallel(
            folder.spark,
            lambda: FeaturePreprocessor(
                MedianImputer.load(folder), CategoryEncoder.load(folder)
            ),
            lambda: RandomForestClassificationModel.load((folder / "forest").path),
        )
        return cls(preprocessor, forest)

    def save(self, folder: Folder) -> None:
        run_in_parallel(
            folder.spark,
            lambda: self.preparation.imputer.save(folder),
            lambda: self.preparation.encoder.save(folder),
            lambda: self.forest.save((folder / "forest").path),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the predicted severity and class probabilities to ``df``, leaving its existing columns unchanged.

        The predicted class is the argmax of the rounded probabilities, with ties going to the more severe class.
        """
        vectors_df = self.preparation.vectorise(
            add_columns(df, _row="struct(*)"), "_row"
        )
        scored_df = self.forest.transform(vectors_df).select(
            "_row", vector_to_array("probability").alias("p")
        )
        probabilities = {
            column: round_half_even(f"p[{label}]", PROBABILITY_DECIMALS)
            for label, column in enumerate(PROBABILITY_COLUMNS.values())
        }
        # Pad with zeros: the forest omits trailing classes that were absent from the training data.
        padded_df = add_columns(
            scored_df,
            p=f"concat(p, array_repeat(0D, {len(SEVERITIES) - self.forest.numClasses}))",
        )
        rounded_probs = array(probabilities.values())
        return padded_df.select(
            "_row.*",
            *named_columns(
                predicted_severity=nth(
                    f"int(array_position({rounded_probs}, array_max({rounded_probs})))",
                    SEVERITIES,
                ),
                **probabilities,
                ksi_probability=round_half_even("p[0] + p[1]", PROBABILITY_DECIMALS),
            ),
        )

    def top_importances(self, top_n: int) -> DataFrame:
        """Return the ``top_n`` encoded features, ranked by their share of the forest's total impurity reduction."""
        importances = zip(
            self.preparation.input_names(),
            self.forest.featureImportances.toArray(),
            strict=True,
        )
        ranked = sorted(importances, key=lambda item: (-item[1], item[0]))[:top_n]
        return create_local_df(
            self.preparation.encoder.slots.sparkSession,
            (
                {"position": rank, "feature": name, "importance": score}
                for rank, (name, score) in enumerate(ranked, 1)
            ),
            "position int, feature string, importance double",
        )
