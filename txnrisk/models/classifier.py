"""Training, scoring and persistence for the fraud classifier."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark import StorageLevel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.columns import KEY, LABEL
from txnrisk.functions.numbers import quoted
from txnrisk.models.fitting import cached, cache_deterministic_layout
from txnrisk.models.flat_forest import FlatForest
from txnrisk.operators.features import FeatureOptions, feature_columns, is_scorable
from txnrisk.operators.scaling import Scaler, fit_scaler_and_count_frauds
from txnrisk.operators.splitting import SEED
from txnrisk.session import limit_codegen_method_size
from txnrisk.sources import files
from txnrisk.sources.workspace import new_temp_path

logger = logging.getLogger(__name__)

FLAG_THRESHOLD = 0.5

Classifier = RandomForestClassificationModel | GBTClassificationModel

_CLASSIFIERS = {model_cls.__name__: model_cls for model_cls in Classifier.__args__}
_SCORABLE_COL = "_scorable"
_SCALED_COL = "_scaled"
_VECTOR_COL = "_vector"
_PROBABILITY_COL = "_probability"
# Declaring the number of classes saves MLlib a pass over the data to infer it.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Others use MLlib defaults: Gini impurity, 32 bins, bagging."""

    trees: int = 100
    max_depth: int = 10
    seed: int = SEED


def score_to_prediction(score_col: str) -> Column:
    """Return 1.0 if the score exceeds ``FLAG_THRESHOLD``, else 0.0. Null scores stay null."""
    return (F.col(score_col) > FLAG_THRESHOLD).cast("double")


@dataclass(frozen=True)
class FraudModel:
    """A scaler, which also defines the feature order, and a classifier trained on its output.

    A model trained without fraud examples has no classifier and scores every transaction 0.
    A loaded forest also has a ``flat`` representation for faster batch scoring with the same results.
    """

    scaler: Scaler
    classifier: Classifier | None
    options: FeatureOptions = FeatureOptions()
    flat: FlatForest | None = field(default=None, repr=False, compare=False)

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaler.features

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``fraud_score`` and ``prediction``. Also supports streaming DataFrames."""
        return self.add_score(df).withColumn(
            "prediction", score_to_prediction("fraud_score")
        )

    def add_score(self, df: DataFrame, output_col: str = "fraud_score") -> DataFrame:
        """Add the fraud probability. It is null where a feature is null, NaN or infinite."""
        scored = self.score_scaled(
            self._with_scaled(df), F.col(_SCALED_COL), output_col
        )
        score = F.when(F.col(_SCORABLE_COL), F.col(output_col))
        return scored.withColumn(output_col, score).drop(_SCORABLE_COL, _SCALED_COL)

    def score_scaled(
        self, df: DataFrame, scaled: Column, output_col: str = "fraud_score"
    ) -> DataFrame:
        """Add the fraud probability for an array of finite features that are already scaled."""
        if self.classifier is None:
            return df.withColumn(output_col, F.lit(0.0))
        if self.flat:
            return df.withColumn(
                output_col, self.flat.score(scaled, len(self.features))
            )
        scored = self.classifier.transform(
            df.withColumn(_VECTOR_COL, array_to_vector(scaled))
        )
        probability = vector_to_array(F.col(_PROBABILITY_COL))[1]
        return scored.withColumn(output_col, probability).drop(
            _VECTOR_COL, _PROBABILITY_COL
        )

    def add_leaves(self, df: DataFrame, output_col: str = "leaves") -> DataFrame:
        """Add an array column with the row's leaf index in each tree."""
        vectors = self._with_scaled(df).withColumn(
            _VECTOR_COL, array_to_vector(F.col(_SCALED_COL))
        )
        with_leaves = self.classifier.copy().setLeafCol(output_col).transform(vectors)
        leaves = F.when(
            F.col(_SCORABLE_COL),
            vector_to_array(F.col(output_col)).cast("array<bigint>"),
        )
        return with_leaves.select(*map(quoted, df.columns), leaves.alias(output_col))

    def _with_scaled(self, df: DataFrame) -> DataFrame:
        # MLlib fails on null entries, so substitute a zero vector for unscorable rows.
        zeros = F.array_repeat(F.lit(0.0), len(self.features))
        scaled = F.when(F.col(_SCORABLE_COL), self.scaler.scaled()).otherwise(zeros)
        with_scorable_flag = df.withColumn(_SCORABLE_COL, is_scorable(self.features))
        return with_scorable_flag.withColumn(_SCALED_COL, scaled)

    def flattened(self, spark: SparkSession) -> FraudModel:
        """Return the model with its forest flattened, as after loading. Takes a few seconds."""
        if self.flat or not isinstance(
            self.classifier, RandomForestClassificationModel
        ):
            return self
        folder = new_temp_path(spark, "forest")
        self.classifier.write().session(spark).save(folder)
        files.discard_on_exit(spark, folder)
        return replace(self, flat=FlatForest.read(spark, folder))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save all artifacts needed for scoring to a new folder."""
        if self.classifier:
            self.classifier.write().session(spark).save(
                files.join(folder, "classifier")
            )
        metadata = {
            "classifier": type(self.classifier).__name__ if self.classifier else None,
            "scaler": asdict(self.scaler),
            "options": asdict(self.options),
        }
        files.create_text_file(
            spark, files.join(folder, "model.json"), json.dumps(metadata, indent=1)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FraudModel:
        """Load a model written by :meth:`save`."""
        metadata = json.loads(files.read_text(spark, files.join(folder, "model.json")))
        classifier = None
        flat = None
        classifier_path = files.join(folder, "classifier")
        if metadata["classifier"]:
            classifier = (
                _CLASSIFIERS[metadata["classifier"]]
                .read()
                .session(spark)
                .load(classifier_path)
            )
        if isinstance(classifier, RandomForestClassificationModel):
            flat = FlatForest.read(spark, classifier_path)
        scaler = Scaler(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in metadata["scaler"].items()
            }
        )
        return cls(scaler, classifier, FeatureOptions(**metadata["options"]), flat)


@dataclass(frozen=True)
class TrainingSet:
    """Cached, scaled training data that can be reused across fits."""

    rows: DataFrame
    scaler: Scaler
    frauds: int
    options: FeatureOptions

    def class_weight(self) -> Column:
        """Return the balanced class weight, or null for a class with no rows."""
        normal_count = self.scaler.rows - self.frauds
        class_count = F.when(F.col(LABEL) == 1, self.frauds).otherwise(normal_count)
        return F.try_divide(F.lit(self.scaler.rows), class_count * 2.0)

    def fit_forest(
        self, settings: ForestSettings = ForestSettings(), balanced: bool = False
    ) -> FraudModel:
        """Fit a random forest; ``balanced`` weights the rows by :meth:`class_weight`."""
        forest = RandomForestClassifier(
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            seed=settings.seed,
            cacheNodeIds=True,
            # Each level adds one narrow transformation: cheaper to recompute than to checkpoint.
            checkpointInterval=-1,
        )
        return self._fit(forest.setWeightCol("weight") if balanced else forest)

    def fit_boosted_trees(
        self,
        trees: int = 20,
        max_depth: int = 4,
        step_size: float = 0.3,
        seed: int = SEED,
    ) -> FraudModel:
        """Fit gradient-boosted trees."""
        gbt = GBTClassifier(
            maxIter=trees,
            maxDepth=max_depth,
            stepSize=step_size,
            minInstancesPerNode=10,
            seed=seed,
        )
        return self._fit(gbt)

    def _fit(self, estimator: RandomForestClassifier | GBTClassifier) -> FraudModel:
        if not self.frauds:
            logger.warning(
                "No fraud among %d training rows: all scores are 0", self.scaler.rows
            )
            return FraudModel(self.scaler, None, self.options)
        examples = self.rows.select(
            _VECTOR_COL,
            F.col(LABEL).cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
            self.class_weight().alias("weight"),
        )
        classifier = estimator.setFeaturesCol(_VECTOR_COL).fit(examples)
        classifier.setProbabilityCol(_PROBABILITY_COL).setRawPredictionCol(
            ""
        ).setPredictionCol("")
        return FraudModel(self.scaler, classifier, self.options)


@contextmanager
def training_set(
    usable: DataFrame, options: FeatureOptions = FeatureOptions()
) -> Iterator[TrainingSet]:
    """Yield a scaled, cached training set. All columns except the label and ids are features.

    Rows are computed once and persisted to executor disk. A fit reads them only at the start and
    needs the memory for its own copy, which it scans at every tree level.
    """
    features = feature_columns(usable)
    storage_level = StorageLevel.DISK_ONLY
    with limit_codegen_method_size(usable.sparkSession), ExitStack() as stack:
        with cached(
            usable.select(KEY, LABEL, *map(quoted, features)), storage_level
        ) as unscaled:
            scaler, fraud_count = fit_scaler_and_count_frauds(unscaled, features)
            # Round to nine significant digits to remove floating-point noise from aggregation order,
            # which would otherwise decide the branch for values exactly on a split threshold.
            deviations = tuple(float(f"{std:.9g}") for std in scaler.deviations)
            scaler = replace(scaler, deviations=deviations)
            examples = unscaled.select(
                KEY, LABEL, array_to_vector(scaler.scaled()).alias(_VECTOR_COL)
            )
            train_df = stack.enter_context(
                cache_deterministic_layout(examples, scaler.rows, storage_level)
            )
            # Materialise this cache so the unscaled one can be released before the first fit.
            train_df.count()
        yield TrainingSet(train_df, scaler, fraud_count, options)


def train_forest(
    usable: DataFrame,
    settings: ForestSettings = ForestSettings(),
    options: FeatureOptions = FeatureOptions(),
) -> FraudModel:
    """Fit the scaler and an unweighted random forest to usable rows prepared with ``options``."""
    with training_set(usable, options) as training:
        return training.fit_forest(settings)
