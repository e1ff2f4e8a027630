"""The passenger survival model: nine features, a fitted preprocessor, and SVM weights."""

from collections.abc import Hashable, Iterable, Mapping
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnotnull, lit, zeroifnull

from classmill.functions.encoding import binary_flag, decode_label, one_hot_encode
from classmill.functions.missing import fill_zero, finite_or_null
from classmill.models.svm import SvmSettings, fit_svm, predict_svm
from classmill.models.svm_trainer import SvmTrainer, FeatureProjection
from classmill.operators.scaling import MeanImputer, StandardScaler
from classmill.operators.splits import in_split, split_by_key
from classmill.operators.statistics import Moments, compute_moments
from classmill.sources.store import Store
from classmill.sources.tables import (
    LIGHT_TASK_BYTES,
    read_table,
    create_small_dataframe,
    repartition_if_needed,
)

# The features in vector order, and the ports that have their own one-hot column.
FEATURES = [
    "male",
    "port_c",
    "port_q",
    "port_other",
    "pclass",
    "age",
    "sibsp",
    "parch",
    "fare",
]
NAMED_PORTS = ["C", "Q"]

# Display labels for the predicted classes: died, survived.
DESCRIPTIONS = {0: "死亡", 1: "倖存"}

# AUCs within this tolerance are treated as equal when comparing models.
AUC_TOLERANCE = 1e-12

# Indices of the age indicator and constant term in ``raw_vector``, and the vector's length.
_HAS_AGE, _ONE = len(FEATURES), len(FEATURES) + 1
RAW_WIDTH = len(FEATURES) + 2


def filter_labeled(df: DataFrame) -> DataFrame:
    """Keep records where ``survived`` is 0 or 1 and copy that value to ``label``."""
    return df.filter(col("survived").isin(0, 1)).withColumn("label", col("survived"))


def read_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labeled rows from the ``passengers`` table."""
    return filter_labeled(read_table(spark, data_dir, "passengers"))


def encode(df: DataFrame) -> DataFrame:
    """Add the features that need no fitting. Missing ages become null, other missing numbers 0."""
    flags = [
        binary_flag(col("sex"), "male"),
        *one_hot_encode(col("embarked"), NAMED_PORTS),
    ]
    return df.withColumns(
        {
            **{
                name: flag.cast("double")
                for name, flag in zip(FEATURES[:4], flags, strict=True)
            },
            **{name: fill_zero(name) for name in ("pclass", "sibsp", "parch", "fare")},
            "age": finite_or_null("age"),
        }
    )


def raw_vector() -> Column:
    """Build an array of the encoded features (missing age as 0), a has-age flag and a constant 1.

    Every preprocessor is a linear projection of this vector, so models with different
    preprocessors can share passes over the data.
    """
    return array(*map(zeroifnull, FEATURES), isnotnull("age").cast("double"), lit(1.0))


@dataclass(frozen=True)
class PassengerPreprocessor:
    """A mean imputer for age and a standard scaler, both fitted on labeled records."""

    imputer: MeanImputer
    scaler: StandardScaler

    @classmethod
    def fit(cls, encoded_df: DataFrame) -> Self:
        """Fit both steps in one pass, deriving the imputed age variance from the non-null ages."""
        return cls.from_parts([compute_moments(encoded_df, FEATURES)])

    @classmethod
    def from_parts(cls, partial_moments: Iterable[Mapping[str, Moments]]) -> Self:
        """Build a preprocessor for the union of several datasets by merging their moments."""
        moments = dict.fromkeys(FEATURES, Moments())
        for partial in partial_moments:
            moments = {
                name: summary.merge(partial[name]) for name, summary in moments.items()
            }
        imputer = MeanImputer.from_moments({"age": moments["age"]})
        imputed_moments = {name: summary.imputed() for name, summary in moments.items()}
        return cls(imputer, StandardScaler.from_moments(imputed_moments))

    def transform(self, encoded_df: DataFrame) -> DataFrame:
        """Replace the features with standardized values. A missing age maps to 0, like the mean."""
        return self.scaler.transform(encoded_df)

    def view(self) -> FeatureProjection:
        """Express ``transform`` as a linear projection of ``raw_vector``."""
        coefficients = np.zeros((len(FEATURES), RAW_WIDTH))
        for feature_idx, name in enumerate(FEATURES):
            if stddev := self.scaler.deviations[name]:
                indicator_idx = _HAS_AGE if name == "age" else _ONE
                coefficients[feature_idx, feature_idx] = 1 / stddev
                coefficients[feature_idx, indicator_idx] = (
                    -self.scaler.means[name] / stddev
                )
        return tuple(map(tuple, coefficients.tolist()))


@dataclass(frozen=True)
class SurvivalModel:
    """SVM weights and the preprocessor they were trained with."""

    preparation: PassengerPreprocessor
    weights: list[float]

    @classmethod
    def load(cls, store: Store, name: str = "model") -> Self:
        """Load a model written by ``save``."""
        document = store.load(name)
        imputer = MeanImputer(**document["preparation"]["imputer"])
        scaler = StandardScaler(**document["preparation"]["scaler"])
        return cls(PassengerPreprocessor(imputer, scaler), document["weights"])

    def save(self, store: Store, name: str = "model") -> None:
        """Save the weights and preprocessor as a single document."""
        store.save(name, asdict(self))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``margin, prediction, description`` to raw records. Supports streaming DataFrames."""
        scored_df = predict_svm(
            self.preparation.transform(encode(df)), FEATURES, self.weights
        )
        return scored_df.withColumn(
            "description", decode_label(col("prediction"), DESCRIPTIONS)
        )

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """Return ``position, feature, weight`` for each of the nine features."""
        rows = zip(range(len(FEATURES)), FEATURES, self.weights, strict=True)
        return create_small_dataframe(
            spark, rows, "position int, feature string, weight double"
        )


@dataclass(frozen=True)
class Examples:
    """Labeled records, standardized over the full dataset and then split 8:1:1 by passenger."""

    preparation: PassengerPreprocessor
    rows: DataFrame

    @classmethod
    def of(cls, labeled_df: DataFrame) -> Self:
        """Build the examples, fitting the preprocessor in one pass. Rows are evaluated lazily."""
        encoded_df = encode(labeled_df)
        preprocessor = PassengerPreprocessor.fit(encoded_df)
        return cls(
            preprocessor,
            split_by_key(preprocessor.transform(encoded_df), "passenger_id"),
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Build the examples from the ``passengers`` table."""
        return cls.of(read_labeled(spark, data_dir))

    def fit(self, settings: SvmSettings = SvmSettings()) -> SurvivalModel:
        """Train one model on the train split."""
        state = fit_svm(self.rows.filter(in_split("train")), FEATURES, settings)
        return SurvivalModel(self.preparation, state.weights)

    def trainer(self, targets: Mapping[Hashable, Column]) -> SvmTrainer:
        """Create a trainer that fits several models at once on these rows."""
        return SvmTrainer(
            repartition_if_needed(self.rows, LIGHT_TASK_BYTES),
            array(*FEATURES),
            len(FEATURES),
            targets,
        )


def load_or_train(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> SurvivalModel:
    """Load the model from ``model_dir`` if given, otherwise train the default model."""
    if model_dir:
        return SurvivalModel.load(Store(spark, model_dir))
    return Examples.read(spark, data_dir).fit()


def get_or_create_model(
    store: Store, data_dir: str, model_dir: str | None = None
) -> SurvivalModel:
    """Return the store's model, first saving one from ``load_or_train`` if none exists."""
    if not store.has("model"):
        load_or_train(store.spark, data_dir, model_dir).save(store)
    return SurvivalModel.load(store)
