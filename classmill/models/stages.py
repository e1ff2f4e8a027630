"""``pyspark.ml`` estimators for the SVM, decision tree and neural network classifiers.

They can follow Spark's feature stages in a ``Pipeline``, are saved and loaded with it, and
work with ``ParamGridBuilder`` and Spark's tuning tools. Parameter names match the fields of
``SvmSettings``, ``TreeSettings`` and ``NetworkSettings``. Features may be vectors or arrays, and
``prediction`` is a double, as Spark's evaluators expect.
"""

from abc import abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, replace

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, pi, transform, xxhash64

from classmill.functions.arrays import constant_array, dot_product
from classmill.models.network import Network
from classmill.models.network_training import NetworkSettings, NetworkTrainer
from classmill.models.svm import SvmSettings, with_margin
from classmill.models.svm_trainer import SvmRun, SvmTrainer, target
from classmill.models.tree_table import Tree, load_tree
from classmill.models.tree_training import TreeSettings, TreeTrainer
from classmill.operators.ordering import number_duplicates


def _param(name: str, doc: str, type_converter: Callable) -> Param:
    return Param(Params._dummy(), name, doc, type_converter)


class _BaseStage(HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _features(self, dataset: DataFrame) -> Column:
        features_col = self.getFeaturesCol()
        if isinstance(dataset.schema[features_col].dataType, VectorUDT):
            return vector_to_array(col(features_col))
        return col(features_col)


class _BaseModel(_BaseStage, Model):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self._score(dataset, self._features(dataset))
        return scored_df.withColumn("prediction", col("prediction").cast("double"))

    @abstractmethod
    def _score(self, dataset: DataFrame, features: Column) -> DataFrame:
        """Add ``prediction`` and the model-specific score column."""


class _BaseClassifier(_BaseStage, HasLabelCol, Estimator):
    _DEFAULTS: SvmSettings | TreeSettings | NetworkSettings

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(**asdict(self._DEFAULTS))

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple]:
        """Fit all param maps on one cached dataset, unless any overrides an input column."""
        if any(
            self.featuresCol in params or self.labelCol in params
            for params in paramMaps
        ):
            return super().fitMultiple(dataset, paramMaps)
        return enumerate(
            self._fit_all(dataset, [self.copy(params) for params in paramMaps])
        )

    def _fit(self, dataset: DataFrame) -> _BaseModel:
        return self._fit_all(dataset, [self])[0]

    def _fit_all(
        self, dataset: DataFrame, estimators: Sequence[Params]
    ) -> list[_BaseModel]:
        defaults = asdict(self._DEFAULTS)
        settings_grid = [
            replace(
                self._DEFAULTS,
                **{name: estimator.getOrDefault(name) for name in defaults},
            )
            for estimator in estimators
        ]
        label = col(self.getLabelCol()).cast("int")
        train_df = dataset.select(
            self._features(dataset).alias("features"), label.alias("label")
        )
        first_row = train_df.select(array_size("features")).first()
        if first_row is None:
            raise ValueError("cannot fit a classifier without rows")
        models = self._train(train_df, first_row[0], settings_grid)
        return [model._set(featuresCol=self.getFeaturesCol()) for model in models]

    @abstractmethod
    def _train(
        self, train_df: DataFrame, width: int, settings_grid: Sequence
    ) -> Iterator[_BaseModel]:
        """Train one model per ``settings_grid`` entry on the ``features`` and ``label`` columns."""


class SvmModel(_BaseModel):
    """A fitted linear SVM. Adds ``margin`` and ``prediction`` columns."""

    weights = _param("weights", "one weight per feature", TypeConverters.toListFloat)

    def _score(self, dataset: DataFrame, features: Column) -> DataFrame:
        weights = constant_array(self.getOrDefault(self.weights), "double")
        return with_margin(dataset, dot_product(features, weights))


class SvmClassifier(_BaseClassifier):
    """Trains a linear SVM on 0/1 labels. Models in a grid search share passes over the data."""

    _DEFAULTS = SvmSettings()
    iterations = _param(
        "iterations", "the greatest number of iterations", TypeConverters.toInt
    )
    step = _param("step", "the first iteration's step size", TypeConverters.toFloat)
    regularization = _param(
        "regularization", "the L2 penalty's weight", TypeConverters.toFloat
    )

    def _train(
        self, train_df: DataFrame, width: int, settings_grid: Sequence
    ) -> Iterator[SvmModel]:
        with SvmTrainer(
            train_df, col("features"), width, {"train": target()}
        ) as trainer:
            states = trainer.fit([SvmRun(settings) for settings in settings_grid])
        return (SvmModel(weights=state.weights) for state in states)


class TreeModel(_BaseModel):
    """A fitted decision ``tree``, saved as a node table. Adds ``node_path`` and ``prediction``."""

    width = _param("width", "the number of features", TypeConverters.toInt)

    def __init__(self, tree: Tree | None = None, **params):
        super().__init__(**params)
        self.tree = tree

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TreeReader(cls)

    def write(self) -> DefaultParamsWriter:
        return _TreeWriter(self)

    def _score(self, dataset: DataFrame, features: Column) -> DataFrame:
        return self.tree.transform(dataset, features)


class _TreeWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.tree.to_frame(self.sparkSession).write.parquet(f"{path}/nodes")


class _TreeReader(DefaultParamsReader):
    def load(self, path: str) -> TreeModel:
        model = super().load(path)
        nodes_df = self.sparkSession.read.parquet(f"{path}/nodes")
        model.tree = load_tree(nodes_df, model.getOrDefault(model.width))
        return model


class TreeClassifier(_BaseClassifier):
    """Trains a tree on zero-based labels. Models in a grid search share passes over the data."""

    _DEFAULTS = TreeSettings()
    impurity = _param("impurity", "gini or entropy", TypeConverters.toString)
    max_depth = _param(
        "max_depth", "the depth limit; the root has 0", TypeConverters.toInt
    )
    max_bins = _param(
        "max_bins", "the equal-frequency bins per feature", TypeConverters.toInt
    )

    def _train(
        self, train_df: DataFrame, width: int, settings_grid: Sequence
    ) -> Iterator[TreeModel]:
        num_classes = train_df.agg(F.max("label")).first()[0] + 1
        max_bins_values = [settings.max_bins for settings in settings_grid]
        with TreeTrainer(
            train_df, "features", width, num_classes, max_bins_values
        ) as trainer:
            results = trainer.grow(settings_grid)
        return (TreeModel(tree, width=width) for tree, _ in results)


class NetworkModel(_BaseModel):
    """A fitted dense network. Adds ``probability`` (of class 1) and ``prediction`` columns."""

    sizes = _param(
        "sizes", "the input width and each layer's units", TypeConverters.toListInt
    )
    weights = _param("weights", "all weights and biases", TypeConverters.toListFloat)

    def _score(self, dataset: DataFrame, features: Column) -> DataFrame:
        sizes = self.getOrDefault(self.sizes)
        weights = self.getOrDefault(self.weights)
        return Network(tuple(sizes), np.array(weights)).transform(dataset, features)


class NetworkClassifier(_BaseClassifier):
    """Trains a dense network on 0/1 labels.

    Each row is keyed by a hash of its content and its index among duplicates, so the weights are
    independent of row order and partitioning.
    """

    _DEFAULTS = NetworkSettings()
    hidden = _param(
        "hidden", "the units of each hidden layer", TypeConverters.toListInt
    )
    epochs = _param(
        "epochs", "the number of passes over all rows", TypeConverters.toInt
    )
    batch_size = _param("batch_size", "the rows per step", TypeConverters.toInt)
    rate = _param("rate", "Adam's learning rate", TypeConverters.toFloat)
    seed = _param(
        "seed", "fixes the first weights and the batches", TypeConverters.toInt
    )
    shard_rows = _param(
        "shard_rows", "the rows between two averagings", TypeConverters.toInt
    )

    def _train(
        self, train_df: DataFrame, width: int, settings_grid: Sequence
    ) -> Iterator[NetworkModel]:
        # Round off partitioning-dependent noise from scalers. The offset makes this work near 0 too.
        rounded_features = transform(
            "features", lambda value: (value + pi()).cast("float")
        )
        extra_cols = {
            "key": xxhash64(rounded_features, "label", "copy"),
            "split": lit("fit"),
        }
        keyed_df = number_duplicates(train_df, "copy").withColumns(extra_cols)
        for settings in settings_grid:
            with NetworkTrainer(keyed_df, "key", width, settings) as trainer:
                network = trainer.fit().network
            yield NetworkModel(sizes=network.sizes, weights=network.parameters)
