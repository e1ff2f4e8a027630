"""A dense network for binary classification, with ReLU hidden layers and a sigmoid output."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from classmill.models.blocks import to_numpy
from classmill.sources.tables import collect_bounded, create_small_dataframe

MAX_WEIGHTS = 2_000_000
BIAS_INDEX = -1

_INITIAL_RANGE = (-0.05, 0.05)
_MIN_PROBABILITY = 1e-300

# Adam's decay rates for the first and second moment, and its epsilon (Kingma and Ba, 2015).
_FIRST_DECAY = 0.9
_SECOND_DECAY = 0.999
_EPSILON = 1e-8


@dataclass(frozen=True)
class Network:
    """A dense network defined by its layer ``sizes`` (input first) and flattened ``parameters``."""

    sizes: tuple[int, ...]
    parameters: np.ndarray

    @classmethod
    def from_layers(cls, layers: Sequence[np.ndarray]) -> Self:
        """Build a network from per-layer ``(inputs + 1, units)`` matrices, biases in the last row."""
        sizes = (len(layers[0]) - 1, *(layer.shape[1] for layer in layers))
        return cls(sizes, np.concatenate([layer.ravel() for layer in layers]))

    @classmethod
    def initial(cls, sizes: Sequence[int], seed: int) -> Self:
        """Initialize a network with weights uniform in [-0.05, 0.05] and zero biases."""
        rng = np.random.default_rng(seed)
        weights = [rng.uniform(*_INITIAL_RANGE, shape) for shape in pairwise(sizes)]
        return cls.from_layers([np.pad(layer, [(0, 1), (0, 0)]) for layer in weights])

    @classmethod
    def from_frame(cls, weights_df: DataFrame) -> Self:
        """Load a network from a DataFrame produced by ``to_frame``."""
        links = collect_bounded(weights_df, MAX_WEIGHTS, "weights in a network")
        layers = []
        for layer_num in sorted({link.layer for link in links}):
            layer_links = [link for link in links if link.layer == layer_num]
            sources = [link.from_index for link in layer_links]
            targets = [link.to_index for link in layer_links]
            layers.append(np.zeros((max(sources) + 2, max(targets) + 1)))
            layers[-1][sources, targets] = [link.weight for link in layer_links]
        return cls.from_layers(layers)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the weights as a ``layer, from_index, to_index, weight`` DataFrame.

        Layers are numbered from 1, and biases have a ``from_index`` of -1.
        """
        links = (
            (
                layer_num,
                source if source < len(layer) - 1 else BIAS_INDEX,
                target,
                float(weight),
            )
            for layer_num, layer in enumerate(self.layers, start=1)
            for (source, target), weight in np.ndenumerate(layer)
        )
        return create_small_dataframe(
            spark, links, "layer int, from_index int, to_index int, weight double"
        )

    @cached_property
    def layers(self) -> list[np.ndarray]:
        """The per-layer matrices in ``from_layers`` format, as views into ``parameters``."""
        layers, start = [], 0
        for fan_in, fan_out in pairwise(self.sizes):
            end = start + (fan_in + 1) * fan_out
            layers.append(self.parameters[start:end].reshape(fan_in + 1, fan_out))
            start = end
        return layers

    def activations(
        self, inputs: np.ndarray, matmul: Callable = np.matmul
    ) -> list[np.ndarray]:
        """Run a forward pass, returning the inputs, hidden activations and class 1 probabilities."""
        *hidden, output = self.layers
        activations = [inputs]
        with np.errstate(over="ignore", invalid="ignore"):
            for layer in hidden:
                activations.append(
                    np.maximum(matmul(activations[-1], layer[:-1]) + layer[-1], 0)
                )
            probability = 1 / (
                1 + np.exp(-(matmul(activations[-1], output[:-1]) + output[-1])[:, 0])
            )
        return [*activations, probability]

    def gradient(
        self, inputs: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the summed cross-entropy loss and the predicted probabilities."""
        *activations, probability = self.activations(inputs)
        delta = (probability - labels)[:, None]
        gradients = []
        for layer, layer_input in zip(
            reversed(self.layers), reversed(activations), strict=True
        ):
            gradients += [delta.sum(axis=0), (layer_input.T @ delta).ravel()]
            if layer_input is not inputs:
                delta = delta @ layer[:-1].T * (layer_input > 0)
        return np.concatenate(gradients[::-1]), probability

    def transform(self, df: DataFrame, features: Column | str) -> DataFrame:
        """Add ``probability`` (never null or NaN) and ``prediction`` (1 if probability > 0.5).

        Identical features produce identical probabilities, which preserves ties when ranking.
        """
        # An optimized matmul's summation order would depend on the row's position in the batch.
        rowwise_matmul = partial(np.einsum, "ij,jk->ik")

        @arrow_udf("double")
        def forward(vectors: pa.Array) -> pa.Array:
            inputs = to_numpy(vectors).reshape(len(vectors), self.sizes[0])
            probability = np.nan_to_num(
                self.activations(inputs, rowwise_matmul)[-1], nan=0.5
            )
            return pa.array(np.where(probability < _MIN_PROBABILITY, 0.0, probability))

        # Mark the UDF nondeterministic so the optimizer does not duplicate it in later filters.
        scored_df = df.withColumn("probability", forward.asNondeterministic()(features))
        return scored_df.withColumn(
            "prediction", (col("probability") > 0.5).cast("int")
        )


@dataclass(frozen=True)
class Adam:
    """Adam optimizer state: the first and second moment estimates and the step count."""

    first: np.ndarray | float = 0.0
    second: np.ndarray | float = 0.0
    steps: int = 0

    def after(self, gradient: np.ndarray) -> Self:
        """Return a new optimizer state updated with ``gradient``."""
        first_moment = _FIRST_DECAY * self.first + (1 - _FIRST_DECAY) * gradient
        second_moment = (
            _SECOND_DECAY * self.second + (1 - _SECOND_DECAY) * gradient * gradient
        )
        return Adam(first_moment, second_moment, self.steps + 1)

    def change(self, learning_rate: float) -> np.ndarray:
        """Return the bias-corrected update to add to the parameters for the current step."""
        scale = np.sqrt(self.second / (1 - _SECOND_DECAY**self.steps)) + _EPSILON
        return -learning_rate / (1 - _FIRST_DECAY**self.steps) * self.first / scale
