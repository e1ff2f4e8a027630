"""A stored three-layer network with named inputs and units.

Each row of the weights table is a link: ``link_name, layer, from_unit, to_unit, weight``. A unit's
pre-activation is the weighted sum over its incoming links. The ``bias`` unit is always 1, and a
source unit missing from the previous layer is treated as 0.
"""

from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from classmill.models.blocks import Block, Blocks, Sums, pack, repack
from classmill.models.network import BIAS_INDEX, MAX_WEIGHTS, Adam, Network
from classmill.sources.schemas import TABLE_SCHEMAS
from classmill.sources.tables import (
    collect_bounded,
    create_small_dataframe,
    repartition_if_needed,
)

BIAS = "bias"
OUTPUT = "out"


class NamedNetwork:
    """Named links and their mapping to the parameter indices of a ``Network``."""

    def __init__(self, links: Iterable[dict]):
        self.links = sorted(links, key=lambda link: link["link_name"])
        self.weights = np.array([link["weight"] for link in self.links], float)
        self.inputs = self._names(1, "from_unit")
        unit_names = [
            self.inputs,
            self._names(1, "to_unit"),
            self._names(2, "to_unit"),
            [OUTPUT],
        ]
        self._sizes = tuple(map(len, unit_names))
        self._size = sum(
            (fan_in + 1) * fan_out for fan_in, fan_out in pairwise(self._sizes)
        )
        self._slots = self._find_slots(unit_names)

    @classmethod
    def from_frame(cls, links_df: DataFrame) -> Self:
        """Load a network from a DataFrame with the ``network_weights`` schema."""
        rows = collect_bounded(links_df, MAX_WEIGHTS, "links in a network")
        return cls(row.asDict() for row in rows)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the links as a DataFrame with the ``network_weights`` schema."""
        return create_small_dataframe(
            spark, self.links, TABLE_SCHEMAS["network_weights"].toDDL()
        )

    @property
    def network(self) -> Network:
        """The equivalent dense network, with input features ordered as in ``inputs``."""
        return self._dense(self.weights)

    def fine_tune(
        self,
        train_df: DataFrame,
        features: Column,
        steps: int = 15,
        learning_rate: float = 0.001,
    ) -> Self:
        """Fine-tune layers 2 and 3 against ``label`` with full-batch Adam, freezing layer 1.

        Layer 1 activations are computed once and cached. Each step then sums the exact gradient
        over all rows, so the result is independent of partitioning.
        """
        pretrained = self.network
        num_frozen = pretrained.layers[0].size
        packed_df = pack(
            repartition_if_needed(train_df).select(features.alias("x"), "label")
        )
        weights, adam = self.weights, Adam()
        with Blocks(
            repack(packed_df, "x", lambda x: pretrained.activations(x)[1])
        ) as blocks:
            for _ in range(steps):
                gradient = _mean_gradient(blocks, self._dense(weights).layers[1:])
                adam = adam.after(np.pad(gradient, (num_frozen, 1))[self._slots])
                weights = weights + adam.change(learning_rate)
        link_weights = zip(self.links, weights.tolist(), strict=True)
        return NamedNetwork({**link, "weight": weight} for link, weight in link_weights)

    def _names(self, layer: int, endpoint: str) -> list[str]:
        return sorted(
            {link[endpoint] for link in self.links if link["layer"] == layer} - {BIAS}
        )

    def _find_slots(self, unit_names: Sequence[list[str]]) -> np.ndarray:
        """Return each link's parameter index. Dangling links share a sentinel one past the end."""
        matrices = Network(self._sizes, np.arange(self._size)).layers
        unit_indices = [
            {name: index for index, name in enumerate(names)} for names in unit_names
        ]

        def get_param_index(layer: int, from_unit: str, to_unit: str, **_) -> int:
            if not 1 <= layer <= len(matrices) or to_unit not in unit_indices[layer]:
                return self._size
            row = (
                BIAS_INDEX
                if from_unit == BIAS
                else unit_indices[layer - 1].get(from_unit)
            )
            return (
                self._size
                if row is None
                else matrices[layer - 1][row, unit_indices[layer][to_unit]]
            )

        return np.array([get_param_index(**link) for link in self.links], int)

    def _dense(self, weights: np.ndarray) -> Network:
        weight_sums = np.bincount(self._slots, weights, minlength=self._size + 1)
        return Network(self._sizes, weight_sums[:-1].astype(float))


def _mean_gradient(blocks: Blocks, layers: Sequence[np.ndarray]) -> np.ndarray:
    """Return the gradient of the mean cross-entropy over all rows, or zeros for empty input."""
    network = Network.from_layers(layers)

    def compute_block_gradient(block: Block) -> Sums:
        gradient, _ = network.gradient(block["x"], block["label"])
        return {"gradient": gradient, "rows": len(block["label"])}

    sums = blocks.sum(compute_block_gradient, gradient=len(network.parameters), rows=())
    return sums["gradient"] / max(sums["rows"], 1)
