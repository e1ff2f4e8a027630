"""Train a dense network on Spark by iterative parameter mixing (McDonald, Hall and Mann, 2010).

One Spark job per mini-batch would be far too slow, so rows are hash-partitioned once by key into
shards whose size is independent of the table size. In each epoch, every shard is reshuffled and
runs mini-batch Adam from the same state. The resulting weights and moments are then averaged,
weighted by row count. Shard assignment and batch order depend only on the data and the settings,
so a run can be reproduced or resumed on a cluster of any size.

Each epoch takes a single pass, which also computes validation metrics for the previous epoch.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import groupby
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from classmill.functions.keys import DEFAULT_SEED
from classmill.models.blocks import Block, Blocks, BlockTrainer, Sums, concatenate, pack
from classmill.models.network import Adam, Network
from classmill.operators.metrics import PROBABILITY_CLIP
from classmill.operators.splits import in_split
from classmill.sources.store import Progress

# Each task trains its shards sequentially. These constants only affect shard-to-task assignment.
_SINGLE_SHARD_TASKS = 256
_SHARDS_PER_TASK = 128

# Length of the array returned by ``_metric_sums``.
_NUM_METRICS = 3

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class NetworkSettings:
    """Hidden layer sizes and training hyperparameters.

    There is one shard per ``shard_rows`` training rows, so an epoch takes about ``shard_rows /
    batch_size`` steps. Larger shards learn more per epoch; smaller ones increase parallelism.
    """

    hidden: tuple[int, ...] = (40, 30)
    epochs: int = 15
    batch_size: int = 30
    rate: float = 0.001
    seed: int = DEFAULT_SEED
    shard_rows: int = 2_000

    def __post_init__(self):
        sizes = self.batch_size, self.shard_rows, *self.hidden
        if min(self.rate, *sizes) <= 0 or min(self.epochs, self.seed) < 0:
            raise ValueError(
                f"sizes and rate must be positive and nothing negative: {self}"
            )

    def shard_count(self, num_fit_rows: int) -> int:
        return max(1, math.ceil(num_fit_rows / self.shard_rows))


@dataclass(frozen=True)
class EpochMetrics:
    """Mean loss and accuracy for one epoch.

    Training metrics use the predictions made while training each batch. Validation metrics use
    the end-of-epoch weights and are ``None`` until the next pass.
    """

    epoch: int
    fit_rows: int
    loss: float | None
    acc: float | None
    validation_rows: int | None = None
    val_loss: float | None = None
    val_acc: float | None = None


@dataclass(frozen=True)
class TrainingState:
    """State needed to resume training. ``history`` has one entry per completed epoch."""

    network: Network
    adam: Adam = Adam()
    history: tuple[EpochMetrics, ...] = ()

    @classmethod
    def from_document(cls, document: dict) -> Self:
        """Deserialize a state from the output of ``to_document``."""
        network, adam = _from_vector(
            tuple(document["sizes"]), np.array(document["vector"])
        )
        return cls(
            network, adam, tuple(EpochMetrics(**epoch) for epoch in document["history"])
        )

    def to_document(self) -> dict:
        """Return the state as a JSON-serializable dict."""
        return {
            "sizes": self.network.sizes,
            "vector": _to_vector(self).tolist(),
            "history": [asdict(epoch) for epoch in self.history],
        }


class NetworkTrainer(BlockTrainer):
    """Trains a network on the ``fit`` split and evaluates it on the ``validation`` split.

    ``df`` must have a unique ``key``, a 0/1 ``label`` and a ``features`` array of length ``width``.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        width: int,
        settings: NetworkSettings = NetworkSettings(),
    ):
        self.settings = settings
        self._sizes = (width, *settings.hidden, 1)
        num_shards = settings.shard_count(df.filter(in_split("fit")).count())
        num_partitions = max(
            min(num_shards, _SINGLE_SHARD_TASKS), num_shards // _SHARDS_PER_TASK
        )
        shard_id = pmod(xxhash64(key), lit(num_shards)).cast("int")
        sharded_df = (
            df.filter(in_split("fit", "validation"))
            .repartitionById(num_partitions, shard_id)
            .sortWithinPartitions(shard_id, xxhash64(key), key)
            .select(
                shard_id.alias("shard"),
                "features",
                "label",
                in_split("fit").alias("is_fitted"),
            )
        )
        self.blocks = Blocks(pack(sharded_df))

    def fit(
        self, checkpoint: Progress | None = None, stop_after: int | None = None
    ) -> TrainingState:
        """Train for the remaining epochs, running at most ``stop_after`` of them.

        If ``checkpoint`` is given, resume from any saved state and save after each epoch.
        """
        if saved_state := checkpoint and checkpoint.load():
            state = TrainingState.from_document(saved_state)
        else:
            state = TrainingState(Network.initial(self._sizes, self.settings.seed))
        for epoch in range(len(state.history) + 1, self.settings.epochs + 1)[
            :stop_after
        ]:
            state = self._train_epoch(state, epoch)
            logger.info("epoch %d has a loss of %s", epoch, state.history[-1].loss)
            if epoch == self.settings.epochs:
                state = self._validate(state)
            if checkpoint:
                checkpoint.save(state.to_document())
        return state

    def _train_epoch(self, state: TrainingState, epoch: int) -> TrainingState:
        settings = self.settings

        def train_shards(blocks: Iterator[Block]) -> Iterator[Sums]:
            for shard_id, shard_blocks in groupby(
                _split_by_shard(blocks), lambda block: int(block["shard"][0])
            ):
                fit_blocks = []
                for block in shard_blocks:
                    yield _validation_metric_sums(state.network, block)
                    fit_blocks.append(_select_rows(block, block["is_fitted"]))
                rows = concatenate(fit_blocks)
                rng = np.random.default_rng([settings.seed, epoch, shard_id])
                rows = _select_rows(rows, rng.permutation(len(rows["label"])))
                shard_state, probabilities = _train_minibatches(
                    state, rows["features"], rows["label"], settings
                )
                yield {"fit": _metric_sums(probabilities, rows["label"])}
                yield {"learned": len(probabilities) * _to_vector(shard_state)}

        sums = self.blocks.sum_partitions(
            train_shards,
            validation=_NUM_METRICS,
            fit=_NUM_METRICS,
            learned=len(_to_vector(state)),
        )
        epoch_metrics = EpochMetrics(epoch, *_average_metrics(sums["fit"]))
        history = (
            *_with_validation_metrics(state.history, sums["validation"]),
            epoch_metrics,
        )
        if not epoch_metrics.fit_rows:
            return replace(state, history=history)
        network, adam = _from_vector(
            self._sizes, sums["learned"] / epoch_metrics.fit_rows
        )
        return TrainingState(network, adam, history)

    def _validate(self, state: TrainingState) -> TrainingState:
        sums = self.blocks.sum(
            partial(_validation_metric_sums, state.network), validation=_NUM_METRICS
        )
        return replace(
            state, history=_with_validation_metrics(state.history, sums["validation"])
        )


def _split_by_shard(blocks: Iterator[Block]) -> Iterator[Block]:
    """Split blocks so that each one contains rows from a single shard."""
    for block in blocks:
        for shard_id in np.unique(block["shard"]):
            yield _select_rows(block, block["shard"] == shard_id)


def _select_rows(block: Block, indexer: np.ndarray) -> Block:
    return {name: values[indexer] for name, values in block.items()}


def _train_minibatches(
    state: TrainingState,
    inputs: np.ndarray,
    labels: np.ndarray,
    settings: NetworkSettings,
) -> tuple[TrainingState, np.ndarray]:
    """Run mini-batch Adam in row order; return the new state and per-row probabilities."""
    network, adam = state.network, state.adam
    probabilities = np.empty(len(labels))
    for start in range(0, len(labels), settings.batch_size):
        batch = slice(start, start + settings.batch_size)
        gradient, probabilities[batch] = network.gradient(inputs[batch], labels[batch])
        adam = adam.after(gradient / len(labels[batch]))
        network = Network(
            network.sizes, network.parameters + adam.change(settings.rate)
        )
    return replace(state, network=network, adam=adam), probabilities


def _to_vector(state: TrainingState) -> np.ndarray:
    """Flatten the weights, Adam moments and step count into a vector to average across shards."""
    adam = state.adam
    vectors = np.broadcast_arrays(state.network.parameters, adam.first, adam.second)
    return np.append(vectors, adam.steps)


def _from_vector(sizes: tuple[int, ...], vector: np.ndarray) -> tuple[Network, Adam]:
    parameters, first_moment, second_moment = np.split(vector[:-1], 3)
    return Network(sizes, parameters), Adam(
        first_moment, second_moment, int(vector[-1])
    )


def _metric_sums(probabilities: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the row count, total log loss and number of correct predictions."""
    clipped = np.clip(probabilities, PROBABILITY_CLIP, 1 - PROBABILITY_CLIP)
    total_loss = -np.log(np.where(labels == 1, clipped, 1 - clipped)).sum()
    return np.array(
        [len(labels), total_loss, np.count_nonzero((probabilities > 0.5) == labels)]
    )


def _validation_metric_sums(network: Network, block: Block) -> Sums:
    validation_mask = ~block["is_fitted"]
    probabilities = network.activations(block["features"][validation_mask])[-1]
    return {"validation": _metric_sums(probabilities, block["label"][validation_mask])}


def _average_metrics(sums: np.ndarray) -> tuple[int, float | None, float | None]:
    num_rows, total_loss, num_correct = sums.tolist()
    return (
        (int(num_rows), total_loss / num_rows, num_correct / num_rows)
        if num_rows
        else (0, None, None)
    )


def _with_validation_metrics(
    history: tuple[EpochMetrics, ...], sums: np.ndarray
) -> tuple[EpochMetrics, ...]:
    """Return the history with validation metrics added to the last epoch."""
    if not history:
        return history
    num_rows, loss, acc = _average_metrics(sums)
    return *history[:-1], replace(
        history[-1], validation_rows=num_rows, val_loss=loss, val_acc=acc
    )
