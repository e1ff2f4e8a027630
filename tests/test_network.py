from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when, xxhash64

from classmill.models import blocks, network_training
from classmill.models.named_network import NamedNetwork
from classmill.models.network import Network
from classmill.models.network_training import NetworkSettings, NetworkTrainer
from classmill.sources.schemas import TABLE_SCHEMAS
from classmill.sources.store import Progress
from classmill.sources.tables import create_small_dataframe
from tests import brute_force
from tests.support import simulate_executor_loss

RNG = np.random.default_rng(6)
X = RNG.normal(size=(250, 3))
LABELS = (X[:, 0] * X[:, 1] > 0).astype(int)
NUM_TRAIN_ROWS = 200
LAYER_SIZES = (3, 5, 4, 1)
FAST_SETTINGS = NetworkSettings(hidden=(5, 4), epochs=3, shard_rows=70)
NETWORK = Network(
    LAYER_SIZES, RNG.normal(size=len(Network.initial(LAYER_SIZES, seed=0).parameters))
)


@pytest.fixture(scope="module")
def examples(spark):
    rows = (
        (
            key,
            "fit" if key < NUM_TRAIN_ROWS else "validation",
            int(LABELS[key]),
            X[key].tolist(),
        )
        for key in range(len(X))
    )
    return create_small_dataframe(
        spark, rows, "key bigint, split string, label int, features array<double>"
    )


def train(examples, settings=FAST_SETTINGS, checkpoint=None, stop_after=None):
    with NetworkTrainer(examples, "key", 3, settings) as trainer:
        return trainer.fit(checkpoint, stop_after)


def loss_on(rows, parameters) -> float:
    probabilities = brute_force.predict_proba_from_layers(
        Network(LAYER_SIZES, parameters).layers, X[rows]
    )
    return brute_force.mean_log_loss(probabilities, LABELS[rows])


class TestNetwork:
    def test_initializes_with_small_weights_and_zero_biases(self):
        network = Network.initial((35, 40, 30, 1), seed=1)
        assert len(network.parameters) == 2_701
        assert 0.049 < np.abs(network.parameters).max() <= 0.05
        assert not any(layer[-1].any() for layer in network.layers)

    def test_gradient_matches_finite_differences(self):
        network = Network(LAYER_SIZES, NETWORK.parameters / 2)
        expected = brute_force.numeric_gradient(
            partial(loss_on, slice(None)), network.parameters
        )
        assert network.gradient(X, LABELS)[0] / len(X) == pytest.approx(
            expected, abs=1e-7
        )

    def test_dataframe_round_trip_preserves_predictions(self, spark, examples):
        scored_df = Network.from_frame(NETWORK.to_frame(spark)).transform(
            examples, "features"
        )
        expected = brute_force.predict_proba_from_layers(NETWORK.layers, X)
        rows = scored_df.orderBy("key").collect()
        assert [row.probability for row in rows] == pytest.approx(expected)
        assert [row.prediction for row in rows] == list(expected > 0.5)

    def test_probabilities_are_independent_of_batch_size(self, spark):
        network = Network.initial((35, 40, 30, 1), seed=2)
        network = Network(network.sizes, network.parameters * 10)
        features = expr("transform(sequence(1, 35), i -> sin(i * (1 + id % 5)))")
        probabilities = set()
        for num_rows in (5, 23, 3_001):
            scored_df = network.transform(
                spark.range(num_rows, numPartitions=5), features
            )
            probabilities.update(row.probability for row in scored_df.collect())
        assert len(probabilities) == 5

    def test_extreme_logits_saturate_and_zero_logit_predicts_class_zero(self, spark):
        network = Network.from_layers([np.array([[1.0], [0.0]])])
        df = create_small_dataframe(
            spark, zip([[-1e308], [-700.0], [0.0], [1e308]]), "x array<double>"
        )
        actual = [row[1:] for row in network.transform(df, "x").collect()]
        assert actual == [(0.0, 0), (0.0, 0), (0.5, 0), (1.0, 1)]


class TestTraining:
    def test_single_shard_matches_mini_batch_adam(self, examples):
        def compute_batch_gradient(batch, parameters):
            return Network(LAYER_SIZES, parameters).gradient(X[batch], LABELS[batch])[
                0
            ] / len(batch)

        train_df = examples.filter("split = 'fit'").orderBy(xxhash64("key"))
        keys, batches = [row.key for row in train_df.collect()], []
        for epoch in (1, 2, 3):
            shuffled_keys = np.random.default_rng(
                [FAST_SETTINGS.seed, epoch, 0]
            ).permutation(keys)
            batches += np.split(shuffled_keys, range(30, NUM_TRAIN_ROWS, 30))
        initial_parameters = Network.initial(LAYER_SIZES, FAST_SETTINGS.seed).parameters
        expected = brute_force.adam(
            initial_parameters,
            [partial(compute_batch_gradient, batch) for batch in batches],
        )

        single_shard_settings = replace(FAST_SETTINGS, shard_rows=NUM_TRAIN_ROWS)
        assert train(
            examples, single_shard_settings
        ).network.parameters == pytest.approx(expected, rel=1e-7)

    def test_multiple_shards_learn_nonlinear_decision_boundary(self, examples):
        two_shard_settings = NetworkSettings(
            hidden=(16,), batch_size=5, rate=0.02, shard_rows=NUM_TRAIN_ROWS // 2
        )
        history = train(examples, two_shard_settings).history
        assert history[-1].loss < history[0].loss / 2
        assert history[-1].val_acc > 0.85

    def test_validation_uses_end_of_epoch_weights(self, spark, examples, store):
        losses = []
        for num_partitions in (1, 5, 2):
            state = train(
                examples.repartition(num_partitions),
                FAST_SETTINGS,
                Progress(store),
                stop_after=1,
            )
            losses.append(
                loss_on(slice(NUM_TRAIN_ROWS, None), state.network.parameters)
            )
        assert [epoch.val_loss for epoch in state.history] == pytest.approx(
            losses, rel=1e-12
        )
        assert {(epoch.fit_rows, epoch.validation_rows) for epoch in state.history} == {
            (200, 50)
        }

    def test_is_deterministic_across_restarts_executor_loss_and_repartitioning(
        self, spark, examples, store
    ):
        class ExecutorLossCheckpoint(Progress):
            def save(self, state):
                super().save(state)
                simulate_executor_loss(spark)

        train(examples.repartition(3), FAST_SETTINGS, Progress(store), stop_after=1)
        resumed = train(examples, FAST_SETTINGS, ExecutorLossCheckpoint(store))
        uninterrupted = train(examples)
        assert resumed.to_document() == uninterrupted.to_document()

    def test_validation_labels_do_not_leak_into_training(self, examples):
        label = when(col("split") == "fit", col("label")).otherwise(1 - col("label"))
        flipped_state = train(examples.withColumn("label", label))
        assert list(flipped_state.network.parameters) == list(
            train(examples).network.parameters
        )

    def test_shard_count_scales_with_row_count(self):
        row_counts = [0, 2_000, 2_001, 10**6, 10**12]
        assert list(map(NetworkSettings().shard_count, row_counts)) == [
            1,
            1,
            2,
            500,
            500_000_000,
        ]

    def test_result_is_independent_of_block_size_and_task_count(
        self, examples, monkeypatch
    ):
        expected = train(examples)
        monkeypatch.setattr(blocks, "_VALUES_PER_BLOCK", 50)
        monkeypatch.setattr(network_training, "_SINGLE_SHARD_TASKS", 2)
        state = train(examples)
        assert (state.history[0].fit_rows, state.history[0].validation_rows) == (
            200,
            50,
        )
        assert state.network.parameters == pytest.approx(
            expected.network.parameters, rel=1e-7
        )

    def test_rejects_invalid_settings(self):
        with pytest.raises(ValueError, match="positive"):
            NetworkSettings(batch_size=0)


class TestNamedNetwork:
    @pytest.fixture
    def links(self) -> list[dict]:
        """Return the edges of a fully connected network, plus a duplicate and dangling edges."""
        units = [["x0", "x1", "x2"], ["a", "b", "c"], ["d", "e"], ["out"]]
        edges = [
            (layer, source, unit)
            for layer in (1, 2, 3)
            for source in [*units[layer - 1], "bias"]
            for unit in units[layer]
        ]
        edges += [
            (3, "d", "out"),
            (2, "nowhere", "d"),
            (3, "e", "unused"),
            (4, "out", "out"),
        ]
        weights = np.random.default_rng(7).normal(0.2, 0.5, len(edges)).tolist()
        rows = ((f"link {i:02d}", *edges[i], weights[i]) for i in range(len(edges)))
        return [
            dict(zip(TABLE_SCHEMAS["network_weights"].names, row, strict=True))
            for row in rows
        ]

    def probabilities(self, links, weights, rows=40):
        links = [
            {**link, "weight": weight}
            for link, weight in zip(links, weights, strict=True)
        ]
        named_inputs = (
            {f"x{i}": value for i, value in enumerate(row)} for row in X[:rows]
        )
        return [
            brute_force.predict_proba_from_edges(links, inputs)
            for inputs in named_inputs
        ]

    def test_matrix_forward_pass_matches_edge_list_reference(self, links):
        named_network = NamedNetwork(links)
        expected = self.probabilities(links, named_network.weights)
        assert named_network.network.activations(X[:40])[-1] == pytest.approx(expected)

    def test_fine_tuning_matches_full_batch_adam_with_frozen_first_layer(
        self, examples, links
    ):
        def loss(weights):
            return brute_force.mean_log_loss(
                self.probabilities(links, weights), LABELS[:40]
            )

        def gradient(weights):
            is_trainable = [link["layer"] > 1 for link in links]
            return brute_force.numeric_gradient(loss, weights) * is_trainable

        named_network = NamedNetwork(links)
        tuned_network = named_network.fine_tune(
            examples.filter("key < 40").repartition(3), col("features"), 4
        )
        expected = brute_force.adam(named_network.weights, [gradient] * 4)
        assert tuned_network.weights == pytest.approx(expected, abs=1e-9)
        assert list(tuned_network.weights) != list(named_network.weights)

    def test_fine_tuning_on_empty_input_is_noop(self, examples, links):
        assert (
            NamedNetwork(links).fine_tune(examples.limit(0), col("features"), 2).links
            == links
        )
