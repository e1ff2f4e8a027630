import tracemalloc
from dataclasses import astuple
from math import nan
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array_repeat, col

from classmill.models import blocks, tree_passes, tree_splits, tree_table, tree_training
from classmill.models.tree import DecisionTree, Node, predict_each
from classmill.models.tree_table import StoredTree, load_tree, evaluate_trees
from classmill.models.tree_training import TreeSettings, TreeTrainer, fit_tree
from classmill.operators.binning import compute_exact_thresholds, count_feature_values
from classmill.session import configured
from classmill.sources.store import Progress
from classmill.sources.tables import create_small_dataframe
from classmill.streaming.runs import append_rows, stream_files
from tests import brute_force
from tests.support import evaluate, simulate_executor_loss, collect_sorted_tuples

CLASSES = 4
SETTINGS = [
    TreeSettings("gini", max_depth=7, max_bins=300),
    TreeSettings("gini", max_depth=2, max_bins=300),
    TreeSettings("entropy", max_depth=6, max_bins=5),
    TreeSettings("entropy", max_depth=0, max_bins=2),
]


def make_rows() -> tuple[np.ndarray, np.ndarray]:
    """Generate labeled continuous, sparse, constant and duplicate features; a third of the rows are copies of the first."""
    rng = np.random.default_rng(4)
    continuous = rng.normal(size=600)
    discrete = rng.integers(-2, 3, 600)
    sparse = rng.integers(1, 256, 600) * (rng.random(600) < 0.3)
    x = np.column_stack([np.full(600, 7), discrete, discrete, sparse, continuous])
    x[400:] = x[0]
    labels = (x[:, 4] > 0.3) + 2 * ((x[:, 1] > 0) ^ (x[:, 3] > 100))
    return x, np.where(rng.random(600) < 0.1, rng.integers(0, CLASSES, 600), labels)


X, LABELS = make_rows()


def make_training_df(spark, x, labels):
    rows = zip(x.astype(float).tolist(), labels.tolist(), strict=True)
    return create_small_dataframe(spark, rows, "x array<double>, label int")


@pytest.fixture(scope="module")
def trainer(spark):
    with TreeTrainer(
        make_training_df(spark, X, LABELS), "x", 5, CLASSES, [2, 5, 300]
    ) as trainer:
        yield trainer


@pytest.fixture(scope="module")
def expected():
    return [
        brute_force.tree_nodes(X, LABELS, *astuple(settings)) for settings in SETTINGS
    ]


def extract_nodes(training_results) -> list[list[tuple]]:
    return [[node[:6] for node in tree.nodes] for tree, _ in training_results]


class TestTraining:
    @pytest.mark.parametrize(
        "share", [0, 0.25, 2], ids=["by levels", "mixed", "by subtrees"]
    )
    def test_trees_match_exhaustive_search(self, trainer, expected, monkeypatch, share):
        monkeypatch.setattr(tree_training, "SUBTREE_SHARE", share)
        assert extract_nodes(trainer.grow(SETTINGS)) == expected

    def test_histogram_aggregation_is_independent_of_chunking(
        self, trainer, expected, monkeypatch
    ):
        monkeypatch.setattr(blocks, "FAN_IN", 0)
        monkeypatch.setattr(tree_splits, "_VALUES_AT_ONCE", 100)
        assert extract_nodes(trainer.grow(SETTINGS)) == expected

    def test_training_resumes_from_last_checkpoint(
        self, spark, trainer, expected, store
    ):
        class InterruptingCheckpoint(Progress):
            def save(self, state):
                super().save(state)
                raise InterruptedError

        for _ in range(2):
            with pytest.raises(InterruptedError):
                trainer.grow(SETTINGS, InterruptingCheckpoint(store, "rows"))
        simulate_executor_loss(spark)
        assert (
            extract_nodes(trainer.grow(SETTINGS, Progress(store, "rows"))) == expected
        )
        with patch.object(trainer, "blocks", None):
            assert (
                extract_nodes(trainer.grow(SETTINGS, Progress(store, "rows")))
                == expected
            )

    def test_predictions_match_spark_ml_for_low_cardinality_features(self, spark):
        rng = np.random.default_rng(5)
        x = rng.integers(0, 4, (2_000, 6))
        labels = (x[:, 0] + x[:, 1] * x[:, 2] + rng.integers(0, 3, 2_000)) // 4
        df = make_training_df(spark, x, labels).withColumn(
            "features", array_to_vector("x")
        )
        spark_model = DecisionTreeClassifier(
            impurity="entropy", maxDepth=4, maxBins=32
        ).fit(df)
        tree = fit_tree(df, "x", 6, CLASSES, TreeSettings("entropy", 4, 32))
        predictions_df = spark_model.transform(df).withColumn(
            "ours", predict_each([tree], "x")[0]
        )
        assert predictions_df.filter("prediction = ours").count() == len(x)

    @pytest.mark.parametrize("held_cells", [40, 4_000, 10**6])
    def test_task_histogram_aggregation_is_independent_of_memory_budget(
        self, trainer, expected, monkeypatch, held_cells
    ):
        monkeypatch.setattr(blocks, "_VALUES_PER_BLOCK", 120)
        monkeypatch.setattr(blocks, "_VALUES_PER_BUNDLE", 120)
        monkeypatch.setattr(tree_passes, "_HELD_CELLS", held_cells)
        with blocks.Blocks(
            blocks.repack(trainer.blocks.frame, "x", np.copy).coalesce(2)
        ) as small_blocks:
            monkeypatch.setattr(trainer, "blocks", small_blocks)
            assert extract_nodes(trainer.grow(SETTINGS)) == expected

    @pytest.mark.usefixtures("no_broadcast")
    def test_oversized_trees_match_in_memory_nodes_and_metrics(
        self, spark, trainer, expected, monkeypatch
    ):
        examples_df = make_training_df(spark, X + 0.01, LABELS)
        in_memory = [tree for tree, _ in trainer.grow(SETTINGS)]
        monkeypatch.setattr(tree_table, "HELD_NODES", 7)
        stored = [tree for tree, _ in trainer.grow(SETTINGS)]
        assert [isinstance(tree, StoredTree) for tree in stored] == [
            True,
            False,
            True,
            False,
        ]
        assert [
            collect_sorted_tuples(tree.to_frame(spark).drop("gain")) for tree in stored
        ] == expected

        in_memory, stored = ([*trees, trees[0].cut(4)] for trees in (in_memory, stored))
        assert [tree.summary() for tree in stored] == [
            tree.summary() for tree in in_memory
        ]
        actual_metrics, expected_metrics = (
            evaluate_trees(trees, examples_df, "x") for trees in (stored, in_memory)
        )
        assert [metrics[:2] for metrics in actual_metrics] == [
            metrics[:2] for metrics in expected_metrics
        ]

    def test_training_time_covers_only_each_trees_own_levels(self, trainer):
        deep_seconds, shallow_seconds, _, root_only_seconds = (
            seconds for _, seconds in trainer.grow(SETTINGS)
        )
        assert deep_seconds > shallow_seconds > root_only_seconds > 0

    def test_rejects_invalid_settings(self):
        with pytest.raises(ValueError, match="gini or entropy"):
            TreeSettings("variance")

    @pytest.mark.usefixtures("many_slices")
    def test_thresholds_are_exact_quantiles(self, spark):
        thresholds_df = compute_exact_thresholds(
            count_feature_values(make_training_df(spark, X, LABELS), "x"), [7, 1_000]
        )
        assert collect_sorted_tuples(
            thresholds_df.select("bins", "feature", "threshold")
        ) == [
            (bins, feature, threshold)
            for bins in (7, 1_000)
            for feature in range(5)
            for threshold in brute_force.compute_split_thresholds(X[:, feature], bins)
        ]


class TestWorkerMemory:
    def test_float_block_among_uint8_blocks_does_not_inflate_coalesced_size(self):
        input_blocks = [
            {"x": np.full((256, 1_024), value, np.uint8)} for value in range(70)
        ]
        input_blocks[30] = {"x": np.full((256, 1_024), 0.5)}
        coalesced = [block["x"] for block in blocks.coalesce_blocks(input_blocks)]
        assert max(x.nbytes for x in coalesced) <= 8 << 20
        assert len(coalesced) < len(input_blocks) / 10
        first_column = np.concatenate([x[:, 0] for x in coalesced])
        assert np.array_equal(
            first_column, np.concatenate([block["x"][:, 0] for block in input_blocks])
        )

    def test_subtree_training_does_not_copy_rows(self):
        labels = np.arange(40_000) % 2
        binned_features = np.zeros((len(labels), 784), np.uint8)
        binned_features[:, 5] = labels
        bin_edges = [np.zeros(1)] * 784
        search = tree_splits.SplitSearch(
            tree_splits.Candidates(bin_edges, bin_edges), "gini", 2
        )
        tracemalloc.start()
        try:
            nodes = list(search.subtree(binned_features, labels, "T", 3))
            _, peak_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        actual = sorted(
            (node.node_path, node.feature, node.row_count) for node in nodes
        )
        assert actual == [("T", 5, 40_000), ("TL", None, 20_000), ("TR", None, 20_000)]
        assert peak_bytes < binned_features.nbytes / 4

    def test_arrow_batch_size_is_capped_regardless_of_session_config(
        self, spark, monkeypatch
    ):
        def unpack_with_size_check(batches):
            for batch in batches:
                if batch.nbytes > 4 << 20:
                    raise ValueError(f"a batch of {batch.nbytes} bytes")
                yield from blocks.unpack([batch])

        monkeypatch.setattr(tree_training, "unpack", unpack_with_size_check)
        monkeypatch.setattr(tree_passes, "unpack", unpack_with_size_check)
        label = (col("id") % 2).cast("int")
        columns = array_repeat(label, 784).alias("x"), label.alias("label")
        examples_df = spark.range(8_000, numPartitions=1).select(*columns)
        config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
        with configured(spark, {config_key: "64m"}):
            tree = fit_tree(examples_df, "x", 784, 2)
            assert spark.conf.get(config_key) == "64m"
        assert tree.summary() == (1, 2, 8_000, 8_000)

    def test_subtree_nodes_can_be_emitted_in_multiple_batches(
        self, trainer, expected, monkeypatch
    ):
        monkeypatch.setattr(tree_training, "SUBTREE_SHARE", 2)
        monkeypatch.setattr(tree_passes, "_NODES_PER_BATCH", 3)
        assert extract_nodes(trainer.grow(SETTINGS)) == expected


class TestTraversal:
    def walk(self, spark, nodes, vectors):
        df = create_small_dataframe(spark, zip(vectors), "x array<int>")
        scored_df = DecisionTree((Node(*node) for node in nodes), width=2).transform(
            df, "x"
        )
        return [(row.node_path, row.prediction) for row in scored_df.collect()]

    def test_value_at_threshold_goes_left(self, spark):
        nodes = [("T", 1, 5.0, 0), ("TL", None, None, 1), ("TR", None, None, 2)]
        assert self.walk(spark, nodes, [[9, 5], [0, 6]]) == [("TL", 1), ("TR", 2)]

    @pytest.mark.parametrize(
        "test", [(None, 5.0), (0, None), (0, nan), (-1, 5.0), (2, 5.0)]
    )
    def test_stops_at_node_with_invalid_split(self, spark, test):
        nodes = [("T", *test, 0), ("TL", None, None, 1), ("TR", None, None, 2)]
        assert self.walk(spark, nodes, [[0, 0]]) == [("T", 0)]

    def test_stops_at_parent_when_child_is_missing(self, spark):
        nodes = [("T", 0, 5.0, 0), ("TR", None, None, 2), ("TLL", None, None, 3)]
        assert self.walk(spark, nodes, [[0, 0], [9, 0]]) == [("T", 0), ("TR", 2)]

    def test_single_expression_scores_multiple_trees(self, spark):
        stump = [
            Node("T", 0, 5.0, 7),
            Node("TL", None, None, 1),
            Node("TR", None, None, 2),
        ]
        trees = [
            DecisionTree(stump, 1).cut(0),
            DecisionTree([], 1),
            DecisionTree(stump, 1),
        ]
        actual = evaluate(spark, [[5], [6]], "array<int>", predict_each(trees, "value"))
        assert actual == [[7, None, 1], [7, None, 2]]

    @pytest.mark.parametrize("nodes", [[], [("TL", None, None, 1)]])
    def test_prediction_is_null_without_root(self, spark, nodes):
        assert self.walk(spark, nodes, [[0, 0]]) == [(None, None)]


class TestStoredTree:
    @pytest.fixture
    def damaged(self) -> DecisionTree:
        """Build a deep random tree with some missing nodes and some invalid splits."""
        rng = np.random.default_rng(9)
        nodes = []
        paths = ["T"]
        while paths:
            path = paths.pop()
            split = int(rng.integers(12)), float(rng.normal() / 3)
            if len(path) > 3 and rng.random() < 0.1:
                split = [(None, 0.0), (0, None), (0, nan), (12, 0.0)][len(nodes) % 4]
            nodes.append(Node(path, *split, len(nodes)))
            paths += (
                path + side for side in "LR" if len(path) < 11 and rng.random() < 0.97
            )
        return DecisionTree(nodes, width=12)

    def test_traversal_matches_in_memory_tree(self, spark, damaged, monkeypatch, store):
        monkeypatch.setattr(tree_table, "HELD_NODES", 4)
        stored = load_tree(damaged.to_frame(spark), damaged.width)
        assert (len(stored.top.nodes), stored.depth) == (3, 10)

        x = np.random.default_rng(10).normal(size=(500, 12))
        df = store.write("rows", make_training_df(spark, x, np.arange(500)))
        is_valid = col("label") % 50 > 0
        expected = collect_sorted_tuples(damaged.transform(df, "x", is_valid))
        assert collect_sorted_tuples(stored.transform(df, "x", is_valid)) == expected
        stream_df = stream_files(spark, store.current("rows").path, df.schema)
        assert (
            collect_sorted_tuples(
                append_rows(stored.transform(stream_df, "x", is_valid), store, "out")
            )
            == expected
        )
