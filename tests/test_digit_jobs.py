"""Tests for digit jobs that have no reference SQL query, and for job behavior on reruns."""

from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pytest

from classmill.models import tree_table
from classmill.models.tree_training import TreeSettings
from classmill.plans.digits import incremental, job, stored_tree, training
from classmill.plans.digits import sql as digit_sql
from classmill.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    make_line_rows,
    run_sql,
    collect_sorted_tuples,
    write_text_files,
)


@pytest.fixture(scope="module")
def images(awkward_dir):
    """Return the IDs, splits, labels and pixels of the labeled images, sorted by image ID."""
    table = run_sql(digit_sql.SPLITS, awkward_dir).sort_by("image_id")
    return [np.array(column.to_pylist()) for column in table.columns]


def test_default_tree_matches_exhaustive_search(spark, awkward_dir, images):
    _, splits, labels, pixels = images
    train_mask = splits == "train"
    nodes_df = training.digit_tree_reproducible_fit(spark, awkward_dir)
    expected = brute_force.tree_nodes(
        pixels[train_mask], labels[train_mask], "entropy", 5, 5
    )
    assert collect_sorted_tuples(nodes_df.drop("gain")) == [
        node[:5] for node in expected
    ]

    node_masks = {"T": train_mask}
    for path, pixel, threshold, gain, _, count in collect_sorted_tuples(nodes_df):
        if pixel is None:
            assert gain is None
            continue
        left_mask = pixels[:, pixel] <= threshold
        node_masks |= {
            path + "L": node_masks[path] & left_mask,
            path + "R": node_masks[path] & ~left_mask,
        }
        parent_impurity, *child_impurities = (
            node_masks[node_path].sum()
            * brute_force.impurity(labels[node_masks[node_path]], "entropy")
            for node_path in (path, path + "L", path + "R")
        )
        assert gain == pytest.approx((parent_impurity - sum(child_impurities)) / count)


def test_one_vs_rest_matches_ten_binary_svms(spark, awkward_dir, images, store):
    _, splits, labels, pixels = images
    x, train_mask = pixels / 255, splits == "train"
    weights = [
        brute_force.fit_svm_weights(
            x[train_mask], labels[train_mask] == digit, 25, 10, 0.01
        )
        for digit in range(10)
    ]
    margins = x @ np.transpose(weights)
    actual = collect_sorted_tuples(
        training.digit_svm_one_vs_rest(spark, awkward_dir, store.root)
    )
    assert [row[3] for row in actual] == list(margins.argmax(axis=1))
    assert [row[4] for row in actual] == pytest.approx(margins.max(axis=1))
    accuracy = np.mean((margins.argmax(axis=1) == labels)[train_mask])
    assert store.load("report")["accuracy"]["train"] == pytest.approx(accuracy)


def test_saved_deep_tree_preserves_counts_and_generalizes(spark, data_root, store):
    data_dir = str(data_root / "sf0.01")
    leaves = (
        training.digit_tree_fit(spark, data_dir, store.root)
        .filter("pixel IS NULL")
        .collect()
    )
    test_metrics, train_metrics, _ = collect_sorted_tuples(
        stored_tree.digit_split_accuracy(spark, data_dir, store.root)
    )
    assert train_metrics[1] == sum(leaf.images for leaf in leaves)
    assert train_metrics[2] == sum(leaf.correct for leaf in leaves)
    assert train_metrics[3] >= 0.95
    assert test_metrics[3] >= 0.6


def test_tree_settings_are_applied(spark, awkward_dir):
    nodes_df = training.digit_tree_fit(
        spark, awkward_dir, settings=TreeSettings("gini", 1, 2)
    )
    assert [node[0] for node in collect_sorted_tuples(nodes_df)] == ["T", "TL", "TR"]


def test_default_job_predicts_majority_training_label_per_leaf(spark, data_root, store):
    rows = job.digit_tree_job(spark, str(data_root / "sf0.01"), store.root).collect()
    label_counts = defaultdict(Counter)
    correct_by_split = defaultdict(list)
    for row in rows:
        label_counts[row.leaf][row.label] += row.split == "train"
        correct_by_split[row.split].append(row.prediction == row.label)
    accuracy = {
        split: np.mean(is_correct) for split, is_correct in correct_by_split.items()
    } | {"score": None}
    assert len(label_counts) <= 32
    assert all(
        label_counts[row.leaf][row.prediction] == max(label_counts[row.leaf].values())
        for row in rows
    )
    assert all(row.split_accuracy == accuracy[row.split] for row in rows)
    assert accuracy["train"] >= 0.75
    assert accuracy["test"] >= 0.55
    assert store.load("report")["splits"] == Counter(row.split for row in rows)


def test_sweep_accuracy_improves_with_depth_but_default_model_is_kept(
    spark, data_root, store
):
    trials = job.digit_tree_sweep_job(
        spark, str(data_root / "sf0.01"), store.root
    ).collect()
    (shallow_trial,) = [trial for trial in trials if trial.max_depth == 3]
    assert [trial.trial for trial in trials] == list(range(1, 15))
    for trial in trials:
        assert trial.depth <= trial.max_depth
        assert trial.leaves <= 2**trial.depth
        if trial.max_depth >= 10:
            assert trial.train_accuracy >= 0.93 > shallow_trial.train_accuracy
            assert trial.validation_accuracy >= 0.55
    assert store.load("report")["model"]["max_depth"] == 5
    durations = [trial.seconds for trial in trials if trial.parameter == "max_depth"]
    assert durations == sorted(durations)
    assert shallow_trial.seconds < durations[-1]


def test_grid_search_results_are_unchanged_when_trees_exceed_in_memory_limit(
    spark, data_root, store, monkeypatch
):
    data_dir = str(data_root / "sf0.01")
    search_space = job.TreeSearchSpace(("gini",), (2, 25), (10,))
    in_memory = job.run_digit_job(spark, data_dir, mode="grid", values=search_space)
    monkeypatch.setattr(tree_table, "HELD_NODES", 40)
    stored = job.run_digit_job(spark, data_dir, store.root, "grid", search_space)
    assert store.read("tree").count() > 100
    assert collect_sorted_tuples(
        stored.trials.drop("seconds")
    ) == collect_sorted_tuples(in_memory.trials.drop("seconds"))
    assert collect_sorted_tuples(stored.predictions) == collect_sorted_tuples(
        in_memory.predictions
    )


def test_resumed_grid_search_does_not_retrain_completed_trees(spark, data_root, store):
    data_dir = str(data_root / "sf0.01")
    with patch.object(job, "_rate_trees", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            job.digit_tree_grid_job(spark, data_dir, store.root)
    num_checkpoints = len(list(store.versions("progress")))

    trials = job.digit_tree_grid_job(spark, data_dir, store.root).collect()
    best_trial = max(trials, key=lambda trial: trial.validation_accuracy)
    assert len(list(store.versions("progress"))) == num_checkpoints
    assert [trial.trial for trial in trials] == list(range(1, 33))
    assert [trial for trial in trials if trial.is_best or trial.test_accuracy] == [
        best_trial
    ]
    assert best_trial.test_accuracy >= 0.55
    assert store.read("tree").filter("pixel IS NULL").count() == best_trial.leaves


def test_gallery_includes_every_unlabeled_image_unchanged(spark, awkward_dir):
    gallery_rows = collect_sorted_tuples(job.digit_gallery_job(spark, awkward_dir))
    unlabeled_sql = (
        f"FROM ({digit_sql.LOADED_IMAGES}) WHERE folder <> 'train' ORDER BY image_id"
    )
    for row, source_row in zip(
        gallery_rows, run_sql(unlabeled_sql, awkward_dir).to_pylist(), strict=True
    ):
        matrix = np.reshape(source_row["pixels"], (28, 28)).tolist()
        assert row == (
            source_row["image_id"],
            matrix,
            row[2],
            f"prediction:{row[2]:.1f}",
        )


def test_gallery_predictions_mostly_match_stored_tree(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    gallery_df = job.digit_gallery_job(spark, data_dir)
    flattened_df = gallery_df.selectExpr(
        "prediction AS shown", "flatten(image) AS pixels"
    )
    scored_df = stored_tree.read_tree(spark, data_dir).transform(flattened_df, "pixels")
    assert (
        scored_df.filter("shown = prediction").count() >= 0.55 * gallery_df.count() > 0
    )


def test_preview_starts_at_offset_and_is_limited_to_25_images(spark, awkward_dir):
    default_rows = collect_sorted_tuples(stored_tree.digit_preview(spark, awkward_dir))
    offset_rows = collect_sorted_tuples(
        stored_tree.digit_preview(spark, awkward_dir, offset=4, count=99)
    )
    assert [row[0] for row in offset_rows] == list(range(25))
    assert [row[1:] for row in offset_rows[:6]] == [row[1:] for row in default_rows[4:]]


def test_incremental_load_is_exactly_once_across_interruptions_and_reruns(
    spark, awkward_dir, store
):
    lines_df = read_table(spark, awkward_dir, "digit_lines")
    load_records = incremental.load_records

    def interrupt_after_write(*args, **kwargs):
        load_records(*args, **kwargs)
        raise InterruptedError

    assert incremental.load_new_files(lines_df, store, most_files=2) == 2
    with patch.object(incremental, "load_records", interrupt_after_write):
        with pytest.raises(InterruptedError):
            incremental.load_new_files(lines_df, store)
    assert incremental.load_new_files(lines_df, store) > 0
    assert incremental.load_new_files(lines_df, store) == 0
    summary_df = incremental.summarize_files(incremental.read_loaded_images(store))
    assert_matches_sql(summary_df, digit_sql.LOADED_FILES, awkward_dir)


def test_late_arriving_text_file_gets_new_ids(spark, tmp_path, store):
    for path in ("score/b.csv", "score/a.csv"):
        files = {path: ["header", ",".join(["1"] * 784)]}
        root = write_text_files(tmp_path / "input", make_line_rows(files))
        summary_df = incremental.digit_delivery_load(spark, root, store.root)
    later_file, earlier_file = summary_df.orderBy("file_name").collect()
    assert (later_file.images, earlier_file.images, later_file.pixel_sum) == (1, 1, 784)
    assert later_file.first_image_id > earlier_file.last_image_id
