"""Tests for the web page jobs that have no reference SQL query."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from classmill.models.network_training import NetworkSettings
from classmill.plans.pages import cleaning, features, job, stored_network, training
from classmill.plans.pages import sql as page_sql
from classmill.plans.pages.cleaning import CATEGORY
from tests import brute_force
from tests.awkward_tables import make_page
from tests.support import (
    append_input_files,
    run_sql,
    read_sample_table,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def many_pages(data_root) -> str:
    """Return the path of a dataset large enough to train the network in 15 epochs."""
    return str(data_root / "sf0.1")


def test_cleaning_report_counts_rejections_by_reason(spark, tmp_path, store):
    overrides = [
        {},
        {"url": "?"},
        {"is_news": "?", "label": 7},
        {"label": 2},
        {"is_news": "yes"},
    ]
    pages = [
        make_page(row_id=row_id, **override)
        for row_id, override in enumerate(overrides)
    ]
    cleaning.web_page_clean(
        spark, append_input_files(tmp_path, "web_pages", pages), store.root
    )
    rejection_counts = {"unknown_cell": 2, "bad_label": 1, "bad_number": 1}
    assert store.load("report") == {"pages": 5, "clean": 1, **rejection_counts}


def test_approx_thresholds_are_observed_values_near_target_quantiles(spark, many_pages):
    train = run_sql(f"FROM ({page_sql.CLEAN_PAGES}) WHERE split = 'train'", many_pages)
    actual = collect_sorted_tuples(
        features.web_page_bin_thresholds_approx(spark, many_pages)
    )
    assert len(actual) == 22 * 49
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    for feature, quantile_index, non_null_count, threshold in actual:
        values = train[feature].drop_null().to_numpy()
        assert non_null_count == len(values)
        assert threshold in values
        assert np.mean(values < threshold) <= quantile_index / 50 + 0.002
        assert np.mean(values <= threshold) >= quantile_index / 50 - 0.002


def test_approx_auc_is_close_to_pairwise_auc(spark, awkward_dir):
    # Score in Python: SQL's nondeterministic summation order would break ties between duplicates.
    edges = read_sample_table(awkward_dir, "network_weights").to_pylist()
    scored_pdf = run_sql(page_sql.CLEAN_PAGES, awkward_dir).to_pandas().fillna(0)
    scored_pdf["probability"] = [
        brute_force.predict_proba_from_edges(
            edges, {**row, f"{CATEGORY}_{row[CATEGORY]}": 1.0}
        )
        for row in scored_pdf.to_dict("records")
    ]
    assert collect_sorted_tuples(
        stored_network.web_page_auc_approx(spark, awkward_dir)
    ) == [
        (
            split,
            sum(group.label == 1),
            sum(group.label == 0),
            pytest.approx(
                brute_force.pairwise_auc(group.label, group.probability), abs=0.0012
            ),
        )
        for split, group in scored_pdf.groupby("split")
    ]


def test_each_fit_page_is_assigned_to_one_batch_per_epoch(spark, awkward_dir):
    fit_pages = run_sql(
        f"FROM ({page_sql.TAIL_HOLDOUT}) WHERE split = 'fit'", awkward_dir
    )
    ids = sorted(fit_pages["row_id"].to_pylist())
    actual = collect_sorted_tuples(features.web_page_minibatches(spark, awkward_dir))
    assert [row[:2] for row in actual] == [
        (epoch, key) for epoch in range(1, 16) for key in ids
    ]


def test_network_job_learns_and_reports_metrics_matching_predictions(
    spark, many_pages, store
):
    pages_pdf = (
        job.web_page_network_job(spark, many_pages, store.root).toArrow().to_pandas()
    )
    for _, group in pages_pdf.groupby("split"):
        loss = brute_force.mean_log_loss(group.probability, group.label)
        assert group.split_loss.to_numpy() == pytest.approx(loss)
        assert group.split_accuracy.to_numpy() == pytest.approx(
            np.mean(group.prediction == group.label)
        )
    report = store.load("report")
    assert report["splits"] == Counter(pages_pdf.split)
    assert report["accuracy"]["test"] >= 0.7
    assert report["loss"]["test"] < 0.6
    last_epoch = store.read("history").where("epoch = 15").first()
    assert last_epoch.val_loss == pytest.approx(report["loss"]["validation"])


def test_resumed_training_records_each_epoch_once_and_saves_accurate_model(
    spark, many_pages, store
):
    history = training.web_page_network_history(spark, many_pages, store.root).collect()
    assert [row.epoch for row in history] == list(range(1, 16))
    assert history[-1].loss < history[0].loss
    assert history[-1].val_loss < 0.6
    assert history[-1].val_acc >= 0.68

    weights_df = training.web_page_network_fit(spark, many_pages, store.root)
    assert len(list(store.versions("progress"))) == 15
    assert weights_df.where("layer > 1").count() == 41 * 30 + 31

    test_metrics, _ = collect_sorted_tuples(
        stored_network.web_page_network_evaluate(spark, many_pages, store.root)
    )
    assert test_metrics[2] < 0.6
    assert test_metrics[3] >= 0.7


@pytest.mark.parametrize(("page_count", "shards"), [(7_400, 3), (60_000, 17)])
def test_network_reaches_target_accuracy_across_shard_counts(
    spark, data_root, tmp_path, store, page_count, shards
):
    pages = pa.concat_tables([read_sample_table(data_root / "sf0.1", "web_pages")] * 5)[
        :page_count
    ]
    data_dir = append_input_files(
        tmp_path, "web_pages", pages.set_column(0, "row_id", [range(page_count)])
    )
    training.web_page_network_fit(spark, data_dir, store.root)
    assert (
        NetworkSettings().shard_count(store.read("history").first().fit_pages) == shards
    )
    holdout_dir = str(data_root / "sf0.01")
    _, metrics = collect_sorted_tuples(
        stored_network.web_page_network_evaluate(spark, holdout_dir, store.root)
    )
    assert metrics[2] < 0.6
    assert metrics[3] >= 0.7


def test_model_comparison_ranks_network_above_majority_baseline(spark, many_pages):
    comparison_df = training.web_page_model_comparison(spark, many_pages)
    metrics = {row.model: row for row in comparison_df.collect()}
    pages_pdf = run_sql(page_sql.SCALED_FEATURES, many_pages).to_pandas()
    train = pages_pdf[pages_pdf.split == "train"]
    test = pages_pdf[pages_pdf.split == "test"]
    weights = brute_force.fit_svm_weights(
        np.stack(train.features), train.label, 25, 10, 0.01
    )
    predictions = {
        "svm": np.stack(test.features) @ weights > 0,
        "majority": train.label.mean() > 0.5,
    }
    for model, predicted_positive in predictions.items():
        correct = test.label[test.label == predicted_positive]
        assert (metrics[model].tp, metrics[model].tn) == (
            sum(correct == 1),
            sum(correct == 0),
        )
    assert metrics["tree"].accuracy >= 0.62
    assert metrics["network"].accuracy >= 0.7 > metrics["majority"].accuracy


def test_fine_tuning_reduces_training_loss_and_freezes_first_layer(
    spark, data_root, store
):
    data_dir = str(data_root / "sf0.001")
    edges = stored_network.web_page_network_fine_tune(
        spark, data_dir, store.root
    ).collect()
    assert len(edges) == 2_701
    assert {edge.layer for edge in edges if edge.weight != edge.old_weight} == {2, 3}
    _, before = collect_sorted_tuples(
        stored_network.web_page_network_evaluate(spark, data_dir)
    )
    _, after = collect_sorted_tuples(
        stored_network.web_page_network_evaluate(spark, data_dir, store.root)
    )
    assert after[2] < before[2]
