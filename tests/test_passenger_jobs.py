"""Tests for passenger job outputs, failure recovery and idempotency."""

import numpy as np
import pytest

from classmill.models.svm import SvmSettings
from classmill.plans.passengers import dictionaries, job, outcomes, scoring, training
from classmill.plans.passengers import sql as passenger_sql
from classmill.plans.passengers.model import Examples, SurvivalModel
from classmill.plans.passengers.selection import passenger_model_selection
from classmill.sources.delimited import read_delimited
from classmill.sources.tables import read_table
from tests.awkward_tables import BASE_PASSENGER
from tests.support import (
    assert_matches_sql,
    append_input_files,
    run_sql,
    read_sample_table,
    collect_sorted_tuples,
)


def test_grid_job_records_each_trial_once_and_scores_with_best_model(
    spark, awkward_dir, store
):
    job.passenger_svm_job(spark, awkward_dir, store.root)
    trials_df = job.passenger_svm_grid_job(spark, awkward_dir, store.root)
    assert_matches_sql(
        trials_df.drop("seconds"), passenger_sql.GRID_TRIALS, awkward_dir
    )
    assert trials_df.filter("seconds > 0").count() == store.read("trials").count() == 60

    best = trials_df.filter("is_best").first()
    report = store.load("report")
    predictions_df = store.read("predictions")
    assert report["model"]["trial"] == best.trial
    assert (
        report["lines"]
        == report["accepted"] + report["quarantined"] + report["headers"]
    )
    assert sum(report["splits"].values()) == report["accepted"]
    assert predictions_df.count() == report["splits"]["score"]
    assert (
        predictions_df.filter("description = '倖存'").count()
        == best.predicted_survivors
    )


def test_sweep_matches_grid_aucs_but_keeps_default_settings(spark, awkward_dir, store):
    aucs = {
        (row["iterations"], row["step"], row["regularization"]): row["validation_auc"]
        for row in run_sql(passenger_sql.GRID_TRIALS, awkward_dir).to_pylist()
    }
    trials = collect_sorted_tuples(
        job.passenger_svm_sweep_job(spark, awkward_dir, store.root)
    )
    swept_params = ["iterations"] * 5 + ["step"] * 4 + ["regularization"] * 3
    assert [trial[:2] for trial in trials] == list(enumerate(swept_params, start=1))
    assert [trial[5] for trial in trials] == pytest.approx(
        [aucs[trial[2:5]] for trial in trials]
    )
    model_info = store.load("report")["model"]
    assert (
        model_info["iterations"],
        model_info["step"],
        model_info["regularization"],
    ) == (3, 50, 1)
    assert model_info["test_auc"] is not None


def test_scoring_with_saved_model_writes_predictions(
    spark, awkward_dir, store, tmp_path
):
    training.passenger_svm_fit(spark, awkward_dir, f"{tmp_path}/model")
    scored_df = scoring.passenger_svm_score(
        spark, awkward_dir, store.root, f"{tmp_path}/model"
    )
    csv_df = read_delimited(
        spark, store.current("predictions_csv").path, scored_df.schema
    )
    assert_matches_sql(csv_df, passenger_sql.SCORED_ARRIVALS, awkward_dir)


def test_upsert_is_atomic_idempotent_and_order_independent(spark, awkward_dir, store):
    model = Examples.read(spark, awkward_dir).fit()
    arrivals_df = read_table(spark, awkward_dir, "passenger_arrivals")
    is_recent = "coalesce(recorded_at >= timestamp '2025-02-01 00:00:00Z' AND sex = 'male', false)"
    recent_df = arrivals_df.filter(is_recent)
    late_df = arrivals_df.filter(f"NOT {is_recent}")
    table = scoring.get_predictions_table(store)
    scoring.upsert_predictions(recent_df, model, store)
    before = collect_sorted_tuples(table.read())

    failing_df = late_df.selectExpr(
        "* EXCEPT (fare)", "double(raise_error('stopped')) AS fare"
    )
    with pytest.raises(Exception, match="stopped"):
        scoring.upsert_predictions(failing_df, model, store)
    assert collect_sorted_tuples(table.read()) == before

    for batch_df in (late_df, late_df, recent_df):
        scoring.upsert_predictions(batch_df, model, store)
        assert_matches_sql(table.read(), passenger_sql.CURRENT_PREDICTIONS, awkward_dir)


def test_resumed_gradient_descent_matches_uninterrupted_run(spark, awkward_dir, store):
    settings = SvmSettings(iterations=6, step=1.0, regularization=0.01)
    interrupted_df = training.passenger_svm_converge(
        spark, awkward_dir, store.root, settings, 2
    )
    resumed_df = training.passenger_svm_converge(
        spark, awkward_dir, store.root, settings
    )
    expected_sql = f"FROM ({passenger_sql.CONVERGENCE}) WHERE iteration <= 6"
    assert interrupted_df.count() == 2
    assert_matches_sql(resumed_df, expected_sql, awkward_dir)
    assert len(list(store.versions("progress"))) == 6


def test_repeated_retraining_adds_no_records_and_promotes_best_model(
    spark, awkward_dir, store
):
    training.passenger_svm_retrain(spark, awkward_dir, store.root)
    record_count = store.read_all("training_table").count()
    models_df = training.passenger_svm_retrain(spark, awkward_dir, store.root)
    chosen_name = models_df.filter("is_chosen").first().model
    assert store.read_all("training_table").count() == record_count
    assert store.load("model_in_use") == {"model": chosen_name}
    assert SurvivalModel.load(store) == SurvivalModel.load(store, chosen_name)
    assert SurvivalModel.load(store, "current") != SurvivalModel.load(
        store, "retrained"
    )


def test_training_table_accumulates_batches_without_duplicates(
    spark, awkward_dir, tmp_path, store
):
    arrivals = read_sample_table(awkward_dir, "passenger_arrivals")
    buckets = np.array(arrivals["passenger_id"]) % 3
    appended_counts = []
    for batch_id, mask in enumerate(
        [buckets == 0, buckets == 1, buckets == 0, buckets > 0]
    ):
        batch_dir = tmp_path / f"delivery {batch_id}"
        for table in ("passengers", "passenger_outcomes"):
            append_input_files(batch_dir, table, read_sample_table(awkward_dir, table))
        data_dir = append_input_files(
            batch_dir, "passenger_arrivals", arrivals.filter(mask)
        )
        models_df = training.passenger_svm_retrain(spark, data_dir, store.root)
        appended_counts.append(store.read("training_table").count())
    assert [count > 0 for count in appended_counts] == [True, True, False, True]
    assert_matches_sql(models_df, passenger_sql.RETRAINING, awkward_dir)


def test_extending_dictionary_with_known_tickets_preserves_codes(
    spark, awkward_dir, store
):
    before = collect_sorted_tuples(
        dictionaries.ticket_dictionary_extend(spark, awkward_dir, store.root)
    )
    arrivals_df = read_table(spark, awkward_dir, "passenger_arrivals")
    assert (
        collect_sorted_tuples(dictionaries.extend_ticket_dictionary(arrivals_df, store))
        == before
    )


def test_label_merge_writes_labeled_records_and_counts_unmatched_reports(
    spark, tmp_path, store
):
    append_input_files(
        tmp_path,
        "passenger_arrivals",
        [BASE_PASSENGER, BASE_PASSENGER, {"passenger_id": 2}],
    )
    reports = [{"passenger_id": key, "survived": 0} for key in (1, 1, 9, 9, 9)]
    data_dir = append_input_files(
        tmp_path, "passenger_outcomes", [*reports, {"passenger_id": 9}]
    )
    outcomes.passenger_label_merge(spark, data_dir, store.root)
    assert store.load("report") == {"labeled_records": 2, "unmatched_reports": 3}
    assert store.read("labeled_records").columns[:3] == [
        "passenger_id",
        "survived",
        "pclass",
    ]


def test_selected_model_has_best_validation_auc_and_beats_chance(
    spark, data_root, store, tmp_path
):
    trials = passenger_model_selection(
        spark, str(data_root / "sf0.001"), store.root
    ).collect()
    best = max(trials, key=lambda trial: trial.validation_auc)
    assert [trial.model for trial in trials] == ["svm", "tree", "network"]
    assert [trial for trial in trials if trial.is_best or trial.test_auc] == [best]
    assert best.test_auc > 0.6
    assert store.has("pipeline_model")

    records = read_sample_table(data_root / "sf0.001", "passengers")
    rerun_df = passenger_model_selection(
        spark, append_input_files(tmp_path, "passengers", records, files=4)
    )
    assert collect_sorted_tuples(rerun_df.drop("seconds")) == [
        trial[:3] + trial[4:] for trial in trials
    ]
