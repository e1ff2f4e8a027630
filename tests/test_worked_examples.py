"""Test jobs on small synthetic inputs against hand-computed or brute-force results."""

from datetime import timedelta

import numpy as np
import pytest

from classmill.models.svm import SvmSettings
from classmill.operators.tuning import Trial
from classmill.plans.audits.reports import category_count_approx
from classmill.plans.digits.stored_tree import digit_tree_depth_curve
from classmill.plans.passengers.evaluation import passenger_outcome_evaluation
from classmill.plans.passengers.studies import passenger_svm_cross_validation
from classmill.plans.views.steps import web_page_numbers
from tests import brute_force
from tests.awkward_tables import BASE_TIMESTAMP, BASE_PASSENGER
from tests.support import append_input_files, read_sample_table, collect_sorted_tuples

DAY = timedelta(days=1)


def make_passenger(key: int, sex: str, **overrides) -> dict:
    return (
        BASE_PASSENGER
        | {"passenger_id": key, "sex": sex, "survived": int(sex == "female")}
        | overrides
    )


def test_outcomes_are_grouped_by_date_of_latest_passenger_record(spark, tmp_path):
    # Only female passengers survive in the training data, so the model predicts survival by sex.
    append_input_files(
        tmp_path,
        "passengers",
        (make_passenger(*args) for args in enumerate(["male", "female"] * 20)),
    )
    arrivals = [
        make_passenger(key, sex)
        for key, sex in enumerate(["female"] * 3 + ["male"] * 3)
    ]
    arrivals += [
        make_passenger(0, "female"),
        make_passenger(5, "female", recorded_at=BASE_TIMESTAMP + DAY),
    ]
    append_input_files(
        tmp_path,
        "passenger_arrivals",
        [*arrivals, make_passenger(6, "male", recorded_at=None)],
    )
    outcomes_by_passenger = {0: [1], 1: [1, 0], 3: [0], 4: [0, 0], 5: [1], 9: [1]}
    rows = (
        {
            "passenger_id": key,
            "survived": survived,
            "reported_at": BASE_TIMESTAMP + days * DAY,
        }
        for key, outcomes in outcomes_by_passenger.items()
        for days, survived in enumerate(outcomes)
    )
    data_dir = append_input_files(tmp_path, "passenger_outcomes", rows)
    assert collect_sorted_tuples(passenger_outcome_evaluation(spark, data_dir)) == [
        ("2025-02-01", 5, 1, 1, 1, 2, 0, pytest.approx((1 + 2 / 3) / 2)),
        ("2025-02-02", 1, 0, 1, 0, 0, 0, None),
        ("unknown", 1, 1, 0, 0, 0, 0, None),
    ]


def test_cross_validation_fits_preprocessing_and_model_on_training_folds_only(
    spark, tmp_path
):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.integers(0, 2, 90), rng.lognormal(3, 1, (90, 2))])
    labels = (x[:, 0] + np.log(x[:, 1] / x[:, 2]) + rng.normal(size=90) < 0.5).astype(
        int
    )
    x[::4, 1] = np.nan
    records = (
        make_passenger(
            key,
            "male" if is_male else "female",
            age=age,
            fare=fare,
            survived=labels[key],
        )
        for key, (is_male, age, fare) in enumerate(x)
    )
    folds = np.array([int(5 * brute_force.uniform(key)) for key in range(90)])
    aucs = []
    for held_out in (folds == fold for fold in range(5)):
        imputed = np.where(np.isnan(x), np.nanmean(x[~held_out, 1]), x)
        scaled = (imputed - imputed[~held_out].mean(axis=0)) / imputed[~held_out].std(
            axis=0, ddof=1
        )
        weights = brute_force.fit_svm_weights(
            scaled[~held_out], labels[~held_out], 4, 1.0, 0.1
        )
        predictions = (scaled[held_out] @ weights > 0).astype(int)
        aucs.append(brute_force.pairwise_auc(labels[held_out], predictions))

    data_dir = append_input_files(tmp_path, "passengers", records)
    result_df = passenger_svm_cross_validation(
        spark, data_dir, 5, [Trial(SvmSettings(4, 1.0, 0.1))]
    )
    (row,) = result_df.select("folds", "mean_auc", "min_auc", "max_auc").collect()
    assert row == pytest.approx((5, np.mean(aucs), min(aucs), max(aucs)))


def test_depth_curve_evaluates_tree_truncated_at_each_depth(spark, tmp_path):
    nodes = [("T", 0, 5.0, 1), ("TL", None, None, 1), ("TR", 1, 5.0, 2)]
    nodes += [("TRL", None, None, 2), ("TRR", None, None, 3)]
    columns = ["node_path", "pixel", "threshold", "digit"]
    append_input_files(
        tmp_path, "tree_nodes", (dict(zip(columns, node)) for node in nodes)
    )
    train_ids = (key for key in range(99) if brute_force.uniform(key) < 0.8)
    images = [(1, 5, 9), (2, 6, 5), (3, 6, 6), (3, 9, 9), (7, 9, 9)]
    rows = (
        {"image_id": key, "label": label, "pixels": leading_pixels + [0] * 782}
        for key, (label, *leading_pixels) in zip(train_ids, images)
    )
    assert collect_sorted_tuples(
        digit_tree_depth_curve(
            spark, append_input_files(tmp_path, "digit_images", rows)
        )
    ) == [
        ("train", 0, 5, 1, 1, 0.2),
        ("train", 1, 5, 2, 2, 0.4),
        *(("train", depth, 5, 4, 3, 0.8) for depth in range(2, 16)),
    ]


def test_numeric_cast_preserves_rows_and_reports_unparsable_columns(spark, tmp_path):
    raw_values = [("1", ".5"), ("?", ""), ("yes", "0,5")]
    pages = (
        {
            "row_id": key,
            "is_news": is_news,
            "alchemy_category_score": score,
            "url": "?",
            "label": 7,
        }
        for key, (is_news, score) in enumerate(raw_values)
    )
    data_dir = append_input_files(tmp_path, "web_pages", pages)
    result_df = web_page_numbers(spark, data_dir).orderBy("row_id")
    assert result_df.select(
        "is_news", "alchemy_category_score", "unparsable"
    ).collect() == [
        (1.0, 0.5, None),
        (None, None, None),
        (None, None, "alchemy_category_score,is_news"),
    ]
    with pytest.raises(Exception, match="is not a number: 0,5"):
        web_page_numbers(spark, data_dir, strict=True).collect()


def test_approx_distinct_counts_are_within_five_percent(spark, data_root):
    rows = category_count_approx(spark, str(data_root / "sf0.1")).collect()
    assert len(rows) == 7
    for table, field, non_empty_count, estimate in rows:
        values = list(
            filter(
                None, read_sample_table(data_root / "sf0.1", table)[field].to_pylist()
            )
        )
        assert non_empty_count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)
