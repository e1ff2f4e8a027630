"""Streams that fail and restart between two input deliveries must match a single run."""

import os
import shutil
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from classmill.models.svm import SvmSettings
from classmill.operators.metrics import Confusion
from classmill.plans.pages.cleaning import PAGE_FILES
from classmill.plans.passengers.model import Examples, SurvivalModel, read_labeled
from classmill.session import configured
from classmill.sources.schemas import PASSENGER_RECORD_SCHEMA
from classmill.sources.store import Store
from classmill.streaming import digits, online, pages, passengers
from classmill.streaming import sql as stream_sql
from classmill.streaming.interval_join import IntervalJoin
from classmill.streaming.runs import FILES_PER_BATCH_SETTING
from tests.awkward_tables import BASE_TIMESTAMP, BASE_PASSENGER
from tests.support import (
    assert_matches_sql,
    append_input_files,
    read_sample_table,
    collect_sorted_tuples,
)

# Maps each job to its reference SQL and the indices of late-arriving files (of three per table).
STREAMS = {
    passengers.stream_passenger_statistics: (
        stream_sql.PASSENGER_STATISTICS,
        {"passengers": [0]},
    ),
    passengers.stream_outcome_match: (
        stream_sql.MATCHED_OUTCOMES,
        {"passenger_arrivals": [1], "passenger_outcomes": [0, 2]},
    ),
    digits.stream_digit_score: (stream_sql.DAILY_DIGIT_COUNTS, {"digit_scans": [0, 2]}),
    pages.stream_web_page_prepare: (
        stream_sql.PREPARED_PAGE_LINES,
        {"web_page_lines": [0]},
    ),
    pages.stream_web_page_metrics: (stream_sql.DAILY_PAGE_METRICS, {"web_pages": [1]}),
}


def copy_without_late_files(
    source_dir: str, target_dir: Path, late_files: dict[str, list[int]]
) -> str:
    def ignore_late_files(table_dir: str, _names: list[str]) -> list[str]:
        return [
            f"part-{index:05d}.parquet"
            for index in late_files.get(Path(table_dir).stem, [])
        ]

    return str(shutil.copytree(source_dir, target_dir, ignore=ignore_late_files))


def copy_late_files(source_dir: str, target_dir: Path) -> None:
    """Copy the missing files with an old modification time, as copied files often have."""
    for source_file in Path(source_dir).glob("*/*.parquet"):
        target_file = target_dir / source_file.relative_to(source_dir)
        if not target_file.exists():
            os.utime(shutil.copy(source_file, target_file), (1e9, 1e9))


def delete_last_commits(store) -> None:
    """Delete each checkpoint's last commit to simulate a failure after a batch is written."""
    for commits_dir in Path(store.path("checkpoints")).glob("*/commits"):
        last_commit = max(
            commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)
        )
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_restarted_stream_processes_rows_exactly_once(
    spark, awkward_dir, tmp_path, store, job
):
    reference_sql, late_files = STREAMS[job]
    data_dir = copy_without_late_files(awkward_dir, tmp_path / "input", late_files)
    job(spark, data_dir, store.root)
    delete_last_commits(store)
    copy_late_files(awkward_dir, tmp_path / "input")
    assert_matches_sql(job(spark, data_dir, store.root), reference_sql, awkward_dir)


def test_landing_files_are_scored_once_and_invalid_lines_are_quarantined(
    spark, awkward_dir, tmp_path, store
):
    lines = read_sample_table(awkward_dir, "passenger_lines").to_pylist()
    unlabeled = [line for line in lines if line["folder"] != "train"]
    late_lines = unlabeled[::2]
    data_dir = append_input_files(
        tmp_path, "passenger_lines", [line for line in lines if line not in late_lines]
    )
    passengers.stream_passenger_file_score(spark, data_dir, store.root)
    delete_last_commits(store)
    append_input_files(tmp_path, "passenger_lines", late_lines)

    scored_df = passengers.stream_passenger_file_score(spark, data_dir, store.root)
    assert_matches_sql(scored_df, stream_sql.SCORED_PASSENGER_LINES, awkward_dir)
    quarantine_df = spark.read.parquet(store.path("scored_lines")).filter(
        "status = 'rejected'"
    )
    header = ",".join(
        name for name in PASSENGER_RECORD_SCHEMA.names if name != "survived"
    )
    records = [line for line in unlabeled if line["line"].removesuffix("\r") != header]
    assert len(records) < len(unlabeled)
    assert (
        quarantine_df.dropna(subset=["line", "reason"]).count()
        == len(records) - scored_df.count()
    )


def test_only_invalid_page_lines_are_quarantined(spark, data_root, store):
    data_dir = str(data_root / "sf0.01")
    prepared_df = pages.stream_web_page_prepare(spark, data_dir, store.root)
    stored_df = spark.read.parquet(store.path("prepared_lines"))
    batch_load = PAGE_FILES.load(data_dir, Store(spark))
    quarantine_df = stored_df.filter("status = 'rejected'").select(
        "line_id", "line", "reason"
    )
    assert collect_sorted_tuples(quarantine_df) == collect_sorted_tuples(
        batch_load.quarantine.select(quarantine_df.columns)
    )
    filtered_out_df = stored_df.filter(
        "status = 'cleaned_out' AND line IS NULL AND reason IS NOT NULL"
    )
    assert (
        filtered_out_df.count()
        == batch_load.counts["accepted"] - prepared_df.count()
        > 0
    )


def test_very_late_row_joins_only_nearby_periods(spark, tmp_path, store):
    arrivals = [
        {**BASE_PASSENGER, "recorded_at": BASE_TIMESTAMP + timedelta(30 * month)}
        for month in range(24)
    ]
    outcomes = [
        {
            "passenger_id": 1,
            "survived": 1,
            "reported_at": BASE_TIMESTAMP + timedelta(days),
        }
        for days in (690, -1, 0, 7, 8)
    ]
    append_input_files(tmp_path, "passengers", [BASE_PASSENGER])
    append_input_files(tmp_path, "passenger_arrivals", arrivals)
    data_dir = append_input_files(tmp_path, "passenger_outcomes", outcomes[:1])
    assert passengers.stream_outcome_match(spark, data_dir, store.root).count() == 1

    append_input_files(tmp_path, "passenger_outcomes", outcomes[1:])
    with patch.object(
        IntervalJoin, "pairs", autospec=True, side_effect=IntervalJoin.pairs
    ) as join_spy:
        assert passengers.stream_outcome_match(spark, data_dir, store.root).count() == 3
    assert sum(call.args[1].count() for call in join_spy.call_args_list) == 1
    assert not Path(store.path("checkpoints/pairs/state")).exists()


@pytest.mark.usefixtures("many_slices", "no_broadcast")
def test_newly_skewed_join_key_is_spread_across_tasks(spark, tmp_path, store):
    outcomes = (
        {"passenger_id": key, "survived": 1, "reported_at": BASE_TIMESTAMP}
        for key in range(500)
    )
    append_input_files(tmp_path, "passengers", [BASE_PASSENGER])
    append_input_files(
        tmp_path,
        "passenger_arrivals",
        ({**BASE_PASSENGER, "passenger_id": -n} for n in range(500)),
    )
    data_dir = append_input_files(tmp_path, "passenger_outcomes", outcomes)
    passengers.stream_outcome_match(spark, data_dir, store.root)

    append_input_files(tmp_path, "passenger_arrivals", [BASE_PASSENGER] * 4_000)
    assert passengers.stream_outcome_match(spark, data_dir, store.root).count() == 4_001
    rows_per_task_df = store.read("pairs").groupBy("_metadata.file_name").count()
    assert rows_per_task_df.groupBy().max("count").first()[0] < 1_600


def train_and_evaluate_auc(
    spark, base_dir: Path, records, num_batches: int, holdout_df
) -> float:
    """Train on the records as additional micro-batches and return the model's holdout AUC."""
    data_dir = append_input_files(base_dir, "passengers", records, files=num_batches)
    with configured(spark, {FILES_PER_BATCH_SETTING: "1"}):
        online.stream_svm_online_fit(spark, data_dir, f"{base_dir}/output")
    return Confusion.count(
        SurvivalModel.load(Store(spark, f"{base_dir}/output")).score(holdout_df)
    ).auc


def test_online_model_auc_is_insensitive_to_batching(spark, data_root, tmp_path):
    records = read_sample_table(data_root / "sf0.01", "passengers")
    holdout_df = read_labeled(spark, str(data_root / "sf0.1"))
    aucs = [
        train_and_evaluate_auc(spark, tmp_path / str(count), records, count, holdout_df)
        for count in (1, 5)
    ]
    assert min(aucs) > 0.7
    assert aucs[1] == pytest.approx(aucs[0], abs=0.02)

    outlier = {**BASE_PASSENGER, "survived": 0, "pclass": 1, "age": 4.0, "fare": 900.0}
    auc_after_outlier = train_and_evaluate_auc(
        spark, tmp_path / "1", [outlier], 1, holdout_df
    )
    assert auc_after_outlier == pytest.approx(aucs[0], abs=0.001)


def test_online_model_trains_on_each_batch_exactly_once(
    spark, data_root, tmp_path, store
):
    records = read_sample_table(data_root / "sf0.001", "passengers")
    settings = SvmSettings(iterations=3, step=1.0, regularization=0.01)
    with configured(spark, {FILES_PER_BATCH_SETTING: "1"}):
        data_dir = append_input_files(tmp_path, "passengers", records[:600], files=2)
        online.stream_svm_online_fit(spark, data_dir, store.root, settings)
        delete_last_commits(store)
        append_input_files(tmp_path, "passengers", records[600:])
        rows = online.stream_svm_online_fit(
            spark, data_dir, store.root, settings
        ).collect()

    training_examples = Examples.read(spark, data_dir)
    scaler = training_examples.preparation.scaler
    assert len(list(store.versions("model"))) == 3
    assert {row.rows_seen for row in rows} == {training_examples.rows.count()}
    assert {row.feature: row.mean for row in rows} == pytest.approx(scaler.means)
    assert {row.feature: row.deviation for row in rows} == pytest.approx(
        scaler.deviations
    )
    holdout_df = read_labeled(spark, str(data_root / "sf0.01"))
    assert Confusion.count(SurvivalModel.load(store).score(holdout_df)).auc > 0.65
