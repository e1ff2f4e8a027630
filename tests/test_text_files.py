"""Tests for file selection and line ID assignment, using text files on disk."""

import gzip
from pathlib import Path

import pytest

from classmill.plans.digits.job import digit_tree_job
from classmill.session import configured
from classmill.sources.lines import (
    IDS_PER_FILE,
    TextFileSelection,
    read_lines,
    read_text_lines,
)
from classmill.sources.store import Store
from tests.support import (
    make_line_rows,
    read_sample_table,
    collect_sorted_tuples,
    write_text_files,
)


def create_files(root: Path, *paths: str) -> str:
    """Create files under root, each containing its relative path as its only line."""
    for path in paths:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            (gzip.compress if path.endswith(".gz") else bytes)(path.encode())
        )
    return str(root)


def collect_folders_by_line(delivery) -> dict[str, str]:
    return dict(delivery.lines.select("line", "folder").collect())


def ids_of(delivery) -> dict[str, int]:
    return dict(delivery.lines.select("line", "line_id").collect())


@pytest.mark.usefixtures("many_slices")
def test_line_ids_follow_file_order_regardless_of_partitioning(spark, tmp_path, store):
    files = {
        "train/long.csv": [f"line {line_number}" for line_number in range(3_000)],
        "score/a b+c%.csv": ["header\r", "", "inner\rreturn"],
        "train/short.tsv": ["倖存"],
    }
    expected = [
        row
        for file_index, path in enumerate(files)
        for row in make_line_rows(
            {path: files[path]}, first_id=file_index * IDS_PER_FILE
        )
    ]
    root = write_text_files(tmp_path / "in put", expected)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_text_lines(root, store).lines
        assert collect_sorted_tuples(lines_df) == [
            tuple(row.values()) for row in expected
        ]


def test_reads_all_files_except_hidden_and_output_files(spark, tmp_path):
    labeled = [
        "train/B.CSV",
        "train/part-00000",
        "train/c.dat.gz",
        "train/year=2025/d.csv",
    ]
    labeled += ["train/train.csv", "train.csv"]
    root = create_files(
        tmp_path, *labeled, "test.csv", "new.1/e", "train/_SUCCESS", "train/.hidden"
    )
    delivery = read_text_lines(root, Store(spark, f"{root}/output"))
    unlabeled = {"test.csv": "test", "new.1/e": "new.1"}
    assert (
        collect_folders_by_line(delivery) == dict.fromkeys(labeled, "train") | unlabeled
    )
    assert delivery.counts == {"files": 8, "excluded_files": 0}


def test_reports_files_excluded_by_pattern(tmp_path, store):
    root = create_files(
        tmp_path / "input", "train/a.csv", "train/a.csv.bak", "notes.md"
    )
    delivery = read_text_lines(root, store, TextFileSelection(pattern="*.csv"))
    assert collect_folders_by_line(delivery) == {"train/a.csv": "train"}
    assert delivery.counts == {"files": 1, "excluded_files": 2}
    excluded = [("notes", "../notes.md", 8), ("train", "a.csv.bak", 15)]
    assert collect_sorted_tuples(store.read("excluded_files")) == excluded


def test_explicit_paths_select_train_and_score_files(tmp_path, store):
    root = create_files(
        tmp_path / "input", "2024/a.csv", "2025/deep/b.csv", "train/c.csv"
    )
    external_path = create_files(tmp_path / "other", "d.csv") + "/d.csv"
    delivery = read_text_lines(
        root, store, TextFileSelection(("20*", "2024/a.csv"), (external_path,))
    )
    assert delivery.lines.count() == 3
    labeled = dict.fromkeys(["2024/a.csv", "2025/deep/b.csv"], "train")
    assert collect_folders_by_line(delivery) == labeled | {"d.csv": "score"}


def test_single_file_is_treated_as_training_data(tmp_path, store):
    file_path = (
        create_files(tmp_path / "input", "pages.tsv", "other.tsv") + "/pages.tsv"
    )
    assert collect_folders_by_line(read_lines(file_path, "web_page_lines", store)) == {
        "pages.tsv": "train"
    }


def test_raises_when_no_files_match(tmp_path, store):
    with pytest.raises(FileNotFoundError, match="no text file"):
        read_text_lines(
            create_files(tmp_path / "input", "a.txt"),
            store,
            TextFileSelection(pattern="*.csv"),
        )


def test_line_ids_are_stable_when_files_are_added_or_removed(tmp_path, store):
    root = create_files(tmp_path / "one", "train/m", "train/z", "score/m")
    first_ids = ids_of(read_text_lines(root, store))
    root = create_files(tmp_path / "two", "train/a", "train/z", "score/a", "score/m")
    second_ids = ids_of(read_text_lines(root, store))
    assert first_ids | second_ids == second_ids | first_ids
    assert len({*first_ids.values(), *second_ids.values()}) == 5


def test_new_scoring_file_does_not_change_split_assignment(spark, data_root, tmp_path):
    lines = read_sample_table(data_root / "sf0.001", "digit_lines").to_pylist()
    root = write_text_files(tmp_path, lines)
    before = collect_sorted_tuples(
        digit_tree_job(spark, root).filter("split <> 'score'")
    )
    write_text_files(
        tmp_path, make_line_rows({"score/0.csv": ["header", ",".join(["1"] * 784)]})
    )
    assert (
        collect_sorted_tuples(digit_tree_job(spark, root).filter("split <> 'score'"))
        == before
    )
