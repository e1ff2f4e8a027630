import pytest

from classmill import cli
from classmill.catalog import JOBS
from classmill.models.network_training import NetworkSettings
from classmill.plans.pages import sql as page_sql
from classmill.plans.passengers import sql as passenger_sql
from tests.support import (
    assert_matches_sql,
    read_sample_table,
    collect_sorted_tuples,
    write_text_files,
)


def test_every_job_has_subcommand_with_help(capsys):
    parser = cli.build_parser()
    assert all(name in parser.format_help() for name in JOBS)
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_settings_fields_are_exposed_as_cli_options():
    argv = ["web_page_network_fit", "in", "--hidden", "8", "4", "--rate", "0.5"]
    options = cli.build_parser().parse_args(argv)
    assert (options.hidden, options.rate, options.epochs) == (
        [8, 4],
        0.5,
        NetworkSettings().epochs,
    )


def test_rejects_unknown_mode_before_spark_starts(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["run_digit_job", "in", "--mode", "fast"])
    assert "invalid choice" in capsys.readouterr().err


def test_passenger_job_runs_from_text_files(data_root, tmp_path, store, capsys):
    sample_dir = data_root / "sf0.001"
    lines = read_sample_table(sample_dir, "passenger_lines").to_pylist()
    root = write_text_files(tmp_path / "input", lines)
    cli.main(["run_passenger_job", root, "--output", store.root, "--mode", "default"])
    assert "validation_auc" in capsys.readouterr().out
    columns = ", ".join(store.read("predictions").columns)
    expected_sql = f"SELECT {columns} FROM ({passenger_sql.PREDICTIONS_FROM_FILES})"
    assert_matches_sql(store.read("predictions"), expected_sql, sample_dir)


def test_grid_search_accepts_flat_directory_and_hyperparameter_lists(
    data_root, tmp_path, store
):
    lines = read_sample_table(data_root / "sf0.001", "passenger_lines").to_pylist()
    file_names = {"train": "known.csv", "score": "test.csv"}
    flat_lines = (
        {**line, "folder": "data", "file_name": file_names[line["folder"]]}
        for line in lines
    )
    root = write_text_files(tmp_path, flat_lines)
    file_args = ["--train", "known.csv", "--score", "test.csv", "--output", store.root]
    grid_args = ["--iterations", "1", "2", "--step", "5", "--regularization", "0.5"]
    cli.main(
        ["run_passenger_job", f"{root}/data", "--mode", "grid", *file_args, *grid_args]
    )
    trials_df = store.read("trials").select("iterations", "step", "regularization")
    assert collect_sorted_tuples(trials_df) == [(1, 5, 0.5), (2, 5, 0.5)]
    report = store.load("report")
    assert (report["files"], report["lines"]) == (2, len(lines))
    assert min(report["splits"].values()) > 0


def test_passes_settings_to_job_and_writes_result(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "passenger_svm_fit",
            awkward_dir,
            "--iterations",
            "0",
            "--result",
            f"{tmp_path}/w",
        ]
    )
    assert [row.weight for row in spark.read.parquet(f"{tmp_path}/w").collect()] == [
        0.0
    ] * 9


def test_ingest_output_is_valid_input_for_downstream_jobs(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "web_page_file_ingest",
            awkward_dir,
            "--result",
            f"{tmp_path}/web_pages.parquet",
        ]
    )
    expected_sql = f"WITH {page_sql.PARSED_LINES}, {page_sql.build_clean_cte('loaded_pages')} FROM clean"
    assert_matches_sql(
        JOBS["web_page_clean"](spark, str(tmp_path)), expected_sql, awkward_dir
    )
