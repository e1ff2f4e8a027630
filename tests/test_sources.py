from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, reflect
from pyspark.sql.types import StructType

from classmill.session import CHECKPOINT_DIR_SETTING, checkpoint, get_checkpoint_dir
from classmill.sources import filesystem
from classmill.sources.delimited import read_delimited, write_delimited
from classmill.sources.store import Progress, Store
from classmill.sources.tables import (
    collect_bounded,
    create_small_dataframe,
    repartition_if_needed,
)
from tests.support import simulate_executor_loss, collect_sorted_tuples


class TestSharedFolder:
    def test_default_store_root_is_under_configured_checkpoint_dir(self):
        mock_spark = Mock(conf={CHECKPOINT_DIR_SETTING: "hdfs:///shared/"})
        assert Store(mock_spark).root.startswith("hdfs:///shared/classmill-")

    def test_cluster_requires_configured_checkpoint_dir(self):
        mock_spark = Mock(conf={})
        mock_spark.sparkContext.getCheckpointDir.return_value = None
        mock_spark.sparkContext.master = "yarn"
        with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
            get_checkpoint_dir(mock_spark)

    def test_checkpoint_survives_executor_loss(self, spark):
        nondeterministic_col = reflect(lit("java.lang.System"), lit("nanoTime"))
        checkpointed_df = checkpoint(
            spark.range(20).select(nondeterministic_col).repartition(3)
        )
        before = collect_sorted_tuples(checkpointed_df)
        simulate_executor_loss(spark)
        assert collect_sorted_tuples(checkpointed_df.select("*")) == before


class TestStore:
    def test_table_can_be_rewritten_from_itself(self, spark, store):
        store.write("numbers", spark.range(3))
        store.write("numbers", store.read("numbers").filter("id > 0"))
        assert collect_sorted_tuples(store.read("numbers")) == [(1,), (2,)]
        assert store.read_all("numbers").count() == 5

    def test_failed_write_preserves_previous_version(self, spark, store):
        store.write("numbers", spark.range(2))
        failing_df = spark.range(9).selectExpr(
            "if(id < 8, id, raise_error('stopped')) AS id"
        )
        with pytest.raises(Exception, match="stopped"):
            store.write("numbers", failing_df)
        assert collect_sorted_tuples(store.read("numbers")) == [(0,), (1,)]
        assert collect_sorted_tuples(store.write("numbers", spark.range(1))) == [(0,)]
        assert [path[-2:] for path in store.committed("numbers")] == ["01", "03"]

    def test_preserves_partition_column_position_and_type(self, spark, store):
        df = create_small_dataframe(
            spark, [("01", 1), ("2", 2)], "part string, number int"
        )
        stored_df = store.write(
            "parts", df, ["part"], measure={"total": F.sum("number")}
        )
        assert collect_sorted_tuples(stored_df) == [("01", 1), ("2", 2)]
        assert store.figures("parts") == {"total": 3}
        assert (Path(store.current("parts").path) / "part=01").is_dir()

    def test_load_returns_latest_document_version(self, store):
        for version in range(12):
            store.save("model", {"number": version, "text": "倖存"})
        assert store.load("model") == {"number": 11, "text": "倖存"}

    def test_read_raises_on_missing_table(self, store):
        assert not store.has("absent")
        with pytest.raises(FileNotFoundError, match="absent"):
            store.read_all("absent")

    def test_training_checkpoint_loads_only_for_matching_inputs(self, store):
        Progress(store, "rows", 1).save({"step": 4})
        assert Progress(store, "rows", 1).load() == {"step": 4}
        assert Progress(store, "rows", 2).load() is None

    def test_second_writer_cannot_overwrite_commit(self, spark, tmp_path):
        filesystem.create_text_file(spark, f"{tmp_path}/commit", "first")
        with pytest.raises(FileExistsError):
            filesystem.create_text_file(spark, f"{tmp_path}/commit", "second")
        assert filesystem.read_text(spark, f"{tmp_path}/commit") == "first"


class TestTables:
    def test_collect_bounded_raises_instead_of_truncating(self, spark):
        assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
        with pytest.raises(ValueError, match="more than 2 rows"):
            collect_bounded(spark.range(3), 2, "rows")

    def test_repartitions_only_when_input_underutilizes_cores(self, spark, tmp_path):
        cores = spark.sparkContext.defaultParallelism
        table = pa.table({"value": np.random.default_rng(0).random(60_000)})
        for i in range(cores):
            pq.write_table(table, tmp_path / f"{i}.parquet")
        multi_file_df = spark.read.parquet(str(tmp_path))
        single_file_df = spark.read.parquet(f"{tmp_path}/0.parquet")
        assert repartition_if_needed(multi_file_df) is multi_file_df
        assert (repartition_if_needed(single_file_df).rdd.getNumPartitions() > 1) == (
            cores > 2
        )
        assert repartition_if_needed(single_file_df).count() == len(table)


class TestDelimitedFiles:
    @pytest.mark.parametrize(("separator", "line_end"), [(",", "\r\n"), ("\t", "\n")])
    def test_round_trip_preserves_values(self, spark, tmp_path, separator, line_end):
        values = [
            'Doe, Ms. A (B")"',
            '"',
            '""',
            "a\\",
            '\\"',
            " padded\t",
            " ",
            "007",
            "#",
            "倖存",
        ]
        values += ["null", "\0", "x" * 100_000, None]
        rows = [(value, 0.1, value) for value in values]
        df = create_small_dataframe(spark, rows, "a string, b double, c string")
        write_delimited(df, f"{tmp_path}/files", separator, line_end)
        actual_df = read_delimited(spark, f"{tmp_path}/files", df.schema, separator)
        assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(df)

    def test_raises_on_header_schema_mismatch(self, spark, tmp_path):
        (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
        with pytest.raises(Exception, match="swapped.csv"):
            read_delimited(
                spark, str(tmp_path), StructType.fromDDL("a int, b int")
            ).collect()

    def test_infers_string_type_for_column_with_sentinel(self, spark, tmp_path):
        (tmp_path / "pages.tsv").write_text("a\tb\tc\n1\t1.5\t2\n2\t\t?\n")
        actual_df = read_delimited(spark, str(tmp_path), separator="\t")
        assert actual_df.dtypes == [("a", "int"), ("b", "double"), ("c", "string")]
