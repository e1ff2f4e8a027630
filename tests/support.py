"""Helpers to write small input tables and to compare results."""

import io
import math
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from classmill.sources.schemas import TABLE_SCHEMAS
from classmill.sources.tables import create_small_dataframe


def append_input_files(
    data_dir: Path, table_name: str, rows: Iterable[Mapping] | pa.Table, files: int = 1
) -> str:
    """Append rows to an input table as new Parquet files and return the data directory."""
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name])
        )
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    for indices in np.array_split(np.arange(len(rows)), files):
        pq.write_table(
            rows.take(indices),
            table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet",
        )
    return str(data_dir)


def read_sample_table(data_dir: Path | str, table_name: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet")


def write_text_files(root: Path, lines: Iterable[Mapping]) -> str:
    """Write the rows of a line table to text files and return the root directory."""
    for row in sorted(lines, key=lambda row: row["line_id"]):
        path = root / row["folder"] / row["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("ab") as file:
            file.write(row["line"].encode() + b"\n")
    return str(root)


def make_line_rows(files: Mapping[str, list[str]], first_id: int = 0) -> list[dict]:
    """Build line table rows from a mapping of ``folder/file_name`` paths to their lines."""
    lines = [
        (*path.split("/"), line)
        for path, file_lines in files.items()
        for line in file_lines
    ]
    return [
        {"line_id": line_id, "folder": folder, "file_name": file_name, "line": line}
        for line_id, (folder, file_name, line) in enumerate(lines, start=first_id)
    ]


def run_sql(query: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, data_dir: Path | str) -> None:
    assert_same_table(df.toArrow(), run_sql(query, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=True
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def evaluate(spark, values: Iterable, data_type: str, expression: Column) -> list:
    """Evaluate an expression over the ``value`` column and return the results in input order."""
    df = create_small_dataframe(
        spark, ([value] for value in values), f"value {data_type}"
    )
    return [row[0] for row in df.select(expression).collect()]


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_max_partition_size(df: DataFrame) -> int:
    """Return the row count of the largest partition in the DataFrame's final stage."""
    rows = df.select(spark_partition_id(), "*").collect()
    return max(Counter(row[0] for row in rows).values())


def simulate_executor_loss(spark) -> None:
    """Simulate executor loss by removing all cached blocks and shuffle output."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    for rdd_id in java_context.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sort_rows(table: pa.Table) -> list[list]:
    """Sort rows by non-double columns first, so floating-point error does not change the order."""
    is_double = ["double" in type_name for _, type_name in _get_column_types(table)]
    column_order = sorted(range(len(is_double)), key=is_double.__getitem__)
    rows = [list(row.values()) for row in table.to_pylist()]
    return sorted(
        rows, key=lambda row: [_sort_key(row[column]) for column in column_order]
    )


def _sort_key(value) -> tuple:
    if isinstance(value, list):
        return 2, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, float(f"{value + 1e-3:.6e}"))
    return (0,) if value is None else (2, value)


def _is_close(found, wanted) -> bool:
    if found == wanted:
        return True
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return False
