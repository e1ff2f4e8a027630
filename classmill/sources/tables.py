"""Read Parquet input tables, and move small, bounded results between the driver and Spark."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from classmill.session import get_parallelism
from classmill.sources import filesystem
from classmill.sources.schemas import TABLE_SCHEMAS

# Target Parquet bytes per task, for compute-heavy and lightweight workloads.
HEAVY_TASK_BYTES = 128 << 10
LIGHT_TASK_BYTES = 2 << 20

# Spark's minimum file split size under the default configuration.
_MIN_BYTES_PER_SPLIT = 4 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def repartition_if_needed(
    df: DataFrame,
    bytes_per_task: int = HEAVY_TASK_BYTES,
    files_of: DataFrame | None = None,
) -> DataFrame:
    """Repartition an input with few Parquet row groups ahead of expensive per-row work.

    Each row group is read by a single task, which can leave other cores idle. An input with enough
    files or row groups to saturate the cluster is returned unchanged, without a shuffle. A stream's
    files are not known in advance, so the files of the table ``files_of`` serve as an estimate.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    files = filesystem.list_parquet_inputs(
        df if files_of is None else files_of, fewer_than=cores
    )
    if not files:
        return df
    scan_tasks = sum(
        min(row_groups, math.ceil(size / _MIN_BYTES_PER_SPLIT))
        for size, row_groups in files
    )
    target_partitions = min(cores, sum(file.size for file in files) // bytes_per_task)
    return (
        df.repartition(target_partitions) if target_partitions > 2 * scan_tasks else df
    )


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Cap the partition count at the cluster's parallelism, without a shuffle.

    Each partition sends a full sketch to be merged, so the count must not grow with the input.
    """
    return df.coalesce(get_parallelism(df.sparkSession))


def union_with_source(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union the DataFrames, prepending a column with the name of each row's source."""
    tagged_dfs = (
        df.select(lit(name).alias(source_column), "*") for name, df in dfs.items()
    )
    return reduce(lambda left, right: left.unionByName(right), tagged_dfs)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Above ``max_rows``, raise ValueError rather than truncate."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as model parameters or trial results.

    Each row is a tuple or a mapping keyed by column name.
    """
    struct = StructType.fromDDL(schema)
    columns = struct.names
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
