"""Read a table's files as a stream and write them to an output directory exactly once.

Each run processes all available files in bounded micro-batches, then stops. Offsets and state are
checkpointed in the output directory, so the next run on that directory resumes from the
checkpoint whether the previous run succeeded or failed.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from classmill.operators.headers import is_header_line
from classmill.operators.ingest import FileFormat, filter_by_status, with_status
from classmill.sources import filesystem
from classmill.sources.schemas import LINES_SCHEMA, TABLE_SCHEMAS
from classmill.sources.store import Store
from classmill.sources.tables import read_table, repartition_if_needed, table_path

FILES_PER_BATCH_SETTING = "spark.classmill.filesPerBatch"
_DEFAULT_FILES_PER_BATCH = 10_000

# Spark ignores new files that are more than maxFileAge (default: one week) older than the newest
# file. Late-arriving copies keep their original modification time and must not be skipped.
_MAX_FILE_AGE = "36500d"


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream using its declared schema."""
    path = table_path(data_dir, name)
    if not filesystem.is_directory(spark, path):
        # The file source only accepts directories and globs, so match a single file with a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return stream_files(spark, path, TABLE_SCHEMAS[name])


def stream_lines(
    spark: SparkSession, data_dir: str, file_format: FileFormat, width: int
) -> DataFrame:
    """Stream a table of raw lines, repartitioning for parsing if it has only a few files.

    A file's lines can arrive in any order and batch, so repeated headers cannot be detected by
    comparison with its first line. Instead, any line made up of ``width`` column names is dropped.
    """
    is_header = is_header_line(col("line"), file_format.separator, width)
    lines_df = stream_table(spark, data_dir, file_format.table).filter(~is_header)
    return repartition_if_needed(
        lines_df, files_of=read_table(spark, data_dir, file_format.table)
    )


def stream_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream the Parquet files at ``path``, up to ``spark.classmill.filesPerBatch`` per batch."""
    files_per_batch = spark.conf.get(
        FILES_PER_BATCH_SETTING, str(_DEFAULT_FILES_PER_BATCH)
    )
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(schema).parquet(path)


def append_rows(
    df: DataFrame, store: Store, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append the stream's new rows to the Parquet table ``name`` and return the full table.

    The file sink logs the files of each committed batch, and readers see only those files.
    """
    writer = df.writeStream.format("parquet").option("path", store.path(name))
    _run_to_completion(writer.partitionBy(*partition_by), store, name)
    return (
        store.spark.read.schema(df.schema).parquet(store.path(name)).select(*df.columns)
    )


def append_lines(
    parsed_df: DataFrame,
    result_columns: Mapping[str, Column],
    store: Store,
    name: str,
    drop_reason: Column | None = None,
) -> DataFrame:
    """Append parsed lines to the table ``name`` and return all of its accepted lines.

    Accepted lines are stored with their ``result_columns``. Rejected lines are quarantined with
    their text and reason in the table's ``status=rejected`` partition, so one commit covers both.
    Valid lines with a non-null ``drop_reason`` go to ``status=cleaned_out`` with that reason but
    without their text.
    """
    df = with_status(parsed_df)
    if drop_reason is not None:
        is_cleaned_out = (col("status") == "accepted") & isnotnull("reason")
        status = when(is_cleaned_out, "cleaned_out").otherwise(col("status"))
        df = df.withColumn("reason", coalesce("reason", drop_reason)).withColumn(
            "status", status
        )
    accepted_results = (
        when(isnull("reason"), result_columns[column]).alias(column)
        for column in result_columns
    )
    df = df.select(*LINES_SCHEMA.names, "reason", "status", *accepted_results)
    return filter_by_status(
        append_rows(df, store, name, partition_by=["status"]), "accepted"
    )


def publish_aggregate(aggregate_df: DataFrame, store: Store, name: str) -> DataFrame:
    """Publish a small streaming aggregate as the table ``name`` after every micro-batch."""
    writer = aggregate_df.writeStream.outputMode("complete")
    _run_to_completion(
        writer.foreachBatch(lambda batch_df, _: store.write(name, batch_df)),
        store,
        name,
    )
    return (
        store.read(name)
        if store.has(name)
        else store.spark.createDataFrame([], aggregate_df.schema)
    )


def for_each_batch(
    df: DataFrame, store: Store, name: str, handler: Callable[[DataFrame, int], None]
) -> None:
    """Call ``handler`` with each new batch and its id. The last batch is replayed after a failure."""
    _run_to_completion(df.writeStream.foreachBatch(handler), store, name)


def _run_to_completion(writer: DataStreamWriter, store: Store, name: str) -> None:
    writer = writer.option("checkpointLocation", store.path(f"checkpoints/{name}"))
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
