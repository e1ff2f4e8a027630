"""Small-file utilities built on the Hadoop FileSystem API, so they support any path Spark reads."""

import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class ParquetFile(NamedTuple):
    """A Parquet file's size in bytes and its row group count."""

    size: int
    row_groups: int


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_path(spark: SparkSession, base_dir: str, path: str) -> str:
    """Resolve ``path`` against ``base_dir``, unless it is already absolute."""
    return _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(base_dir, path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and directories matching a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def glob_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the names of the files and directories matching a glob pattern, in descending order."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    for index in reversed(range(len(statuses))):
        yield statuses[index].getPath().getName()


def list_parquet_inputs(df: DataFrame, fewer_than: int) -> list[ParquetFile] | None:
    """Return a DataFrame's Parquet input files, or None if it has ``fewer_than`` files or more."""
    spark = df.sparkSession
    # Keep the URIs in the JVM until the list is known to be small.
    uris = df._jdf.inputFiles()
    if len(uris) >= fewer_than:
        return None
    reader = _get_jvm_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    files = []
    for uri in uris:
        if uri.endswith(".parquet"):
            fs, hadoop_path = _get_fs_and_path(
                spark, _get_jvm_class(spark, "java.net.URI")(uri)
            )
            row_groups = reader.readFooter(fs.getConf(), hadoop_path).getBlocks()
            files.append(
                ParquetFile(fs.getFileStatus(hadoop_path).getLen(), len(row_groups))
            )
    return files


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Raise FileExistsError rather than overwrite one."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another writer has created {path}")


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, path):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
