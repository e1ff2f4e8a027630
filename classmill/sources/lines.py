"""Read input text files into a table with one row per line, each with a unique line ID."""

import fnmatch
import posixpath
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    format_string,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    replace,
    substr,
    url_decode,
    when,
)

from classmill.operators.joins import Lookup
from classmill.operators.ordering import number_rows
from classmill.sources import filesystem
from classmill.sources.schemas import FILE_KEY, LABELED_FOLDER
from classmill.sources.store import Store
from classmill.sources.tables import read_table, create_small_dataframe, table_path

# line_id = file number * IDS_PER_FILE + line index within the file.
IDS_PER_FILE = 10**11

_UNLABELED_FOLDER = "score"
_FILE_NUMBER_SCHEMA = "folder string, file_name string, number bigint"


@dataclass(frozen=True)
class TextFileSelection:
    """Specifies which text files to read and which of them are labeled.

    ``train`` and ``score`` list files, directories or glob patterns, either absolute or relative to
    the data directory. If both are empty, the whole data directory is read, and files under
    ``train/`` or named ``train.*`` are treated as labeled. So is a single file passed in place of
    the directory.

    Directories are read recursively, skipping names that start with a dot or an underscore. Files
    whose names do not match the glob ``pattern`` are excluded and reported.
    """

    train: tuple[str, ...] = ()
    score: tuple[str, ...] = ()
    pattern: str = "*"


class LineBatch(NamedTuple):
    """Input lines with the columns ``line_id, folder, file_name, line``.

    For text input, ``counts`` holds ``files`` and ``excluded_files``.
    """

    lines: DataFrame
    counts: dict[str, int]


def read_lines(
    data_dir: str,
    table: str,
    store: Store,
    selection: TextFileSelection = TextFileSelection(),
) -> LineBatch:
    """Read lines from the named Parquet table or from text files.

    The table is used if the data directory contains tables and ``selection`` is the default.
    """
    has_tables = any(
        filesystem.glob_names_descending(store.spark, table_path(data_dir, "*"))
    )
    if has_tables and selection == TextFileSelection():
        return LineBatch(read_table(store.spark, data_dir, table), {})
    return read_text_lines(data_dir, store, selection)


def read_text_lines(
    root: str, store: Store, selection: TextFileSelection = TextFileSelection()
) -> LineBatch:
    """Read the selected files and assign line IDs that increase within each file.

    File numbers are assigned once and persisted in the store's ``file_numbers`` table, so files
    that arrive later do not change existing IDs. The ``excluded_files`` table lists the files that
    do not match the pattern.

    The text is never sorted: each task numbers the lines it reads, and offsets come from the
    cumulative line counts of a file's splits. The task-assigned numbers are materialized first so
    that counting and ID assignment see the same values.
    """
    spark = store.spark
    matches_pattern = _decode_uri("_metadata.file_name").rlike(
        rf"\A{fnmatch.translate(selection.pattern)}"
    )
    excluded_df = _scan_files(
        spark.read.format("binaryFile"),
        root,
        store,
        selection,
        ~matches_pattern,
        "length",
    )
    store.write("excluded_files", excluded_df, measure={"excluded_files": count("*")})

    reader = spark.read.format("text").option("lineSep", "\n")
    split_start = col("_metadata.file_block_start").alias("start")
    text_df = _scan_files(
        reader,
        root,
        store,
        selection,
        matches_pattern,
        split_start,
        col("value").alias("line"),
    )
    lines_df = Store(spark).write(
        "lines", text_df.withColumn("place", monotonically_increasing_id())
    )

    split_key = [*FILE_KEY, "start"]
    split_sizes_df = lines_df.groupBy(*split_key).agg(
        count("*").alias("lines"), F.min("place").alias("first")
    )
    file_numbers_df, file_count = _number_files(
        lines_df.select(*FILE_KEY).distinct(), store
    )
    if not file_count:
        raise FileNotFoundError(f"{root} holds no text file to read: {selection}")
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy(*FILE_KEY).orderBy("start")
    )
    overflow_message = format_string(
        f"%s/%s has more than {IDS_PER_FILE} lines", *FILE_KEY
    )
    offset = (
        col("number") * IDS_PER_FILE + cumulative_lines - col("lines") - col("first")
    )
    offset = when(cumulative_lines <= IDS_PER_FILE, offset).otherwise(
        raise_error(overflow_message)
    )
    offsets_df = split_sizes_df.join(file_numbers_df, FILE_KEY).select(
        *split_key, offset.alias("shift")
    )
    line_id = (col("place") + col("shift")).alias("line_id")
    numbered_df = (
        Lookup(offsets_df, split_key).join(lines_df).select(line_id, *FILE_KEY, "line")
    )
    return LineBatch(
        numbered_df, {"files": file_count, **store.figures("excluded_files")}
    )


def _scan_files(
    reader: DataFrameReader,
    root: str,
    store: Store,
    selection: TextFileSelection,
    file_filter: Column,
    *columns: Column | str,
) -> DataFrame:
    """Return ``folder, file_name`` and ``columns`` for the selected files that pass the filter.

    No other files are opened.
    """
    spark = store.spark
    uri = _decode_uri("_metadata.file_path")
    is_output = uri.startswith(filesystem.qualify_path(spark, store.root) + "/")
    root = filesystem.qualify_path(spark, root)
    paths_by_folder = {
        LABELED_FOLDER: selection.train,
        _UNLABELED_FOLDER: selection.score,
    }
    if not filesystem.is_directory(spark, root):
        root, single_file = posixpath.split(root)
        paths_by_folder[LABELED_FOLDER] = (single_file, *selection.train)
    path = _strip_prefix(uri, lit(root.rstrip("/") + "/"))

    def scan(paths: list[str], folder: Column) -> DataFrame:
        prefix = concat(folder, lit("/"))
        fallback_path = concat(lit("../"), path)
        file_name = when(
            path.startswith(prefix), _strip_prefix(path, prefix)
        ).otherwise(fallback_path)
        df = reader.load(paths, recursiveFileLookup=True).filter(
            file_filter & ~is_output
        )
        return df.select(folder.alias("folder"), file_name.alias("file_name"), *columns)

    if not any(paths_by_folder.values()):
        return scan([root], regexp_extract(path, "^([^/]*(?=/)|[^.]*)", 1))
    scans = (
        scan(
            [filesystem.resolve_path(spark, root, name) for name in names], lit(folder)
        )
        for folder, names in paths_by_folder.items()
        if names
    )
    return reduce(DataFrame.unionByName, scans)


def _number_files(current_files_df: DataFrame, store: Store) -> tuple[DataFrame, int]:
    """Number new files, and return all known file numbers and the count of current files.

    Labeled files get even numbers and all others odd ones, so unlabeled files never affect the IDs
    of labeled lines, even in a new store.
    """
    known_files_df = create_small_dataframe(store.spark, [], _FILE_NUMBER_SCHEMA)
    if store.has("file_numbers"):
        known_files_df = store.read("file_numbers").select(*known_files_df.columns)
    parity = (col("folder") != LABELED_FOLDER).cast("int")
    all_files_df = current_files_df.withColumn("is_present", lit(True)).join(
        known_files_df, FILE_KEY, "full"
    )
    order_by = [asc_nulls_last("number"), *FILE_KEY]
    ranked_df = number_rows(
        all_files_df.withColumn("parity", parity), ["parity"], order_by, "place"
    )
    file_number = (2 * col("place") + col("parity")).alias("number")
    numbered_df = ranked_df.select(*FILE_KEY, file_number, "is_present")
    stored_df = store.write(
        "file_numbers", numbered_df, measure={"files": count("is_present")}
    )
    return stored_df.drop("is_present"), store.figures("file_numbers")["files"]


def _strip_prefix(text: Column, prefix: Column) -> Column:
    return when(text.startswith(prefix), substr(text, length(prefix) + 1)).otherwise(
        text
    )


def _decode_uri(column: str) -> Column:
    """Percent-decode a column of URIs or path segments, preserving literal plus signs."""
    return url_decode(replace(col(column), lit("+"), lit("%2B")))
