"""Incrementally load each digit file exactly once, despite restarts and duplicate deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from classmill.functions.arrays import array_sum
from classmill.operators.ingest import load_records, filter_by_status
from classmill.operators.joins import Lookup
from classmill.plans.digits.images import DIGIT_FILES, as_images
from classmill.sources.lines import TextFileSelection, read_lines
from classmill.sources.schemas import FILE_KEY
from classmill.sources.store import Store
from classmill.sources.tables import create_small_dataframe, repartition_if_needed

_SCHEMAS = {
    "files": "folder string, file_name string, last_line_id bigint",
    "records": (
        "line_id bigint, folder string, file_name string, label int, pixels array<double>, "
        "status string"
    ),
}


def load_new_files(
    lines: DataFrame, store: Store, most_files: int | None = None
) -> int:
    """Load input files that have not been committed yet and return the number loaded.

    Each run commits its images, quarantined records and processed file list as one version of
    ``loads``. A run that stops before committing is invisible to readers, and its files are
    reprocessed. ``most_files`` limits the batch size; remaining files are left for the next run.
    """
    input_files = lines.groupBy(*FILE_KEY).agg(F.max("line_id").alias("last_line_id"))
    pending_files = input_files.join(
        _read_committed(store, "files"), FILE_KEY, "left_anti"
    )
    if most_files is not None:
        pending_files = pending_files.orderBy(*FILE_KEY).limit(most_files)
    pending_lookup = Lookup(pending_files, FILE_KEY)
    if not pending_lookup.size:
        return 0

    new_lines = repartition_if_needed(
        pending_lookup.join(lines).dropna(subset="last_line_id")
    )
    with store.publishing("loads") as version:
        run_store = Store(store.spark, version.path)
        load_result = load_records(
            DIGIT_FILES.parse(new_lines), run_store, partition_by=[]
        )
        run_store.write("files", pending_lookup.table, measure={"files": count("*")})
        version.notes.update(**run_store.figures("files"), **load_result.counts)
    return version.notes["files"]


def read_loaded_images(store: Store) -> DataFrame:
    """Return the accepted images from all committed files."""
    return as_images(filter_by_status(_read_committed(store, "records"), "accepted"))


def summarize_files(images: DataFrame) -> DataFrame:
    """Return the image count, minimum and maximum image ID, and pixel sum for each file."""
    return (
        images.withColumn("ink", array_sum("pixels"))
        .groupBy(*FILE_KEY)
        .agg(
            count("*").alias("images"),
            F.min("image_id").alias("first_image_id"),
            F.max("image_id").alias("last_image_id"),
            F.sum("ink").alias("pixel_sum"),
        )
    )


def digit_delivery_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    most_files: int | None = None,
    files: TextFileSelection = TextFileSelection(),
) -> DataFrame:
    """Load new digit files into the output directory and summarize all files loaded so far."""
    store = Store(spark, output)
    lines = read_lines(data_dir, DIGIT_FILES.table, store, files).lines
    store.report(new_files=load_new_files(lines, store, most_files))
    return summarize_files(read_loaded_images(store))


def _read_committed(store: Store, table_name: str) -> DataFrame:
    """Read a table across all committed runs in a single scan. Each run writes each table once."""
    spark = store.spark
    paths = [
        Store(spark, run).version_path(table_name, 1)
        for run in store.committed("loads")
    ]
    if not paths:
        return create_small_dataframe(spark, [], _SCHEMAS[table_name])
    return spark.read.schema(_SCHEMAS[table_name]).parquet(*paths)
