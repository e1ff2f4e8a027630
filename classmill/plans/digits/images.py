"""Load, validate and split images of handwritten digits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, floor, lit, when

from classmill.functions.arrays import is_complete, reshape
from classmill.operators.ingest import FileFormat, parse_vectors
from classmill.operators.splits import in_split, split_by_key
from classmill.sources.lines import TextFileSelection
from classmill.sources.store import Store
from classmill.sources.tables import read_table, repartition_if_needed

IMAGE_SIZE = 28
NUM_PIXELS = IMAGE_SIZE * IMAGE_SIZE
NUM_CLASSES = 10
MAX_PIXEL_VALUE = 255


def parse_digit_lines(lines: DataFrame) -> DataFrame:
    """Parse lines of 784 pixel values, preceded by the label in labeled files."""
    return parse_vectors(lines, "pixels", NUM_PIXELS, NUM_CLASSES)


DIGIT_FILES = FileFormat("digit_lines", ",", parse_digit_lines)


def as_images(records_df: DataFrame) -> DataFrame:
    """Rename ``line_id`` to ``image_id``, since the source files have no image IDs."""
    return records_df.withColumnRenamed("line_id", "image_id")


def is_valid_image() -> Column:
    """Check that ``pixels`` has exactly 784 values and no nulls."""
    return is_complete(col("pixels"), NUM_PIXELS)


def read_valid_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of ``digit_scans`` that contain a valid image."""
    return read_table(spark, data_dir, "digit_scans").filter(is_valid_image())


def read_labeled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid images labeled 0-9 and split them 8:1:1 by ID."""
    images_df = read_table(spark, data_dir, "digit_images")
    valid_df = images_df.filter(
        col("label").between(0, NUM_CLASSES - 1) & is_valid_image()
    )
    return split_by_key(valid_df, "image_id").drop("u")


def read_train_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train split of ``read_labeled_images``."""
    return read_labeled_images(spark, data_dir).filter(in_split("train"))


def pixel_coordinates(pixel_index: Column) -> dict[str, Column]:
    """Convert a 0-based pixel index to ``pixel_row`` and ``pixel_column``; null if out of range."""
    valid_index = when(pixel_index.between(0, NUM_PIXELS - 1), pixel_index)
    return {
        "pixel_row": floor(valid_index / IMAGE_SIZE).cast("int"),
        "pixel_column": valid_index % IMAGE_SIZE,
    }


def pixel_matrix() -> Column:
    """Reshape a valid image's ``pixels`` into a 28x28 matrix."""
    return reshape(col("pixels"), IMAGE_SIZE, IMAGE_SIZE)


def with_image_and_caption(predictions_df: DataFrame) -> DataFrame:
    """Add the 28x28 ``image`` and a ``caption`` such as ``prediction:7.0``."""
    caption = concat(lit("prediction:"), "prediction", lit(".0"))
    return predictions_df.withColumns({"image": pixel_matrix(), "caption": caption})


def digit_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: TextFileSelection = TextFileSelection(),
) -> DataFrame:
    """Load the digit files into a table of pixel arrays and quarantine malformed lines."""
    store = Store(spark, output)
    load_result = DIGIT_FILES.load(data_dir, store, files)
    store.report(**load_result.counts)
    return as_images(load_result.records).select(
        "image_id", "folder", "label", "pixels"
    )


def digit_labeled_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write labels and features of valid images, partitioned by split, and count dropped rows."""
    store = Store(spark, output)
    features = col("pixels").cast("array<double>").alias("features")
    labeled_df = repartition_if_needed(read_labeled_images(spark, data_dir)).select(
        "image_id", "split", "label", features
    )
    stored_df = store.write(
        "splits", labeled_df, partition_by=["split"], measure={"kept": count("*")}
    )
    total_count = read_table(spark, data_dir, "digit_images").count()
    valid_count = store.figures("splits")["kept"]
    store.report(
        images=total_count, kept=valid_count, left_out=total_count - valid_count
    )
    return stored_df
