"""Individual preprocessing steps on the input tables. Nothing is trained or written."""

from pyspark.sql import DataFrame, SparkSession

from classmill.operators.cleaning import (
    cast_numeric,
    drop_sentinel_rows,
    drop_missing_rows,
    select_label_and_features,
    move_label_first,
    select_by_position,
)
from classmill.operators.headers import drop_header_lines
from classmill.operators.ordering import head
from classmill.plans.digits.images import pixel_matrix, read_valid_scans
from classmill.plans.pages.cleaning import MEASURES
from classmill.plans.passengers.model import FEATURES
from classmill.plans.passengers.preparation import PASSENGER_FILES, passenger_features
from classmill.sources.lines import TextFileSelection, read_lines
from classmill.sources.schemas import PAGE_RECORD_SCHEMA
from classmill.sources.store import Store
from classmill.sources.tables import read_table


def passenger_data_lines(
    spark: SparkSession, data_dir: str, files: TextFileSelection = TextFileSelection()
) -> DataFrame:
    """Read the passenger files, dropping every line that matches its file's header."""
    return drop_header_lines(
        read_lines(data_dir, PASSENGER_FILES.table, Store(spark), files).lines
    )


def passengers_without_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passenger records without ``name`` (unused by the models) or ``recorded_at``."""
    return select_by_position(
        read_table(spark, data_dir, "passengers"), slice(3), slice(4, -1)
    )


def passengers_of_known_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passenger records whose age is present and needs no imputation."""
    return drop_missing_rows(read_table(spark, data_dir, "passengers"), "age")


def passenger_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and an array of the nine unscaled features for each labeled passenger."""
    features_df = passenger_features(spark, data_dir)
    return select_label_and_features(features_df, ["passenger_id"], "label", FEATURES)


def digit_scan_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid scan as a 28x28 pixel matrix."""
    return read_valid_scans(spark, data_dir).select(
        "image_id", pixel_matrix().alias("image")
    )


def first_web_pages(
    spark: SparkSession, data_dir: str, count: int = 10, offset: int = 0
) -> DataFrame:
    """Return up to ``count`` pages in file order, starting at ``offset``, with all columns."""
    return head(read_table(spark, data_dir, "web_pages"), ["row_id"], count, offset)


def web_pages_without_unknowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop pages that have the missing-value sentinel in any field, keeping all columns."""
    return drop_sentinel_rows(read_table(spark, data_dir, "web_pages"))


def web_page_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each page's label, category and measures, dropping its URL, ID and text."""
    return move_label_first(
        read_table(spark, data_dir, "web_pages").select(PAGE_RECORD_SCHEMA.names),
        skip=3,
    )


def web_page_numbers(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast each page's measures to doubles and list the columns that fail to parse.

    With ``strict``, an unparsable value fails the job instead.
    """
    pages_df = read_table(spark, data_dir, "web_pages")
    return cast_numeric(pages_df.select("row_id", *MEASURES), MEASURES, strict)
