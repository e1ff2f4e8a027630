"""Data quality checks to run on all three datasets before training."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from classmill.operators.headers import audit_files
from classmill.operators.splits import split_by_key, count_by_split
from classmill.operators.statistics import estimate_distinct, table_shape
from classmill.plans.digits.images import DIGIT_FILES, read_labeled_images
from classmill.plans.pages.cleaning import CATEGORY, PAGE_FILES, read_clean_pages
from classmill.plans.passengers.model import read_labeled
from classmill.plans.passengers.preparation import PASSENGER_FILES
from classmill.sources.schemas import TABLE_SCHEMAS
from classmill.sources.store import Store
from classmill.sources.tables import read_table, union_with_source

_FORMATS = [PASSENGER_FILES, DIGIT_FILES, PAGE_FILES]
_TEXT_FIELDS = {
    "passengers": ["name", "sex", "ticket", "cabin", "embarked"],
    "web_pages": ["url", CATEGORY],
}


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of every input table."""
    shapes = {
        name: table_shape(read_table(spark, data_dir, name)) for name in TABLE_SCHEMAS
    }
    return union_with_source(shapes, "table_name")


def file_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the header fields, header lines, data lines and malformed lines of each input file."""
    audits = {
        file_format.table: audit_files(
            read_table(spark, data_dir, file_format.table), file_format.separator
        )
        for file_format in _FORMATS
    }
    return union_with_source(audits, "line_table")


def rejected_line_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each line the three loads reject and why. Only the stored table has the raw text."""
    rejected = {
        file_format.table: file_format.rejected(
            read_table(spark, data_dir, file_format.table)
        )
        for file_format in _FORMATS
    }
    return (
        Store(spark, output)
        .write("rejected_lines", union_with_source(rejected, "line_table"))
        .drop("line")
    )


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and shares by split and class, with totals, to check ratios and balance."""
    datasets = {
        "passengers": split_by_key(read_labeled(spark, data_dir), "passenger_id"),
        "digit_images": read_labeled_images(spark, data_dir),
        "web_pages": read_clean_pages(spark, data_dir),
    }
    counts = {name: count_by_split(df, "label") for name, df in datasets.items()}
    total = F.max("row_count").over(Window.partitionBy("dataset"))
    return union_with_source(counts, "dataset").withColumn(
        "share", col("row_count") / total
    )


def category_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each text field's cardinality, to size a dictionary before building it."""
    estimates = {
        name: estimate_distinct(read_table(spark, data_dir, name), fields)
        for name, fields in _TEXT_FIELDS.items()
    }
    return union_with_source(estimates, "table_name").withColumnRenamed(
        "column_name", "field"
    )
