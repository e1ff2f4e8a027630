"""Load crawled web pages and filter out records that are invalid for training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.types import StringType

from classmill.functions.missing import non_empty, present
from classmill.functions.text import parse_number
from classmill.operators.cleaning import UNKNOWN, has_sentinel
from classmill.operators.headers import infer_types
from classmill.operators.ingest import FileFormat, parse_records
from classmill.operators.splits import TWO_WAY_WEIGHTS, split_by_key
from classmill.operators.statistics import aggregate_per_column
from classmill.sources.lines import TextFileSelection, read_lines
from classmill.sources.schemas import PAGE_MEASURES_SCHEMA, PAGE_RECORD_SCHEMA
from classmill.sources.store import Store
from classmill.sources.tables import read_table

CATEGORY = "alchemy_category"
MEASURES = PAGE_MEASURES_SCHEMA.names
TEXT_COLUMNS = [
    field.name for field in PAGE_RECORD_SCHEMA if field.dataType == StringType()
]
TEXT_MEASURES = [name for name in MEASURES if name in TEXT_COLUMNS]
REJECTION_REASONS = ["unknown_cell", "bad_label", "bad_number"]


def parse_page_lines(lines: DataFrame) -> DataFrame:
    """Parse tab-separated page records, preserving the ``UNKNOWN`` sentinel in text columns."""
    return parse_records(lines, PAGE_RECORD_SCHEMA, "\t")


PAGE_FILES = FileFormat("web_page_lines", "\t", parse_page_lines)


def as_pages(records: DataFrame) -> DataFrame:
    """Select the page columns from parsed records, using ``line_id`` as ``row_id``."""
    return records.select(col("line_id").alias("row_id"), *PAGE_RECORD_SCHEMA.names)


def page_rejection_reason() -> Column:
    """Return the first of ``REJECTION_REASONS`` that applies to a raw page, or null if valid."""
    has_invalid_number = lit(False)
    for column in map(col, TEXT_MEASURES):
        has_invalid_number |= (column != "") & parse_number(column).isNull()
    label = col("label")
    return (
        when(has_sentinel(TEXT_COLUMNS), "unknown_cell")
        .when(label.isNull() | ~label.isin(0, 1), "bad_label")
        .when(has_invalid_number, "bad_number")
    )


def with_numeric_measures(pages: DataFrame) -> DataFrame:
    """Cast the measures to double and normalize missing measures and categories to null."""
    columns = {CATEGORY: non_empty(CATEGORY)}
    for field in PAGE_MEASURES_SCHEMA:
        if field.name in TEXT_MEASURES:
            columns[field.name] = parse_number(col(field.name))
        else:
            columns[field.name] = present(field.name, field.dataType).cast("double")
    return pages.withColumns(columns)


def clean_pages(pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Drop invalid pages and assign the rest to an 80:20 train/test split.

    Returns ``row_id, split, label``, the category, the measures and any ``extra_columns``.
    """
    valid_df = with_numeric_measures(pages.filter(page_rejection_reason().isNull()))
    return split_by_key(valid_df, "row_id", TWO_WAY_WEIGHTS).select(
        "row_id", "split", "label", CATEGORY, *MEASURES, *extra_columns
    )


def read_clean_pages(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read and clean the ``web_pages`` table."""
    return clean_pages(read_table(spark, data_dir, "web_pages"), *extra_columns)


def web_page_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: TextFileSelection = TextFileSelection(),
) -> DataFrame:
    """Load the page files into a typed table and quarantine malformed lines."""
    store = Store(spark, output)
    load_result = PAGE_FILES.load(data_dir, store, files)
    store.report(**load_result.counts)
    return as_pages(load_result.records)


def web_page_type_inference(
    spark: SparkSession, data_dir: str, files: TextFileSelection = TextFileSelection()
) -> DataFrame:
    """Infer column types from all page file lines, and count the values that force a string type."""
    lines = read_lines(data_dir, PAGE_FILES.table, Store(spark), files).lines
    return infer_types(lines, PAGE_FILES.separator, len(PAGE_RECORD_SCHEMA))


def web_page_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop pages with a sentinel value, invalid label or invalid number; report counts by reason."""
    pages = read_table(spark, data_dir, "web_pages")
    counts = dict(pages.groupBy(page_rejection_reason()).count().collect())
    rejections = {reason: counts.get(reason, 0) for reason in REJECTION_REASONS}
    Store(spark, output).report(
        pages=sum(counts.values()), clean=counts.get(None, 0), **rejections
    )
    return clean_pages(pages)


def web_page_sentinel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per text column, the pages dropped by filtering out the ``UNKNOWN`` sentinel."""
    is_unknown = {name: col(name).eqNullSafe(UNKNOWN) for name in TEXT_COLUMNS}
    unknown_count = sum(flag.cast("int") for flag in is_unknown.values())
    pages = read_table(spark, data_dir, "web_pages").withColumn(
        "unknown_cells", unknown_count
    )

    def build_aggregates(name: str) -> dict[str, Column]:
        return {
            "pages": count("*"),
            "unknown": count_if(is_unknown[name]),
            "only_unknown": count_if(is_unknown[name] & (col("unknown_cells") == 1)),
            "missing": count_if(non_empty(name).isNull()),
            "dropped": count_if(col("unknown_cells") > 0),
        }

    return aggregate_per_column(pages, TEXT_COLUMNS, build_aggregates)
