"""Handle missing values: nulls, empty strings, and NaN or infinity in floating-point columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, when
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    column = col(column) if isinstance(column, str) else column
    # Spark orders NaN above infinity, so one comparison rules out both.
    return when(F.abs(column) < math.inf, column)


def non_empty(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def present(column_name: str, data_type: DataType) -> Column:
    """Return the column with all missing values normalized to null."""
    if isinstance(data_type, StringType):
        return non_empty(column_name)
    if isinstance(data_type, (DoubleType, FloatType)):
        return finite_or_null(column_name)
    return col(column_name)


def fill_zero(column: Column | str) -> Column:
    """Return the column as a double, with missing values replaced by 0."""
    return coalesce(finite_or_null(column), lit(0.0))
