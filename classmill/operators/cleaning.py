"""Projections and filters that turn a raw table into labeled numeric examples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    nullif,
    raise_error,
    when,
)
from pyspark.sql.types import StringType

from classmill.functions.missing import present
from classmill.functions.text import parse_number

# Sentinel that marks an unknown value.
UNKNOWN = "?"


def select_by_position(df: DataFrame, *positions: int | slice) -> DataFrame:
    """Select columns by 0-based position or slice; negative positions count from the end."""
    columns = []
    for position in positions:
        selected = df.columns[position]
        columns += selected if isinstance(position, slice) else [selected]
    return df.select(*columns)


def move_label_first(df: DataFrame, skip: int = 0) -> DataFrame:
    """Move the last column, the label, to the front and drop the first ``skip`` columns."""
    return select_by_position(df, -1, slice(skip, -1))


def drop_missing_rows(df: DataFrame, column: str) -> DataFrame:
    """Drop rows with a missing value in the given column."""
    # The null check is logically redundant, but it is the only predicate that can be pushed down.
    return df.filter(
        isnotnull(column) & present(column, df.schema[column].dataType).isNotNull()
    )


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def has_sentinel(columns: Sequence[str], sentinel: str = UNKNOWN) -> Column:
    """Return whether any of the given columns equals the sentinel. The result is never null."""
    condition = lit(False)
    for column in columns:
        condition |= col(column).eqNullSafe(sentinel)
    return condition


def drop_sentinel_rows(df: DataFrame, sentinel: str = UNKNOWN) -> DataFrame:
    """Drop rows where any string column equals the sentinel. Nulls do not count as a match."""
    return df.filter(~has_sentinel(get_string_columns(df), sentinel))


def cast_numeric(
    df: DataFrame, columns: Sequence[str], strict: bool = True
) -> DataFrame:
    """Cast columns to double, converting missing or unknown values to null. No rows are dropped.

    Any other non-numeric string raises an error. If ``strict`` is false, it becomes null instead,
    and an added ``unparsable`` column holds a comma-separated list of the row's failed columns.
    """
    string_cols = get_string_columns(df)
    updated_cols, parse_failures = {}, []
    for column in columns:
        value = number = present(column, df.schema[column].dataType)
        if column in string_cols:
            number = parse_number(value)
            is_unparsable = (value != UNKNOWN) & number.isNull()
            parse_failures.append(when(is_unparsable, column))
            if strict:
                error = raise_error(concat(lit(f"{column} is not a number: "), value))
                number = when(is_unparsable, error).otherwise(number)
        updated_cols[column] = number.cast("double")
    if not strict:
        updated_cols["unparsable"] = nullif(concat_ws(",", *parse_failures), lit(""))
    return df.withColumns(updated_cols)


def select_label_and_features(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    label_col: str,
    feature_cols: Sequence[str],
) -> DataFrame:
    """Select the passthrough columns, ``label`` as a double and ``features`` as a double array."""
    return df.select(
        *passthrough_cols,
        col(label_col).cast("double").alias("label"),
        array(*feature_cols).cast("array<double>").alias("features"),
    )
