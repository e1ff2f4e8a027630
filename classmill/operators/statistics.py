"""Column statistics. Each function computes all of its aggregates in a single pass."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from classmill.functions.missing import non_empty, present
from classmill.sources.tables import collect_bounded, coalesce_for_sketches

_MAX_GROUPS = 10_000


@dataclass(frozen=True)
class Moments:
    """Summary statistics of a numeric column. ``squares`` is the sum of squared deviations."""

    rows: int = 0
    present: int = 0
    mean: float = 0.0
    squares: float = 0.0

    @property
    def deviation(self) -> float:
        """The sample standard deviation; 0 for fewer than two values."""
        return math.sqrt(self.squares / (self.present - 1)) if self.present > 1 else 0.0

    def imputed(self) -> Self:
        """Return the moments after mean imputation, which leaves ``squares`` unchanged."""
        return replace(self, present=self.rows)

    def merge(self, other: Self) -> Self:
        """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        count = self.present + other.present
        delta = other.mean - self.mean
        weight = other.present / count if count else 0.0
        sum_squares = (
            self.squares + other.squares + delta * delta * self.present * weight
        )
        return Moments(
            self.rows + other.rows, count, self.mean + delta * weight, sum_squares
        )


def compute_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of the non-null values in each of the given columns."""
    return _to_moments(columns, *df.agg(*_moment_aggregates(columns)).first())


def compute_moments_by_key(
    df: DataFrame, key: str, columns: Sequence[str]
) -> dict[Any, dict[str, Moments]]:
    """Compute column moments grouped by a low-cardinality key, such as a fold, in key order."""
    grouped_df = df.groupBy(key).agg(*_moment_aggregates(columns))
    rows = sorted(
        collect_bounded(grouped_df, _MAX_GROUPS, f"values of {key}"),
        key=lambda row: row[0],
    )
    return {key_value: _to_moments(columns, *stats) for key_value, *stats in rows}


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per column with ``column_name`` and the results of ``build_aggregates(name)``.

    The aggregates are computed in one wide row and then exploded, which avoids unpivoting the
    input. Also supports streaming DataFrames.
    """
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            *(
                aggregate.alias(alias)
                for alias, aggregate in build_aggregates(name).items()
            ),
        )
        for name in columns
    ]
    return df.agg(array(*column_structs).alias("rows")).select(inline("rows"))


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and ``column_count``."""
    column_count = lit(len(df.columns))
    return df.agg(F.count("*").alias("row_count"), column_count.alias("column_count"))


def profile_columns(df: DataFrame, numeric_columns: Sequence[str]) -> DataFrame:
    """Profile each column: table shape, non-missing count and, if numeric, sum and mean."""

    def build_aggregates(name: str) -> dict[str, Column]:
        value = present(name, df.schema[name].dataType)
        total = (
            F.sum(value.cast("double"))
            if name in numeric_columns
            else lit(None).cast("double")
        )
        return {
            "row_count": F.count("*"),
            "column_count": lit(len(df.columns)),
            "present": F.count(value),
            "total": total,
        }

    profiles_df = aggregate_per_column(df, df.columns, build_aggregates)
    return profiles_df.withColumn("mean", try_divide("total", "present"))


def estimate_distinct(
    df: DataFrame, columns: Sequence[str], precision: int = 14
) -> DataFrame:
    """Return the non-empty count and approximate distinct count of each string column.

    Each task shuffles one HyperLogLog sketch of ``2 ** precision`` registers per column instead of
    raw values. The default precision has a standard error of 0.8%, and small counts are exact.
    """

    def build_aggregates(name: str) -> dict[str, Column]:
        sketch = hll_sketch_agg(non_empty(name), precision)
        return {
            "present": F.count(non_empty(name)),
            "distinct_estimate": hll_sketch_estimate(sketch),
        }

    return aggregate_per_column(coalesce_for_sketches(df), columns, build_aggregates)


def position_statistics(df: DataFrame, vector_col: str, vector_size: int) -> DataFrame:
    """Compute summary statistics for each position of a numeric array column.

    Returns ``position, rows, nonzero, mean, deviation, minimum, maximum``. ``deviation`` is the
    sample standard deviation, and is exactly 0 for a constant position. Zeros dominate sparse
    vectors such as digit scans, so they are only counted and merged into the statistics at the end.
    """
    # An all-null array affects no aggregate, but ensures a row per position even for empty input.
    null_array = array_repeat(lit(None), vector_size).cast(
        df.schema[vector_col].dataType
    )
    vectors_df = df.select(vector_col).union(
        df.sparkSession.range(1, numPartitions=1).select(null_array)
    )
    row_count = F.count("value")
    nonzero_count = _aggregate_nonzero("count(value)")
    zero_count = row_count - nonzero_count
    total = zeroifnull(_aggregate_nonzero("sum(double(value))"))
    zero_if_seen = when(zero_count > 0, 0).cast(
        df.schema[vector_col].dataType.elementType
    )
    minimum = least(_aggregate_nonzero("min(value)"), zero_if_seen)
    maximum = greatest(_aggregate_nonzero("max(value)"), zero_if_seen)
    # Merge the zeros with the nonzero values using the formula from ``Moments.merge``.
    delta = try_divide(total, nonzero_count)
    sum_squares = nonzero_count * (
        _aggregate_nonzero("var_pop(value)")
        + delta * delta * try_divide(zero_count, row_count)
    )
    stddev = when(minimum == maximum, 0.0).otherwise(
        sqrt(try_divide(sum_squares, row_count - 1))
    )
    return (
        vectors_df.select(posexplode(vector_col).alias("position", "value"))
        .groupBy("position")
        .agg(
            row_count.alias("rows"),
            nonzero_count.alias("nonzero"),
            try_divide(total, row_count).alias("mean"),
            stddev.alias("deviation"),
            minimum.alias("minimum"),
            maximum.alias("maximum"),
        )
    )


def _aggregate_nonzero(aggregate: str) -> Column:
    return expr(f"{aggregate} FILTER (WHERE value != 0)")


def _moment_aggregates(columns: Sequence[str]) -> list[Column]:
    template = (
        "struct(count(`{0}`), avg(`{0}`), var_pop(`{0}`), min(`{0}`), max(`{0}`))"
    )
    return [F.count("*"), *(expr(template.format(name)) for name in columns)]


def _to_moments(
    columns: Sequence[str], row_count: int, *column_stats: Row
) -> dict[str, Moments]:
    moments = {}
    for name, (count, mean, variance, minimum, maximum) in zip(
        columns, column_stats, strict=True
    ):
        if minimum == maximum:
            # Use the exact value of a constant column; its computed mean may have rounding error.
            mean, variance = minimum or 0.0, 0.0
        moments[name] = Moments(row_count, count, float(mean), variance * count)
    return moments
