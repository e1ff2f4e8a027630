"""Numeric imputers and scalers. ``fit`` runs one aggregation and ``transform`` is a projection.

Fitted statistics are embedded in the plan as literals, so scoring needs no join and works on
streams.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    nvl,
    struct,
    zeroifnull,
    zip_with,
)

from classmill.functions.arrays import constant_array
from classmill.functions.missing import finite_or_null
from classmill.operators.statistics import Moments, compute_moments


@dataclass(frozen=True)
class MeanImputer:
    """Replaces missing numeric values with the column mean computed during fitting."""

    means: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Compute each column's mean. Raises ``ValueError`` if a column has no finite values."""
        finite_df = df.select(*(finite_or_null(name).alias(name) for name in columns))
        return cls.from_moments(compute_moments(finite_df, columns))

    @classmethod
    def from_moments(cls, moments: Mapping[str, Moments]) -> Self:
        """Fit from precomputed moments without scanning the data."""
        for name, summary in moments.items():
            if not summary.present:
                raise ValueError(
                    f"cannot impute {name}: no {name} is present in any row"
                )
        return cls({name: summary.mean for name, summary in moments.items()})

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing values in the fitted columns."""
        return df.withColumns(
            {
                name: coalesce(finite_or_null(name), lit(mean))
                for name, mean in self.means.items()
            }
        )


@dataclass(frozen=True)
class StandardScaler:
    """Standardizes values to ``(x - mean) / sample standard deviation``.

    Constant columns map to 0. Nulls also map to 0, which is equivalent to mean imputation.
    """

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Compute each column's mean and standard deviation, ignoring nulls."""
        return cls.from_moments(compute_moments(df, columns))

    @classmethod
    def from_moments(cls, moments: Mapping[str, Moments]) -> Self:
        """Fit from precomputed moments without scanning the data."""
        return cls(
            {name: summary.mean for name, summary in moments.items()},
            {name: summary.deviation for name, summary in moments.items()},
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their standardized values."""
        scaled = dict.fromkeys(self.means, lit(0.0))
        for name, stddev in self.deviations.items():
            if stddev:
                scaled[name] = zeroifnull((col(name) - self.means[name]) / stddev)
        return df.withColumns(scaled)


@dataclass(frozen=True)
class MinMaxScaler:
    """Scales values to ``(x - min) / (max - min)`` without clipping to the fitted range.

    Nulls map to 0, as do columns that were constant or empty during fitting.
    """

    minimums: dict[str, float | None]
    maximums: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Compute each column's minimum and maximum, ignoring nulls."""
        mins, maxs = df.agg(
            struct(*map(F.min, columns)), struct(*map(F.max, columns))
        ).first()
        return cls(
            dict(zip(columns, mins, strict=True)), dict(zip(columns, maxs, strict=True))
        )

    def vector(self) -> Column:
        """Return the scaled columns as one array. The expression stays small for wide inputs."""
        ranges = [
            {"low": low, "width": None if low == high else high - low}
            for low, high in zip(
                self.minimums.values(), self.maximums.values(), strict=True
            )
        ]
        return zip_with(
            array(*self.minimums),
            constant_array(ranges, "struct<low: double, width: double>"),
            lambda value, col_range: nvl(
                (value - col_range.low) / col_range.width, lit(0.0)
            ),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values."""
        scaled = {name: get("_scaled", i) for i, name in enumerate(self.minimums)}
        return (
            df.withColumn("_scaled", self.vector()).withColumns(scaled).drop("_scaled")
        )
