"""Categorical encodings fitted on observed values. Values are ordered by code point.

One-hot encoding suits low-cardinality columns. Dictionaries are tables and can be of any size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, count, nullifzero

from classmill.functions.arrays import constant_array, one_hot_vector
from classmill.operators.joins import Lookup
from classmill.operators.ordering import number_rows
from classmill.sources.tables import collect_bounded

MOST_INDICATORS = 100_000


@dataclass(frozen=True)
class OneHotEncoder:
    """One-hot encodes a column without dropping a category. Null or unseen values are all zeros."""

    column: str
    categories: list[str]

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> Self:
        """Fit on the column's distinct values. Raise if there are more than ``MOST_INDICATORS``."""
        values_df = df.select(column).dropna().distinct()
        rows = collect_bounded(
            values_df, MOST_INDICATORS, f"values of {column}; use a dictionary"
        )
        return cls(column, sorted(row[0] for row in rows))

    @property
    def names(self) -> list[str]:
        """The indicator names, formatted as ``<column>_<value>``."""
        return [f"{self.column}_{category}" for category in self.categories]

    def position(self) -> Column:
        """Return the 0-based index of the row's category, or null if it is not a known category."""
        position = array_position(
            constant_array(self.categories, "string"), col(self.column)
        )
        return (nullifzero(position) - 1).cast("int")

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``position`` column and the ``indicators`` array column."""
        indicators = one_hot_vector(col("position"), len(self.categories))
        return df.withColumn("position", self.position()).withColumn(
            "indicators", indicators
        )


def build_dictionary(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build a ``field, value, code, occurrences`` table with consecutive 0-based codes per field.

    Nulls are treated as empty strings. All fields share one scan and one partial aggregation,
    which reduces a hot key to one row per task.
    """
    values_df = (
        df.select(*fields).fillna("").unpivot([], list(fields), "field", "value")
    )
    counts_df = values_df.groupBy("field", "value").agg(count("*").alias("occurrences"))
    dictionary_df = number_rows(counts_df, ["field"], ["value"], "code")
    return dictionary_df.select("field", "value", "code", "occurrences")


def dictionary_encode(
    df: DataFrame, dictionary_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Replace each field with ``<field>_code``, which is null for values not in the dictionary."""
    filled_df = encoded_df = df.fillna("", list(fields))
    for field in fields:
        entries_df = dictionary_df.filter(col("field") == field).select("value", "code")
        code_lookup = Lookup(entries_df.toDF(field, f"{field}_code"), [field])
        encoded_df = code_lookup.join(encoded_df, keys_like=filled_df).drop(field)
    return encoded_df


def encode_unseen_values(
    df: DataFrame, field: str, known_df: DataFrame | None
) -> DataFrame:
    """Return ``<field>, code`` for values not in ``known_df``. Codes start at its row count."""
    values_df = df.select(field).fillna("").distinct()
    code_offset = 0
    if known_df is not None:
        values_df = values_df.join(known_df, field, "left_anti")
        code_offset = known_df.count()
    return number_rows(values_df, [], [field], "code").withColumn(
        "code", col("code") + code_offset
    )
