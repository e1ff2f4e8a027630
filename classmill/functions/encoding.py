"""Categorical encoders for predefined categories, with no fitting required.

Strings are compared exactly, without trimming or case folding.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at


def binary_flag(text: Column, value: str) -> Column:
    """Return 1 if the text equals ``value`` and 0 otherwise, including for null."""
    return text.eqNullSafe(value).cast("int")


def decode_label(label: Column, mapping: Mapping) -> Column:
    """Look up the label in ``mapping``, returning null if it is not found."""
    entries = [lit(item) for entry in mapping.items() for item in entry]
    return try_element_at(create_map(*entries), label)


def encode_category(text: Column, codes: Mapping[str, int], default: int) -> Column:
    """Map a category to its code, using ``default`` for unknown categories and nulls."""
    return coalesce(decode_label(text, codes), lit(default))


def one_hot_encode(text: Column, categories: Sequence[str]) -> list[Column]:
    """Return one 0/1 indicator column per category, plus a final one for unknown categories.

    Null or empty text yields all zeros.
    """
    is_other = coalesce(~text.isin(*categories, ""), lit(False))
    return [
        *(binary_flag(text, category) for category in categories),
        is_other.cast("int"),
    ]
