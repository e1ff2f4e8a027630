"""Column expressions for feature vectors and images stored as Spark arrays."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_remove,
    array_repeat,
    array_size,
    coalesce,
    concat,
    expr,
    format_string,
    from_json,
    lit,
    raise_error,
    sqrt,
    transform,
    when,
    zip_with,
)

# Sentinel for the null check in ``is_complete``. Any number works, but a rare one is fastest.
_PROBE = -1


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is a single query plan node regardless of its length.

    Pass struct elements as dictionaries.
    """
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def weighted_sum(columns: Iterable[str], weights: Iterable[float]) -> Column:
    """Return the dot product of the columns and constant weights, summed from left to right."""
    pairs = zip(columns, weights, strict=True)
    return expr(
        " + ".join(f"`{name}` * double('{float(weight)!r}')" for name, weight in pairs)
    )


def array_sum(values: Column | str) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot_product(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two numeric arrays, or null if their lengths differ."""
    return array_sum(zip_with(left, right, lambda a, b: a * b))


def l2_norm(vector: Column | str) -> Column:
    """Return the Euclidean norm of a numeric array."""
    return sqrt(dot_product(vector, vector))


def is_complete(values: Column, length: int) -> Column:
    """Check whether a numeric array has exactly ``length`` elements and no nulls."""
    # For an absent value, ``array_contains`` returns null if and only if an element is null. Unlike
    # ``exists``, it supports whole-stage codegen. Most arrays need one scan; only those containing
    # the sentinel or a null are scanned again, with the sentinel removed.
    fallback_check = array_contains(array_remove(values, _PROBE), _PROBE).isNotNull()
    has_no_null = when(~array_contains(values, _PROBE), True).otherwise(fallback_check)
    return array_size(values).eqNullSafe(length) & has_no_null


def reshape(values: Column, height: int, width: int) -> Column:
    """Reshape a flat array into ``height`` rows of ``width`` values. Raise on a size mismatch."""
    rows = transform(
        constant_array(range(1, height * width + 1, width), "int"),
        lambda start: F.slice(values, start, width),
    )
    size = array_size(values)
    error_message = format_string(
        f"cannot reshape %d values to {height} by {width}", size
    )
    return when(size == height * width, rows).when(
        size.isNotNull(), raise_error(error_message)
    )


def one_hot_vector(index: Column, width: int) -> Column:
    """One-hot encode a 0-based index as ``width`` integers. A null index yields all zeros."""
    zero = lit(0)
    before = array_repeat(zero, index)
    after = array_repeat(zero, width - 1 - index)
    return coalesce(concat(before, array(lit(1)), after), array_repeat(zero, width))
