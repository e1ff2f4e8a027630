"""Strict parsing of delimited text.

Spark's CSV reader silently repairs invalid quoting, and its casts accept ``7d`` or ``NaN``. Loads
that must report why a line was rejected need these strict checks instead.

A valid field either contains no ``"`` or is fully quoted. Inside quotes, separators are literal and
``""`` is an escaped quote. A line with any other field is *malformed*. The patterns use possessive
quantifiers, so they run in linear time and constant stack space regardless of line length.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType

from classmill.functions.missing import finite_or_null, non_empty

_INTEGER = r"\A *+[+-]?+[0-9]++ *+\z"
_NUMBER = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
_PLAIN_DIGITS = r"\A[0-9][0-9,]*+\z"
_QUOTED_TEXT = r'(?:[^"]++|"")*+'


def strip_carriage_return(line: Column) -> Column:
    """Remove a single trailing carriage return, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_fields(text: Column, separator: str) -> Column:
    """Split a line into unquoted fields, or return null if the line is malformed."""
    sep_pattern = re.escape(separator)
    field_pattern = f'"?+((?<="){_QUOTED_TEXT}|[^"{sep_pattern}]*+)"?+{sep_pattern}'
    fields = regexp_extract_all(concat(text, lit(separator)), lit(field_pattern), 1)
    unescaped = transform(fields, lambda field: replace(field, lit('""'), lit('"')))
    return when(~text.contains('"'), split(text, sep_pattern, -1)).when(
        _is_well_quoted(text, sep_pattern), unescaped
    )


def count_fields(text: Column, separator: str) -> Column:
    """Count the fields in a line without splitting it. Return null if the line is malformed."""
    unquoted = when(~text.contains('"'), text).when(
        _is_well_quoted(text, re.escape(separator)),
        regexp_replace(text, '"[^"]*+"', ""),
    )
    return length(unquoted) - length(replace(unquoted, lit(separator))) + 1


def parse_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse an ASCII integer with an optional sign and surrounding spaces.

    Return null on invalid input or overflow.
    """
    return when(text.rlike(_INTEGER), text.try_cast(data_type))


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal (``+19``, ``.5``, ``7.5E-2``), or return null if invalid."""
    return when(text.rlike(_NUMBER), finite_or_null(text.try_cast("double")))


def parse_values(fields: Column, data_type: DataType) -> Column:
    """Parse each field in an array as ``data_type``. Empty or invalid fields become null."""
    if isinstance(data_type, StringType):
        return transform(fields, non_empty)
    if isinstance(data_type, IntegralType):
        return transform(fields, lambda field: parse_integer(field, data_type))
    if isinstance(data_type, DoubleType):
        return transform(fields, parse_number)
    raise TypeError(f"a field cannot be read as {data_type.simpleString()}")


def parse_numbers(text: Column) -> Column:
    """Parse a comma-separated line into an array of doubles. Non-numeric fields become null.

    Return null for a malformed line. As a fast path, lines of only digits and commas are parsed as
    a JSON array, which avoids a string allocation and a regex match per field. If that fails, e.g.
    on a leading zero or a 32-bit overflow, the line is parsed field by field.
    """
    as_json = from_json(concat(lit("["), text, lit("]")), "array<int>")
    return coalesce(
        when(text.rlike(_PLAIN_DIGITS), as_json.cast("array<double>")),
        transform(split_fields(text, ","), parse_number),
    )


def _is_well_quoted(text: Column, sep_pattern: str) -> Column:
    field_pattern = f'(?>"{_QUOTED_TEXT}"|[^"{sep_pattern}]*+)'
    return text.rlike(rf"\A{field_pattern}(?:{sep_pattern}{field_pattern})*+\z")
