"""SQL expressions for locating and replacing regex matches.

Spark extracts matches but not their offsets, so offsets are derived from the lengths of the matches
and the gaps between them. All work is row-local, and its cost depends only on the text length.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Inside a lambda, Spark would otherwise re-evaluate it for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sum or maximum of an array of non-negative integers.

    Each step combines every element with an earlier one, doubling the distance each time.
    Appending one element at a time would copy the array on every append.
    """
    steps = sequence(lit(0), floor(log2(greatest(size(values), lit(1)))))
    distances = transform(steps, lambda step: F.pow(2, step).cast("int"))

    def scan_step(acc: Column, distance: Column) -> Column:
        return transform(
            acc, lambda x, i: combine(x, zeroifnull(get(acc, i - distance)))
        )

    return aggregate(distances, values.cast("array<int>"), scan_step)


def locate_matches(text: Column, pattern: str, matches: Column) -> Column:
    """Return ``match, start, end`` structs with zero-based code point offsets.

    ``matches`` must contain every match of ``pattern`` in ``text``.
    """
    gaps = F.slice(split(text, pattern), 1, size(matches))
    strides = zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))

    def build_span(match: Column, end: Column) -> Column:
        start = end - length(match)
        return struct(match.alias("match"), start.alias("start"), end.alias("end"))

    ends = when(size(matches) > 0, prefix_scan(strides, lambda a, b: a + b))
    return zip_with(matches, ends.otherwise(array().cast("array<int>")), build_span)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each contiguous range covered by the ``start, end`` structs with ``replacement``.

    Spans may overlap and be unsorted. With no spans, the text is returned unchanged, even if null.
    """

    def find_gaps(sorted_spans: Column) -> Column:
        gap_starts = array_prepend(prefix_scan(sorted_spans["end"], greatest), 0)
        gap_ends = array_append(sorted_spans["start"], length(text))
        ranges = zip_with(
            gap_starts, gap_ends, lambda start, end: array(start, end - start)
        )
        return F.filter(
            ranges, lambda gap, i: (gap[1] > 0) | (i == 0) | (i == size(sorted_spans))
        )

    def join_gaps(chars: Column) -> Column:
        gaps = let(sort_array(spans), find_gaps)
        parts = transform(
            gaps, lambda gap: array_join(F.slice(chars, gap[0] + 1, gap[1]), "")
        )
        return array_join(parts, replacement)

    return when(size(spans) > 0, let(split(text, ""), join_gaps)).otherwise(text)
