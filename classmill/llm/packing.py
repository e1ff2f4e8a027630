"""Length-bucketed batching, with bucket boundaries that provably minimize padding."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    isnotnull,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from classmill.functions.arrays import constant_array
from classmill.llm.arrays import sizes_to_offsets
from classmill.llm.corpus import materialize
from classmill.operators.ordering import number_duplicates, number_rows

_ID_BYTES = 4


@dataclass(frozen=True)
class PackingSettings:
    """Settings for grouping sequences of up to ``max_length`` tokens into length buckets.

    There are at most ``buckets`` buckets, and a batch holds at most ``batch_tokens`` tokens,
    including padding. ``seed`` controls the random order within each bucket.
    """

    max_length: int = 2_048
    buckets: int = 16
    batch_tokens: int = 65_536
    seed: int = 10

    def __post_init__(self):
        if self.buckets < 1 or not 0 < self.max_length <= self.batch_tokens:
            raise ValueError(
                "there must be a bucket, and a batch must hold the longest sequence"
            )


def pack_batches(
    documents: DataFrame, length: Column, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Plan batches for documents with a ``doc_id`` and a token ``length``, one row per sequence.

    The output columns are ``doc_id, start, n_tokens, bucket, padded_length, batch_id, slot``.
    Documents longer than ``max_length`` are split, so every token is in exactly one sequence. Each
    sequence is padded to its bucket's upper bound. Batch ids are consecutive from 0, and all but
    the last batch of each bucket are full. Only the length histogram (at most ``max_length`` rows)
    is collected to the driver; buckets may be arbitrarily skewed.

    A null or non-positive length produces no sequence, and null ids are passed through. Duplicate
    rows are all packed; tied sequences are identical, so the result is deterministic under any
    partitioning. Empty input returns no rows; other columns are ignored.
    """
    doc_lengths = materialize(
        documents.select("doc_id", length.cast("bigint").alias("length"))
    )
    sequences = _split_into_sequences(doc_lengths, settings.max_length)
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    bounds = optimal_boundaries(histogram, settings.buckets)
    capacities = [settings.batch_tokens // bound for bound in bounds]
    bucket_sizes = [
        sum(count for length, count in histogram.items() if lower < length <= upper)
        for lower, upper in pairwise([0, *bounds])
    ]
    batch_counts = [
        -(-size // capacity) for size, capacity in zip(bucket_sizes, capacities)
    ]

    def get_bucket_value(values: list[int]) -> Column:
        return get(constant_array(values, "bigint"), col("bucket"))

    exceeded = F.filter(
        constant_array(bounds, "bigint"), lambda bound: bound < col("n_tokens")
    )
    sort_key = xxhash64(lit(settings.seed), "doc_id", "start", "copy")
    bucketed = sequences.withColumns({"bucket": F.size(exceeded), "draw": sort_key})
    numbered = number_rows(bucketed, ["bucket"], ["draw", *sequences.columns], "place")
    batch_index = call_function("div", col("place"), get_bucket_value(capacities))
    return numbered.select(
        "doc_id",
        "start",
        "n_tokens",
        "bucket",
        get_bucket_value(bounds).alias("padded_length"),
        (get_bucket_value([0, *accumulate(batch_counts)]) + batch_index).alias(
            "batch_id"
        ),
        (col("place") % get_bucket_value(capacities)).cast("int").alias("slot"),
    )


def fill_batches(sequences: DataFrame, tokens: DataFrame, pad_id: int = 0) -> DataFrame:
    """Fill the planned batches with token ids, returning ``batch_id, padded_length, lengths, ids``.

    ``tokens`` has one ``doc_id, ids`` row per document, as read from token files. A batch's
    ``ids`` are its padded sequences in slot order, encoded as little-endian 32-bit integers.
    A sequence whose document is missing from ``tokens`` is all padding and has length 0.
    """
    length = when(isnotnull("ids"), col("n_tokens")).otherwise(0).cast("int")
    token_ids = substr("ids", _ID_BYTES * col("start") + 1, _ID_BYTES * length)
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    padded = rpad(
        coalesce(token_ids, lit(b"")), _ID_BYTES * col("padded_length"), padding
    )
    slot = struct("slot", length.alias("length"), padded.alias("ids"))
    return (
        sequences.join(tokens.select("doc_id", "ids").hint("merge"), "doc_id", "left")
        .groupBy("batch_id", "padded_length")
        .agg(sort_array(collect_list(slot)).alias("slots"))
        .select(
            "batch_id",
            "padded_length",
            col("slots.length").alias("lengths"),
            "slots.ids",
        )
    )


def optimal_boundaries(histogram: Mapping[int, int], max_buckets: int) -> list[int]:
    """Return up to ``max_buckets`` ascending boundaries that minimize the total padded length.

    Uses dynamic programming, adding one bucket at a time: the cost of the first ``end`` lengths is
    the cost of a shorter prefix with one fewer bucket, plus the rest padded to the longest of them.
    """
    lengths = np.array(sorted(histogram), np.int64)
    cum_counts = sizes_to_offsets([histogram[length] for length in lengths])
    cost = cum_counts * np.append(0, lengths)
    backpointers = []
    for _ in range(1, min(max_buckets, len(lengths))):
        cost, starts = _add_bucket(cost, cum_counts, lengths)
        backpointers.append(starts)
    ends = [len(lengths)]
    for starts in reversed(backpointers):
        ends.append(starts[ends[-1]])
    return sorted({int(lengths[end - 1]) for end in ends if end})


def _add_bucket(
    cost: np.ndarray, cum_counts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the costs and last-bucket starts with one more bucket, by divide and conquer.

    The last bucket's optimal start is non-decreasing in its end, so each midpoint splits the search.
    """
    new_cost = np.zeros_like(cost)
    starts = np.zeros_like(cost)
    stack = [(1, len(lengths), 0, len(lengths) - 1)]
    while stack:
        low, high, min_start, max_start = stack.pop()
        if low > high:
            continue
        end = (low + high) // 2
        candidates = slice(min_start, min(max_start, end - 1) + 1)
        totals = (
            cost[candidates]
            + (cum_counts[end] - cum_counts[candidates]) * lengths[end - 1]
        )
        new_cost[end], starts[end] = totals.min(), min_start + totals.argmin()
        stack += [
            (low, end - 1, min_start, starts[end]),
            (end + 1, high, starts[end], max_start),
        ]
    return new_cost, starts


def _split_into_sequences(documents: DataFrame, max_length: int) -> DataFrame:
    """Split documents into sequences, numbering duplicates to spread them across batches."""
    starts = sequence(lit(0).cast("bigint"), col("length") - 1, lit(max_length))
    n_tokens = least(col("length") - col("start"), lit(max_length)).alias("n_tokens")
    return (
        number_duplicates(documents.filter(col("length") > 0), "copy")
        .withColumn("start", explode(starts))
        .select("doc_id", "start", "copy", n_tokens)
    )
