"""Deterministic dataset splits based on row keys, independent of row order and partitioning."""

import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    grouping,
    lit,
    sequence,
    when,
    xxhash64,
)

from classmill.functions.keys import DEFAULT_SEED, uniform
from classmill.operators.ordering import number_rows, order_statistic

THREE_WAY_WEIGHTS = {"train": 8, "validation": 1, "test": 1}
TWO_WAY_WEIGHTS = {"train": 8, "test": 2}


def in_split(*names: str) -> Column:
    """Check whether a row's ``split`` is one of the given names."""
    return col("split").isin(*names)


def assign_split(u: Column, weights: Mapping[str, float] = THREE_WAY_WEIGHTS) -> Column:
    """Map a uniform value ``u`` in [0, 1) to a split name. The weights need not sum to 1."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError("split weights must not be negative, and not all 0")
    *boundaries, (last_name, _) = zip(
        weights, accumulate(weights.values()), strict=True
    )
    split = lit(last_name)
    for name, cumulative_weight in reversed(boundaries):
        split = when(u < cumulative_weight / total, name).otherwise(split)
    return split


def split_by_key(
    df: DataFrame,
    key: str,
    weights: Mapping[str, float] = THREE_WAY_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``u`` and ``split``. Every row gets exactly one split, determined by its key."""
    return df.withColumn("u", uniform(key, seed)).withColumn(
        "split", assign_split(col("u"), weights)
    )


def hold_out_tail(df: DataFrame, key: str, fraction: float = 0.1) -> DataFrame:
    """Hold out an exact fraction of the ``train`` split, ordered by a unique integer key.

    Of its n rows, the first ``floor((1 - fraction) * n)`` become ``fit``, the rest ``validation``.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("the held-out share must lie between 0 and 1")
    fit_fraction = 1 - Fraction(str(fraction))
    cutoff_key = order_statistic(
        df.filter(in_split("train")),
        key,
        lambda row_count: math.floor(fit_fraction * row_count),
    )
    is_fit_row = lit(True) if cutoff_key is None else col(key) < cutoff_key
    return df.withColumn(
        "split",
        when(~in_split("train"), col("split"))
        .when(is_fit_row, "fit")
        .otherwise("validation"),
    )


def assign_minibatches(
    df: DataFrame, key: str, epochs: int, batch_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``epoch, <key>, batch`` assignments, reshuffling the keys for each epoch.

    Only the last batch of an epoch may have fewer than ``batch_size`` rows.
    """
    if epochs < 1 or batch_size < 1:
        raise ValueError("epochs and batch size must be positive")
    epoch_keys = df.select(explode(sequence(lit(1), lit(epochs))).alias("epoch"), key)
    epoch_keys = epoch_keys.withColumn("draw", xxhash64(lit(seed), "epoch", key))
    return number_rows(epoch_keys, ["epoch"], ["draw", key], "place").select(
        "epoch", key, expr(f"place div {batch_size}").alias("batch")
    )


def count_by_split(df: DataFrame, *group_by: str) -> DataFrame:
    """Compute ``row_count`` by split and ``group_by``, with subtotals labeled ``all``.

    The grouping columns are cast to strings.
    """
    keys = ["split", *group_by]
    # Pre-aggregate so the rollup does not replicate every input row once per grouping level.
    counts = df.groupBy(*keys).count()
    totals = counts.rollup(*keys).agg(
        *(grouping(key).alias(f"_all_{key}") for key in keys),
        F.sum("count").alias("row_count"),
    )
    key_exprs = [
        when(col(f"_all_{key}") == 1, "all")
        .otherwise(col(key).cast("string"))
        .alias(key)
        for key in keys
    ]
    return totals.select(*key_exprs, "row_count")
