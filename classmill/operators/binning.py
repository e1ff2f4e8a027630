"""Compute candidate splits for decision trees and the gain of each feature's best split."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_if,
    explode,
    expr,
    get,
    lit,
    log2,
    percentile_approx,
    posexplode,
    when,
    zip_with,
)

from classmill.functions.arrays import constant_array
from classmill.operators.ordering import running_totals
from classmill.sources.tables import coalesce_for_sketches

IMPURITIES = ("gini", "entropy")

# Gains within this tolerance are treated as equal, and a split's gain must exceed it.
GAIN_TOLERANCE = 1e-9


def count_feature_values(examples_df: DataFrame, features_col: str) -> DataFrame:
    """Count each value at each index of an array column, returning ``feature, value, rows``."""
    values_df = examples_df.select(posexplode(features_col).alias("feature", "value"))
    return values_df.groupBy("feature", "value").agg(F.count("*").alias("rows"))


def compute_exact_thresholds(
    counts_df: DataFrame, bin_counts: Iterable[int]
) -> DataFrame:
    """Compute exact equal-frequency splits as ``bins, feature, threshold, at_or_below, above``.

    ``counts_df`` has the schema returned by ``count_feature_values`` and is shared by all bin
    counts. For b bins, a feature's thresholds are its distinct values at ranks ``ceil(k * n / b)``
    for 0 < k < b, excluding its maximum. Trees therefore never depend on sampling.
    """
    contains_quantile = expr(
        "running_rows * bins div total_rows > (running_rows - `rows`) * bins div total_rows"
    )
    return (
        running_totals(counts_df, ["feature"], ["value"], ["rows"])
        .filter(col("running_rows") < col("total_rows"))
        .withColumn("bins", explode(constant_array(sorted(set(bin_counts)), "int")))
        .filter(contains_quantile)
        .select(
            "bins",
            "feature",
            col("value").alias("threshold"),
            col("running_rows").alias("at_or_below"),
            (col("total_rows") - col("running_rows")).alias("above"),
        )
    )


def compute_approx_thresholds(
    df: DataFrame, columns: Sequence[str], num_bins: int, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate split thresholds using one quantile sketch per column.

    Returns ``column_name, cut, present, threshold`` for cuts 1 to ``num_bins - 1``. Each threshold
    is a value from the column, within ``rank_error`` of the quantile ``cut / num_bins``.
    """
    quantiles = constant_array((cut / num_bins for cut in range(1, num_bins)), "double")
    thresholds = percentile_approx("value", quantiles, int(1 / rank_error))
    return (
        coalesce_for_sketches(df)
        .select(posexplode(array(*columns)).alias("place", "value"))
        .groupBy("place")
        .agg(F.count("value").alias("present"), thresholds.alias("thresholds"))
        .select("place", "present", posexplode("thresholds").alias("step", "threshold"))
        .withColumn("column_name", get(constant_array(columns, "string"), "place"))
        .select("column_name", (col("step") + 1).alias("cut"), "present", "threshold")
    )


def find_best_splits(
    examples_df: DataFrame, features_col: str, num_classes: int
) -> DataFrame:
    """Find each feature's best split across all of its values, for each impurity measure.

    Returns ``impurity, feature, threshold, left_rows, gain``. Ties are broken by the lowest
    threshold, and features with no gain are omitted.
    """
    class_cols = [f"class_{label}" for label in range(num_classes)]
    values_df = examples_df.select(
        "label", posexplode(features_col).alias("feature", "threshold")
    )
    counts_df = values_df.groupBy("feature", "threshold").agg(
        *(
            count_if(col("label") == label).alias(name)
            for label, name in enumerate(class_cols)
        )
    )
    splits_df = (
        running_totals(counts_df, ["feature"], ["threshold"], class_cols)
        .withColumn("whole", array(*(f"total_{name}" for name in class_cols)))
        .withColumn("left", array(*(f"running_{name}" for name in class_cols)))
        .withColumn(
            "right", zip_with("whole", "left", lambda total, left: total - left)
        )
        .withColumns(
            {f"{name}_rows": _size(name) for name in ("whole", "left", "right")}
        )
    )
    gains_df = splits_df.withColumns(
        {impurity: _impurity_gain(impurity) for impurity in IMPURITIES}
    ).unpivot(
        ["feature", "threshold", "left_rows"], list(IMPURITIES), "impurity", "gain"
    )
    best_gain = col("best")
    return (
        gains_df.withColumn(
            "best", F.max("gain").over(Window.partitionBy("impurity", "feature"))
        )
        .filter(
            (best_gain > GAIN_TOLERANCE) & (col("gain") >= best_gain - GAIN_TOLERANCE)
        )
        .groupBy("impurity", "feature")
        .agg(
            F.min("threshold").alias("threshold"),
            F.min("left_rows").alias("left_rows"),
            F.max("gain").alias("gain"),
        )
    )


def _size(counts_col: str) -> Column:
    return aggregate(counts_col, lit(0).cast("bigint"), lambda acc, count: acc + count)


def _impurity_gain(impurity: str) -> Column:
    parent, left, right = (_mass(impurity, name) for name in ("whole", "left", "right"))
    return (parent - left - right) / col("whole_rows")


def _mass(impurity: str, counts_col: str) -> Column:
    """Compute impurity weighted by row count, from an array column of class counts."""

    def add_class_impurity(acc: Column, count: Column) -> Column:
        proportion = count / col(f"{counts_col}_rows")
        cost = 1 - proportion if impurity == "gini" else -log2(proportion)
        return when(count > 0, acc + count * cost).otherwise(acc)

    return aggregate(counts_col, lit(0.0), add_class_impurity)
