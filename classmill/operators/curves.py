"""ROC curves, AUC and threshold metrics for a score against a binary ``label`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    percentile_approx,
    posexplode,
    try_divide,
    when,
)

from classmill.functions.arrays import constant_array
from classmill.operators.metrics import CONFUSION_CELLS, accuracy, confusion_counts
from classmill.operators.ordering import running_totals
from classmill.sources.tables import coalesce_for_sketches


def roc_curve(scored: DataFrame, group_by: Sequence[str], score: str) -> DataFrame:
    """Compute the exact ROC and precision curve, one point per distinct score, highest first."""
    counts = _count_classes_by_score(scored, group_by, score).withColumn(
        "points", lit(1)
    )
    curve = running_totals(
        counts, group_by, [desc(score)], ["points", "positives", "negatives"]
    )
    tp = col("running_positives")
    fp = col("running_negatives")
    return curve.select(
        *group_by,
        col("running_points").alias("point"),
        score,
        tp.alias("tp"),
        fp.alias("fp"),
        try_divide(tp, "total_positives").alias("true_positive_rate"),
        try_divide(fp, "total_negatives").alias("false_positive_rate"),
        try_divide(tp, tp + fp).alias("precision"),
    )


def ranking_auc(scored: DataFrame, group_by: Sequence[str], score: str) -> DataFrame:
    """Return ``positives``, ``negatives`` and the exact ``auc`` for each group.

    AUC is the fraction of positive-negative pairs ranked correctly, with ties counted as half.
    Pairs are never materialized: each distinct score contributes its positive count times the
    number of negatives ranked below it.
    """
    counts = _count_classes_by_score(scored, group_by, score)
    return (
        running_totals(counts, group_by, [score], ["negatives"])
        .groupBy(*group_by)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            _pairwise_auc().alias("auc"),
        )
    )


def approximate_auc(
    scored: DataFrame, group_by: Sequence[str], score: str, quantiles: int = 1_000
) -> DataFrame:
    """Compute ``positives, negatives, auc`` in one pass, with AUC error within ``1.2 / quantiles``.

    A mergeable sketch reduces each class to evenly spaced quantiles, and the AUC is computed on
    those. Regardless of skew or ties, each class's CDF is off by at most half a quantile step plus
    a tenth of a step of sketch error. The AUC error is bounded by the sum over both classes.
    """
    quantile_levels = constant_array(
        ((i + 0.5) / quantiles for i in range(quantiles)), "double"
    )
    by_class = coalesce_for_sketches(scored).groupBy(*group_by, "label")
    sketches = by_class.agg(
        count("*").alias("class_rows"),
        percentile_approx(score, quantile_levels, 10 * quantiles).alias("quantiles"),
    )
    points = sketches.select(
        *group_by, "label", "class_rows", explode("quantiles").alias(score)
    )
    class_sizes = [
        F.max(when(col("label") == label, col("class_rows")).otherwise(0)).alias(name)
        for label, name in ((1, "positive_rows"), (0, "negative_rows"))
    ]
    running_negatives = F.sum("negatives").over(
        Window.partitionBy(*group_by).orderBy(score)
    )
    return (
        _count_classes_by_score(points, group_by, score, *class_sizes)
        .withColumn("running_negatives", running_negatives)
        .groupBy(*group_by)
        .agg(
            F.max("positive_rows").alias("positives"),
            F.max("negative_rows").alias("negatives"),
            _pairwise_auc().alias("auc"),
        )
    )


def threshold_sweep(
    scored: DataFrame, group_by: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute confusion counts and rates per group at each threshold in ``percents``.

    A row is predicted positive if its probability exceeds the threshold. Rows are pre-aggregated
    by the number of thresholds they exceed, so only the counts are replicated per threshold.
    """
    percents = sorted(percents)
    probability = col("probability")
    num_exceeded = sum(
        (probability > percent / 100).cast("int") for percent in percents
    )
    thresholds = posexplode(constant_array(percents, "int")).alias(
        "step", "threshold_percent"
    )
    tp, fp, tn, fn = map(col, CONFUSION_CELLS)
    rates = {
        "accuracy": accuracy(tp, fp, tn, fn),
        "precision": try_divide(tp, tp + fp),
        "recall": try_divide(tp, tp + fn),
    }
    return (
        scored.groupBy(*group_by, "label", num_exceeded.alias("exceeded"))
        .count()
        .select("*", thresholds)
        .withColumn("prediction", (col("exceeded") > col("step")).cast("int"))
        .groupBy(*group_by, "threshold_percent")
        .agg(*confusion_counts(weight="count"))
        .withColumns(rates)
    )


def _count_classes_by_score(
    scored: DataFrame, group_by: Sequence[str], score: str, *extra_aggs: Column
) -> DataFrame:
    return scored.groupBy(*group_by, score).agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
        *extra_aggs,
    )


def _pairwise_auc() -> Column:
    """Aggregate per-score class counts into AUC, using doubles to avoid 64-bit overflow."""
    negatives_below = col("running_negatives") - col("negatives") / 2
    num_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return try_divide(F.sum(col("positives") * negatives_below), num_pairs)
