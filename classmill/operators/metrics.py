"""Classification metrics over the ``label`` and ``prediction`` columns. Label 1 is positive.

Ratios with a zero denominator are null. In particular, AUC is null if either class is absent.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, log, try_divide, when

# Clip probabilities this far from 0 and 1 to keep the loss finite.
PROBABILITY_CLIP = 1e-7

# The (label, prediction) pair for each cell of a binary confusion matrix.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}


@dataclass(frozen=True)
class Confusion:
    """Counts of true and false positives and negatives for one model on one dataset."""

    tp: int = 0
    fp: int = 0
    tn: int = 0
    fn: int = 0

    @classmethod
    def count(cls, scored: DataFrame) -> Self:
        """Compute the confusion matrix over all rows in one pass."""
        return cls(*scored.agg(*confusion_counts()).first())

    @property
    def positives(self) -> int:
        return self.tp + self.fn

    @property
    def negatives(self) -> int:
        return self.tn + self.fp

    @property
    def rows(self) -> int:
        return self.positives + self.negatives

    @property
    def accuracy(self) -> float | None:
        return (self.tp + self.tn) / self.rows if self.rows else None

    @property
    def auc(self) -> float | None:
        """The ROC AUC of hard predictions, equal to the mean per-class recall."""
        if not (self.positives and self.negatives):
            return None
        return (self.tp / self.positives + self.tn / self.negatives) / 2


def confusion_counts(
    prediction_col: str = "prediction", weight: str | None = None
) -> list[Column]:
    """Return the ``tp, fp, tn, fn`` aggregates, ignoring rows with a null label or prediction.

    For pre-aggregated input, ``weight`` names the column that holds the row counts.
    """
    y_true = col("label")
    y_pred = col(prediction_col)
    counts = []
    for name, (label, predicted) in CONFUSION_CELLS.items():
        in_cell = (y_true == label) & (y_pred == predicted)
        counts.append(
            (sum_if(in_cell, weight) if weight else count_if(in_cell)).alias(name)
        )
    return counts


def sum_if(condition: Column, value_col: str) -> Column:
    """Sum ``value_col`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, col(value_col)).otherwise(0))


def accuracy(tp: Column, fp: Column, tn: Column, fn: Column) -> Column:
    """Return the fraction of correct predictions."""
    return try_divide(tp + tn, tp + fp + tn + fn)


def hard_auc(tp: Column, fp: Column, tn: Column, fn: Column) -> Column:
    """Return the ROC AUC of 0/1 predictions, equal to the mean per-class recall."""
    return (try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2


def with_rates(counts: DataFrame) -> DataFrame:
    """Add ``accuracy`` and ``auc`` to a DataFrame of confusion counts."""
    cells = [col(name) for name in CONFUSION_CELLS]
    return counts.withColumns({"accuracy": accuracy(*cells), "auc": hard_auc(*cells)})


def binary_metrics(scored: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute ``tp, fp, tn, fn, accuracy, auc`` per group."""
    return with_rates(scored.groupBy(*group_by).agg(*confusion_counts()))


def multiclass_accuracy(scored: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute ``row_count, correct, accuracy`` per group. Null predictions count as incorrect."""
    counts = scored.groupBy(*group_by).agg(
        F.count("*").alias("row_count"), count_if(is_correct()).alias("correct")
    )
    return counts.withColumn("accuracy", try_divide("correct", "row_count"))


def is_correct() -> Column:
    """Return whether the prediction equals the label, or null if either is null."""
    return col("prediction") == col("label")


def cross_entropy() -> Column:
    """Return per-row binary cross-entropy from the clipped ``probability``, propagating nulls."""
    probability = col("probability")
    clipped = (
        when(probability < PROBABILITY_CLIP, PROBABILITY_CLIP)
        .when(probability > 1 - PROBABILITY_CLIP, 1 - PROBABILITY_CLIP)
        .otherwise(probability)
    )
    return -log(when(col("label") == 1, clipped).otherwise(1 - clipped))


def loss_and_accuracy() -> list[Column]:
    """Return the ``loss`` and ``accuracy`` aggregates over rows that have a probability."""
    return [
        avg(cross_entropy()).alias("loss"),
        avg(is_correct().cast("int")).alias("accuracy"),
    ]
