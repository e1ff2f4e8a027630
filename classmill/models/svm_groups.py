"""One linear SVM per group of rows, by the rule of ``classmill.models.svm``.

The weights stay in a table, so there may be any number of groups. Each iteration is a join and a
partial aggregation, so a group may be of any size: no task ever holds one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    expr,
    greatest,
    lit,
    when,
    zip_with,
)

from classmill.functions.arrays import l2_norm
from classmill.models.svm import CONVERGENCE_TOLERANCE, SvmSettings, with_margin
from classmill.operators.joins import Lookup


def fit_svm_per_group(
    examples: DataFrame,
    group_by: Sequence[str],
    features: Sequence[str],
    settings: SvmSettings = SvmSettings(),
) -> DataFrame:
    """``<group_by>, train_rows, weights`` for each group of non-null keys.

    Each group stops early on its own.
    """
    if settings.iterations < 1:
        raise ValueError("a fit per group needs at least one iteration")
    start = {"weights": array_repeat(lit(0.0), len(features)), "converged": lit(False)}
    examples = examples.select(*group_by, "label", *features).persist()
    try:
        models = None
        for iteration in range(1, settings.iterations + 1):
            weighted = models.join(examples) if models else examples.withColumns(start)
            pulls = _aggregate_hinge_terms(weighted, group_by, features)
            models = Lookup(_advance(pulls, settings, iteration), group_by)
    finally:
        examples.unpersist()
    return models.table.drop("converged")


def predict_per_group(
    frame: DataFrame,
    models: DataFrame,
    group_by: Sequence[str],
    features: Sequence[str],
) -> DataFrame:
    """Add ``margin`` and ``prediction`` under the row's own group's weights; null without them."""
    weighted = Lookup(models.select(*group_by, "weights"), group_by).join(frame)
    return with_margin(weighted, _margin(features)).drop("weights")


def _margin(features: Sequence[str]) -> Column:
    return expr(
        " + ".join(f"`{name}` * weights[{at}]" for at, name in enumerate(features))
    )


def _aggregate_hinge_terms(
    weighted: DataFrame, group_by: Sequence[str], features: Sequence[str]
) -> DataFrame:
    z = col("label") * 2 - 1
    pull = array(*(expr(f"sum(_pulling * `{name}`)") for name in features))
    # Taken number by number, the weights keep this a hash aggregation.
    weights = array(*(expr(f"any_value(weights[{at}])") for at in range(len(features))))
    return (
        weighted.withColumn("_pulling", when(z * _margin(features) < 1, z).otherwise(0))
        .groupBy(*group_by, "converged")
        .agg(
            count("*").alias("train_rows"), weights.alias("weights"), pull.alias("pull")
        )
    )


def _advance(pulls: DataFrame, settings: SvmSettings, iteration: int) -> DataFrame:
    rate = settings.rate(iteration)
    shrink = 1 - rate * settings.regularization
    gain = rate / col("train_rows")
    old = col("weights")
    new = col("new")
    converged = col("converged")
    moved = zip_with(old, "pull", lambda weight, pull: weight * shrink + gain * pull)
    change = l2_norm(zip_with(new, old, lambda after, before: after - before))
    settled = change < CONVERGENCE_TOLERANCE * greatest(l2_norm(new), lit(1.0))
    return (
        pulls.withColumn("new", when(converged, old).otherwise(moved))
        .withColumns({"weights": new, "converged": settled & lit(iteration > 1)})
        .drop("pull", "new")
    )
