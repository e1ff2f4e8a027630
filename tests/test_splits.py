from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from classmill.operators import splits
from tests.support import collect_sorted_tuples


def test_split_sizes_are_proportional_to_weights(spark):
    sizes = dict(
        splits.split_by_key(spark.range(50_000), "id")
        .groupBy("split")
        .count()
        .collect()
    )
    assert sum(sizes.values()) == 50_000
    assert sizes == pytest.approx(
        {"train": 40_000, "validation": 5_000, "test": 5_000}, abs=300
    )


def test_split_depends_only_on_key_and_seed(spark):
    subset = set(collect_sorted_tuples(splits.split_by_key(spark.range(100), "id")))
    assert subset < set(
        collect_sorted_tuples(
            splits.split_by_key(spark.range(-50, 200).repartition(7), "id")
        )
    )
    assert not subset & set(
        collect_sorted_tuples(splits.split_by_key(spark.range(100), "id", seed=11))
    )


@pytest.mark.parametrize("weights", [{"a": 0, "b": 0}, {"a": 2, "b": -1}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        splits.split_by_key(spark.range(1), "id", weights)


@pytest.mark.parametrize(
    ("train_rows", "fitted"), [(0, 0), (1, 0), (10, 9), (25, 22), (70, 63)]
)
def test_holds_out_last_tenth_of_training_rows(spark, train_rows, fitted):
    df = spark.range(train_rows + 2).select(
        (col("id") * col("id")).alias("key"),
        when(col("id") < train_rows, "train").otherwise("test").alias("split"),
    )
    actual = [
        split for _, split in collect_sorted_tuples(splits.hold_out_tail(df, "key"))
    ]
    assert (
        actual
        == ["fit"] * fitted + ["validation"] * (train_rows - fitted) + ["test"] * 2
    )


def test_only_last_batch_of_each_epoch_is_partial(spark):
    assignments = collect_sorted_tuples(
        splits.assign_minibatches(spark.range(65), "id", epochs=2, batch_size=30)
    )
    assert [row[:2] for row in assignments] == [
        (epoch, key) for epoch in (1, 2) for key in range(65)
    ]
    sizes = Counter((epoch, batch) for epoch, _, batch in assignments)
    assert sizes == {
        (1, 0): 30,
        (1, 1): 30,
        (1, 2): 5,
        (2, 0): 30,
        (2, 1): 30,
        (2, 2): 5,
    }


@pytest.mark.usefixtures("many_slices")
def test_epoch_shuffles_are_deterministic_and_uncorrelated(spark):
    keys_df = spark.range(900)
    assignments = collect_sorted_tuples(
        splits.assign_minibatches(keys_df, "id", epochs=15, batch_size=30)
    )
    assert assignments == collect_sorted_tuples(
        splits.assign_minibatches(keys_df.repartition(3), "id", 15, 30)
    )
    batches = np.array([batch for _, _, batch in assignments]).reshape(15, 900)
    correlations = np.corrcoef(np.vstack([batches, np.arange(900)])) - np.eye(16)
    assert np.abs(correlations).max() < 0.2
