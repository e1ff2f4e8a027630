"""Train digit classifiers on the table of labeled images."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, when

from classmill.models.svm import SvmSettings
from classmill.models.svm_trainer import SvmRun, SvmTrainer, predict_one_vs_rest, target
from classmill.models.tree_training import TreeSettings, fit_tree
from classmill.operators.metrics import is_correct
from classmill.operators.splits import THREE_WAY_WEIGHTS, in_split
from classmill.plans.digits.images import (
    MAX_PIXEL_VALUE,
    NUM_CLASSES,
    NUM_PIXELS,
    read_labeled_images,
    read_train_images,
)
from classmill.plans.digits.stored_tree import build_node_table, save_tree
from classmill.sources.store import Store
from classmill.sources.tables import repartition_if_needed

DEEP_TREE_SETTINGS = TreeSettings("entropy", max_depth=15, max_bins=50)
ONE_VS_REST_SETTINGS = SvmSettings(iterations=25, step=10.0, regularization=0.01)


def digit_tree_fit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TreeSettings = DEEP_TREE_SETTINGS,
) -> DataFrame:
    """Fit a deep ten-class tree on the training images and save it as the node table ``tree``."""
    tree = fit_tree(
        read_train_images(spark, data_dir), "pixels", NUM_PIXELS, NUM_CLASSES, settings
    )
    return save_tree(tree, Store(spark, output)).drop("gain")


def digit_tree_reproducible_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default tree (entropy, depth 5, 5 bins) and return its nodes with their gains.

    The result is the same on any cluster.
    """
    nodes = build_node_table(
        spark,
        fit_tree(read_train_images(spark, data_dir), "pixels", NUM_PIXELS, NUM_CLASSES),
    )
    threshold = col("threshold").cast("int")
    return nodes.select("node_path", "pixel", threshold, "gain", "digit", "images")


def digit_svm_one_vs_rest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: SvmSettings = ONE_VS_REST_SETTINGS,
) -> DataFrame:
    """Train ten one-vs-rest linear SVMs in shared data passes and classify the labeled images.

    The saved weights expect pixel values divided by 255.
    """
    store = Store(spark, output)
    train_df = repartition_if_needed(read_train_images(spark, data_dir))
    targets = {
        digit: target(is_positive=col("label") == digit) for digit in range(NUM_CLASSES)
    }
    with SvmTrainer(
        train_df, col("pixels"), NUM_PIXELS, targets, MAX_PIXEL_VALUE
    ) as trainer:
        states = trainer.fit([SvmRun(settings, digit) for digit in targets])
    weights = [state.weights for state in states]
    store.save("model", {"weights": weights, "pixel_divisor": MAX_PIXEL_VALUE})

    images = read_labeled_images(spark, data_dir)
    scored = predict_one_vs_rest(images, "pixels", np.array(weights) / MAX_PIXEL_VALUE)
    predictions = scored.select("image_id", "split", "label", "prediction", "margin")
    correct = is_correct().cast("int")
    accuracy = {
        split: avg(when(in_split(split), correct)) for split in THREE_WAY_WEIGHTS
    }
    saved_predictions = store.write("predictions", predictions, measure=accuracy)
    store.report(accuracy=store.figures("predictions"))
    return saved_predictions
