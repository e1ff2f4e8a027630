"""Summary statistics, bin thresholds and information gain for each of the 784 pixels."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from classmill.operators.binning import (
    IMPURITIES,
    find_best_splits,
    compute_exact_thresholds,
    count_feature_values,
)
from classmill.operators.statistics import position_statistics
from classmill.plans.digits.images import (
    NUM_CLASSES,
    NUM_PIXELS,
    read_labeled_images,
    pixel_coordinates,
    read_train_images,
)
from classmill.sources.tables import create_small_dataframe, repartition_if_needed


def digit_pixel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-pixel scaler statistics on labeled images; constant pixels have deviation 0."""
    images_df = repartition_if_needed(read_labeled_images(spark, data_dir))
    coordinates = pixel_coordinates(col("pixel"))
    return (
        position_statistics(images_df, "pixels", NUM_PIXELS)
        .withColumnsRenamed({"position": "pixel", "rows": "images", "nonzero": "inked"})
        .withColumns(coordinates)
        .select(
            "pixel",
            *coordinates,
            "images",
            "inked",
            "mean",
            "deviation",
            "minimum",
            "maximum"
        )
    )


def digit_bin_thresholds(
    spark: SparkSession, data_dir: str, bins: int = 5
) -> DataFrame:
    """Compute exact equal-frequency split candidates for each pixel from all training images."""
    counts_df = count_feature_values(
        repartition_if_needed(read_train_images(spark, data_dir)), "pixels"
    )
    return (
        compute_exact_thresholds(counts_df, [bins])
        .drop("bins")
        .withColumnRenamed("feature", "pixel")
    )


def digit_pixel_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini and entropy gain of each pixel's best split on the training images.

    A pixel with no informative split has gain 0 and a null threshold.
    """
    pixels_df = create_small_dataframe(
        spark, product(IMPURITIES, range(NUM_PIXELS)), "impurity string, feature int"
    )
    splits_df = find_best_splits(
        repartition_if_needed(read_train_images(spark, data_dir)), "pixels", NUM_CLASSES
    )
    return (
        pixels_df.join(splits_df, pixels_df.columns, "left")
        .fillna(0.0, ["gain"])
        .withColumnsRenamed({"feature": "pixel", "left_rows": "left_images"})
    )
