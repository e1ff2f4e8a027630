"""Build scaled feature vectors from clean pages and split them for training."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    get,
    isnull,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from classmill.functions.arrays import constant_array
from classmill.operators.binning import compute_approx_thresholds
from classmill.operators.categories import OneHotEncoder
from classmill.operators.scaling import MinMaxScaler
from classmill.operators.splits import assign_minibatches, hold_out_tail, in_split
from classmill.plans.pages.cleaning import CATEGORY, MEASURES, read_clean_pages
from classmill.plans.pages.model import PagePreparation
from classmill.session import checkpoint
from classmill.sources.store import Store
from classmill.sources.tables import create_small_dataframe, repartition_if_needed


def web_page_one_hot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """One-hot encode each clean page's category and save the observed categories."""
    clean_df = read_clean_pages(spark, data_dir)
    encoder = OneHotEncoder.fit(clean_df, CATEGORY)
    Store(spark, output).save("categories", asdict(encoder))
    column_name = concat(lit(f"{CATEGORY}_"), CATEGORY).alias("column_name")
    return encoder.transform(clean_df).select(
        "row_id", "position", column_name, "indicators"
    )


def web_page_minmax_scale(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save min-max ranges on the training split, then scale all clean pages' features."""
    clean_df = read_clean_pages(spark, data_dir)
    preprocessor = PagePreparation.fit(clean_df)
    preprocessor.save(Store(spark, output))
    return preprocessor.examples(clean_df)


def web_page_feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measure's training and test ranges, and count out-of-range test values."""
    clean_df = read_clean_pages(spark, data_dir)
    scaler = MinMaxScaler.fit(clean_df.filter(in_split("train")), MEASURES)
    train_min = get(constant_array(scaler.minimums.values(), "double"), "place")
    train_max = get(constant_array(scaler.maximums.values(), "double"), "place")
    test_value = when(in_split("test"), col("value"))
    stats = (
        clean_df.select("split", posexplode(array(*MEASURES)).alias("place", "value"))
        .groupBy("place")
        .agg(
            F.min(test_value).alias("test_min"),
            F.max(test_value).alias("test_max"),
            count_if(isnull("value")).alias("missing"),
            count_if((test_value < train_min) | (test_value > train_max)).alias(
                "test_outside"
            ),
        )
    )
    measures = create_small_dataframe(
        spark, enumerate(MEASURES), "place int, measure string"
    )
    return measures.join(stats, "place", "left").select(
        "measure",
        train_min.alias("train_min"),
        train_max.alias("train_max"),
        "test_min",
        "test_max",
        zeroifnull("missing").alias("missing"),
        zeroifnull("test_outside").alias("test_outside"),
        train_min.eqNullSafe(train_max).alias("is_constant"),
    )


def web_page_bin_thresholds_approx(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Estimate each measure's equal-frequency bin thresholds in one pass over the training split."""
    train_df = repartition_if_needed(
        read_clean_pages(spark, data_dir).filter(in_split("train"))
    )
    return compute_approx_thresholds(train_df, MEASURES, bins).withColumnRenamed(
        "column_name", "measure"
    )


def web_page_tail_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly the last 10% of the training pages, in file order, for validation."""
    # Finding the cutoff takes several passes; checkpoint to read and validate the text only once.
    keys = checkpoint(
        read_clean_pages(spark, data_dir).select("row_id", "split", "label")
    )
    return hold_out_tail(keys, "row_id")


def web_page_minibatches(
    spark: SparkSession, data_dir: str, epochs: int = 15, batch_size: int = 30
) -> DataFrame:
    """Reshuffle the ``fit`` split for each epoch and assign its pages to minibatches."""
    fit_df = web_page_tail_holdout(spark, data_dir).filter(in_split("fit"))
    return assign_minibatches(fit_df, "row_id", epochs, batch_size)
