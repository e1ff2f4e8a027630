"""Streaming classification of scanned digits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from classmill.functions.keys import utc_day
from classmill.plans.digits.images import is_valid_image
from classmill.plans.digits.stored_tree import read_tree
from classmill.sources.store import Store
from classmill.streaming.runs import (
    append_rows,
    publish_aggregate,
    stream_files,
    stream_table,
)

UNCLASSIFIED = -1


def stream_digit_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Append a prediction for each new scan, and maintain daily counts per predicted class.

    The counts come from a second stream over the predictions directory, so each image is read and
    classified once. Their state is only about a dozen rows per day, so no watermark is needed and
    late scans are never dropped.
    """
    store = Store(spark, output)
    scans_df = stream_table(spark, data_dir, "digit_scans")
    tree = read_tree(spark, data_dir, model_dir)
    scored_df = tree.transform(scans_df, "pixels", is_valid_image()).drop("pixels")
    append_rows(scored_df, store, "predictions")

    daily_counts_df = (
        stream_files(spark, store.path("predictions"), scored_df.schema)
        .fillna(UNCLASSIFIED, ["prediction"])
        .groupBy(utc_day("scanned_at").alias("day"), "prediction")
        .agg(count("*").alias("images"), F.max("scanned_at").alias("last_scanned_at"))
    )
    return publish_aggregate(daily_counts_df, store, "daily_counts")
