"""Streaming jobs that preprocess crawled pages and monitor a saved network's performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, isnotnull, isnull, when

from classmill.functions.keys import utc_day
from classmill.operators.metrics import loss_and_accuracy
from classmill.plans.pages.cleaning import (
    CATEGORY,
    PAGE_FILES,
    page_rejection_reason,
    read_clean_pages,
    with_numeric_measures,
)
from classmill.plans.pages.model import PagePreparation, read_page_model
from classmill.sources.schemas import PAGE_RECORD_SCHEMA
from classmill.sources.store import Store
from classmill.streaming.runs import (
    append_lines,
    publish_aggregate,
    stream_lines,
    stream_table,
)


def stream_web_page_prepare(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert each line of the page files to a feature vector exactly once, as the files arrive.

    The first run fits the category vocabulary and scaling ranges on ``web_pages`` and saves them;
    later runs reuse them. Unparseable lines are quarantined; invalid pages are only reported.
    """
    store = Store(spark, output)
    if not store.has("preparation"):
        PagePreparation.fit(read_clean_pages(spark, data_dir)).save(store)

    parsed_df = PAGE_FILES.parse(
        stream_lines(spark, data_dir, PAGE_FILES, len(PAGE_RECORD_SCHEMA))
    )
    validated_df = parsed_df.withColumn("fault", page_rejection_reason())
    preprocessed_df = PagePreparation.load(store).transform(
        with_numeric_measures(validated_df)
    )
    output_columns = {
        "label": col("label"),
        "new_category": isnotnull(CATEGORY) & isnull("position"),
        "features": col("features"),
    }
    accepted_df = append_lines(
        preprocessed_df, output_columns, store, "prepared_lines", col("fault")
    )
    return accepted_df.select(col("line_id").alias("row_id"), *output_columns)


def stream_web_page_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Maintain daily page counts and the saved network's daily loss and accuracy on valid pages.

    The state is only one row per day, so no watermark is needed and late pages are never dropped.
    """
    pages_df = stream_table(spark, data_dir, "web_pages").withColumn(
        "fault", page_rejection_reason()
    )
    scored_df = read_page_model(spark, data_dir, model_dir).score(
        with_numeric_measures(pages_df)
    )
    score_columns = ("probability", "prediction")
    daily_metrics_df = (
        scored_df.withColumns(
            {name: when(isnull("fault"), col(name)) for name in score_columns}
        )
        .groupBy(utc_day("crawled_at").alias("day"))
        .agg(
            count("*").alias("pages"),
            count("probability").alias("clean_pages"),
            *loss_and_accuracy(),
            avg("probability").alias("mean_probability"),
        )
    )
    return publish_aggregate(daily_metrics_df, Store(spark, output), "daily_metrics")
