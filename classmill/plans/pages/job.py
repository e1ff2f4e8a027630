"""End-to-end page jobs that turn TSV files into preprocessed datasets or an evaluated network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from classmill.functions.encoding import decode_label
from classmill.models.network_training import NetworkSettings
from classmill.operators.metrics import loss_and_accuracy
from classmill.operators.splits import TWO_WAY_WEIGHTS, in_split
from classmill.plans.pages.cleaning import PAGE_FILES, as_pages, clean_pages
from classmill.plans.pages.model import PagePreparation
from classmill.plans.pages.training import PageExamples
from classmill.sources.lines import TextFileSelection
from classmill.sources.store import Store


def web_page_prepare_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: TextFileSelection = TextFileSelection(),
) -> DataFrame:
    """Load and clean the page files, scale every feature to [0, 1], and write train and test sets.

    Writes ``records``, ``quarantine``, ``examples`` partitioned by split, ``preparation`` (the
    preprocessor and feature names), and a ``report`` of the lines read and the pages retained.
    """
    store = Store(spark, output)
    load_result = PAGE_FILES.load(data_dir, store, files)
    clean_df = clean_pages(as_pages(load_result.records))
    preprocessor = PagePreparation.fit(clean_df, range_splits=list(TWO_WAY_WEIGHTS))
    preprocessor.save(store)
    count_exprs = {split: count_if(in_split(split)) for split in TWO_WAY_WEIGHTS}
    examples = store.write(
        "examples", preprocessor.examples(clean_df), ["split"], measure=count_exprs
    )
    split_counts = store.figures("examples")
    store.report(
        **load_result.counts, kept=sum(split_counts.values()), splits=split_counts
    )
    return examples


def web_page_network_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: NetworkSettings = NetworkSettings(),
    files: TextFileSelection = TextFileSelection(),
) -> DataFrame:
    """Load the page files, train the network, score the clean pages and attach per-split metrics.

    Writes ``records``, ``quarantine``, ``model``, the per-epoch ``history``, ``predictions``, and a
    ``report`` with each split's page count, loss and accuracy.
    """
    store = Store(spark, output)
    load_result = PAGE_FILES.load(data_dir, store, files)
    examples = PageExamples.of(clean_pages(as_pages(load_result.records)), store)
    state = examples.train(settings)
    examples.publish(state)

    scored = state.network.transform(examples.rows, "features").drop("features")
    predictions = store.write("predictions", scored)
    metrics = predictions.groupBy("split").agg(
        count("*").alias("pages"), *loss_and_accuracy()
    )
    split_counts, loss, accuracy = {}, {}, {}
    for split, *metric_values in metrics.collect():
        split_counts[split], loss[split], accuracy[split] = metric_values
    clean_count = sum(split_counts.values())
    store.report(
        **load_result.counts,
        kept=clean_count,
        splits=split_counts,
        loss=loss,
        accuracy=accuracy
    )
    return predictions.withColumns(
        {
            "split_loss": decode_label(col("split"), loss).cast("double"),
            "split_accuracy": decode_label(col("split"), accuracy).cast("double"),
        }
    )
