"""Score with, evaluate and fine-tune a stored page network.

Each job loads the network from the input table ``network_weights``, or from a training or
fine-tuning job's output directory if ``model_dir`` is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from classmill.operators.curves import approximate_auc, threshold_sweep
from classmill.operators.metrics import cross_entropy, is_correct, loss_and_accuracy
from classmill.operators.ordering import top_n_per_group
from classmill.operators.splits import in_split
from classmill.plans.pages.cleaning import CATEGORY, read_clean_pages
from classmill.plans.pages.model import read_page_model
from classmill.sources.store import Store


def web_page_network_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each clean page with the stored network and write its probability and prediction."""
    scored = _score_pages(spark, data_dir, model_dir).select(
        "row_id", "probability", "prediction"
    )
    return Store(spark, output).write("predictions", scored)


def web_page_network_evaluate(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the stored network's loss and accuracy per split, with a majority-class baseline."""
    page_count = F.count("*")
    positive_count = F.sum("label")
    majority_share = greatest(positive_count, page_count - positive_count) / page_count
    return (
        _score_pages(spark, data_dir, model_dir)
        .groupBy("split")
        .agg(
            page_count.alias("pages"),
            *loss_and_accuracy(),
            majority_share.alias("majority_share")
        )
    )


def web_page_threshold_sweep(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate the stored network on each split at decision thresholds from 5% to 95%."""
    return threshold_sweep(
        _score_pages(spark, data_dir, model_dir), ["split"], range(5, 100, 5)
    )


def web_page_worst_errors(
    spark: SparkSession, data_dir: str, count: int = 10, model_dir: str | None = None
) -> DataFrame:
    """Return the misclassified pages with the highest loss in each category."""
    errors = (
        _score_pages(spark, data_dir, model_dir)
        .filter(~is_correct())
        .withColumns({"category": coalesce(CATEGORY, lit("")), "loss": cross_entropy()})
    )
    # Round the loss to ignore floating-point noise and keep the ordering reproducible.
    top_errors = top_n_per_group(
        errors, ["category"], [F.round("loss", 6).desc(), "row_id"], count
    )
    return top_errors.select(
        "category", "place", "row_id", "url", "label", "probability", "loss"
    )


def web_page_auc_approx(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Estimate the stored network's ROC AUC per split to within 0.0012, without sorting pages."""
    estimates = approximate_auc(
        _score_pages(spark, data_dir, model_dir), ["split"], "probability"
    )
    return estimates.withColumnRenamed("auc", "auc_estimate")


def web_page_network_fine_tune(
    spark: SparkSession, data_dir: str, output: str | None = None, steps: int = 15
) -> DataFrame:
    """Fine-tune the stored network's upper layers on the training split and save a new network."""
    model = read_page_model(spark, data_dir)
    train_df = read_clean_pages(spark, data_dir).filter(in_split("train"))
    tuned_network = model.named.fine_tune(train_df, model.inputs(), steps)
    new_weights = Store(spark, output).write_small(
        "network_weights", tuned_network.to_frame(spark)
    )
    old_weights = model.named.to_frame(spark).select(
        "link_name", col("weight").alias("old_weight")
    )
    return new_weights.join(old_weights, "link_name").select(
        "link_name", "layer", "old_weight", "weight"
    )


def _score_pages(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    model = read_page_model(spark, data_dir, model_dir)
    return model.score(read_clean_pages(spark, data_dir, "url"))
