"""Evaluate a survival model overall, by ranking quality, by segment and against delayed labels.

Each job loads the model from ``model_dir``, the output directory of a training run. If it is not
set, the job trains the default model first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)

from classmill.functions.keys import utc_day
from classmill.operators.curves import ranking_auc, roc_curve
from classmill.operators.metrics import binary_metrics, confusion_counts, with_rates
from classmill.operators.splits import split_by_key
from classmill.plans.passengers.model import NAMED_PORTS, load_or_train, read_labeled
from classmill.plans.passengers.outcomes import get_latest_outcomes
from classmill.plans.passengers.scoring import score_latest_records
from classmill.sources.tables import read_table


def with_segments(df: DataFrame) -> DataFrame:
    """Add ``sex_group, class_group, port`` as non-null string columns."""
    embarked = col("embarked")
    port = when(embarked.isin(NAMED_PORTS), embarked).when(embarked != "", "other")
    return df.withColumns(
        {
            "sex_group": when(col("sex") == "male", "male").otherwise("other"),
            "class_group": zeroifnull("pclass").cast("string"),
            "port": port.otherwise("none"),
        }
    )


def passenger_svm_evaluate(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute confusion counts, accuracy and the AUC of hard predictions for each split."""
    return binary_metrics(_score_examples(spark, data_dir, model_dir), ["split"])


def passenger_svm_ranking_auc(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the exact ROC AUC from the SVM margins for each split."""
    scored_df = _score_examples(spark, data_dir, model_dir)
    return ranking_auc(scored_df, ["split"], "margin").withColumnRenamed(
        "auc", "ranking_auc"
    )


def passenger_svm_roc_curve(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the full ROC and precision curves for each split, one point per distinct margin."""
    return roc_curve(_score_examples(spark, data_dir, model_dir), ["split"], "margin")


def passenger_svm_segment_metrics(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute metrics for each split by sex, class and port, with subtotals labeled ``all``."""
    scored_df = _score_examples(spark, data_dir, model_dir)
    segment_cols = {"sex_group": "sex", "class_group": "pclass", "port": "port"}
    # Pre-aggregate so the cube does not duplicate every record for each grouping set.
    counts_df = scored_df.groupBy("split", *segment_cols, "label", "prediction").count()
    cube_df = counts_df.cube("split", *segment_cols).agg(
        *confusion_counts(weight="count")
    )
    return with_rates(
        cube_df.filter(isnotnull("split"))
        .fillna("all")
        .withColumnsRenamed(segment_cols)
    )


def passenger_outcome_evaluation(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute label coverage and metrics for the current predictions, by UTC record date."""
    arrivals_df = read_table(spark, data_dir, "passenger_arrivals")
    outcomes_df = get_latest_outcomes(read_table(spark, data_dir, "passenger_outcomes"))
    # Both sides are already deduplicated and partitioned by the join key, passenger_id.
    daily_counts_df = (
        score_latest_records(arrivals_df, load_or_train(spark, data_dir, model_dir))
        .join(
            outcomes_df.withColumnRenamed("survived", "label"), "passenger_id", "left"
        )
        .groupBy(utc_day("recorded_at").alias("day"))
        .agg(
            count("*").alias("predicted"),
            count_if(isnull("label")).alias("pending"),
            *confusion_counts(),
        )
    )
    return with_rates(daily_counts_df).drop("accuracy")


def _score_examples(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    examples_df = split_by_key(
        with_segments(read_labeled(spark, data_dir)), "passenger_id"
    )
    return load_or_train(spark, data_dir, model_dir).score(examples_df)
