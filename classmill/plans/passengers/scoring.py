"""Score passenger records with the survival model and maintain the current predictions table."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from classmill.functions.arrays import weighted_sum
from classmill.models.svm import predict_svm
from classmill.operators.ordering import rank_in_groups
from classmill.operators.statistics import compute_moments
from classmill.operators.upsert import KeyedTable, max_row_per_key
from classmill.plans.passengers.model import (
    FEATURES,
    SurvivalModel,
    encode,
    load_or_train,
    get_or_create_model,
)
from classmill.sources.delimited import write_delimited
from classmill.sources.store import Store
from classmill.sources.tables import read_table, create_small_dataframe

# Column order determines which row deduplication keeps for each passenger: the latest recorded_at
# (nulls are treated as oldest), with ties broken by the highest margin.
_PREDICTION_COLUMNS = [
    "passenger_id",
    "recorded_at",
    "margin",
    "prediction",
    "description",
]


def publish_predictions(predictions_df: DataFrame, store: Store) -> DataFrame:
    """Write the ``predictions`` table and export it to ``predictions_csv``."""
    metrics = {"scored": count("*"), "survivors": count_if(col("prediction") == 1)}
    stored_df = store.write("predictions", predictions_df, measure=metrics)
    with store.publishing("predictions_csv") as version:
        write_delimited(stored_df, version.path)
    return stored_df


def passenger_svm_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict survival for every arrival with a saved model, and write the predictions.

    ``model_dir`` is the output directory of an earlier training run. If it is not set, a model is
    trained first. In both cases, the model is saved alongside its predictions.
    """
    store = Store(spark, output)
    load_or_train(spark, data_dir, model_dir).save(store)
    model = SurvivalModel.load(store)
    scored_df = model.score(read_table(spark, data_dir, "passenger_arrivals"))
    predictions_df = scored_df.select(
        "passenger_id", "margin", "prediction", "description"
    )
    return publish_predictions(predictions_df, store)


def score_latest_records(df: DataFrame, model: SurvivalModel) -> DataFrame:
    """Return the prediction for each passenger's latest record."""
    return max_row_per_key(model.score(df).select(_PREDICTION_COLUMNS), "passenger_id")


def get_predictions_table(store: Store) -> KeyedTable:
    """Return the keyed table that stores the prediction for each passenger's latest record."""
    return KeyedTable(store, "current_predictions", "passenger_id")


def upsert_predictions(batch_df: DataFrame, model: SurvivalModel, store: Store) -> None:
    """Score a batch and upsert it into ``current_predictions`` without overwriting newer rows."""
    get_predictions_table(store).merge(
        model.score(batch_df).select(_PREDICTION_COLUMNS)
    )


def passenger_prediction_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the arrivals as one batch and upsert them into the current predictions table.

    Each output directory uses a single model, which the first call loads from ``model_dir`` or trains.
    """
    store = Store(spark, output)
    arrivals_df = read_table(spark, data_dir, "passenger_arrivals")
    upsert_predictions(
        arrivals_df, get_or_create_model(store, data_dir, model_dir), store
    )
    return get_predictions_table(store).read()


def passenger_ticket_ranking(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank records within each ticket by descending risk. Supports groups of any size."""
    model = load_or_train(spark, data_dir, model_dir)
    ticketed_df = read_table(spark, data_dir, "passengers").filter(col("ticket") != "")
    scored_df = model.score(ticketed_df).select("ticket", "passenger_id", "margin")
    totals = {
        "ticket_rows": lit(1),
        "ticket_survivors": (col("margin") > 0).cast("int"),
    }
    ranked_df = rank_in_groups(scored_df, ["ticket"], "margin", totals)
    return ranked_df.withColumnRenamed("rank", "risk_rank")


def passenger_scoring_skew(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure training-serving skew by comparing predictions with and without the preprocessor.

    The raw prediction applies the same weights to unscaled features and imputes missing ages with
    the mean age of the arrivals.
    """
    model = load_or_train(spark, data_dir, model_dir)
    arrivals_df = encode(read_table(spark, data_dir, "passenger_arrivals"))
    age_moments = compute_moments(arrivals_df, ["age"])["age"]
    raw_features = ["raw_age" if name == "age" else name for name in FEATURES]
    raw_scored_df = arrivals_df.withColumn(
        "raw_age", coalesce("age", lit(age_moments.mean))
    ).withColumn(
        "raw_prediction", (weighted_sum(raw_features, model.weights) > 0).cast("int")
    )
    comparison_df = predict_svm(
        model.preparation.transform(raw_scored_df), FEATURES, model.weights
    )

    pairs_df = create_small_dataframe(
        spark, product((0, 1), repeat=2), "prediction int, raw_prediction int"
    )
    counts_df = comparison_df.groupBy(*pairs_df.columns).agg(
        count("*").alias("row_count")
    )
    return (
        pairs_df.join(counts_df, pairs_df.columns, "left")
        .fillna(0)
        .withColumn("share", try_divide("row_count", lit(age_moments.rows)))
    )
