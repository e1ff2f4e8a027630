"""Streaming jobs that score passengers, track their statistics and join predictions to outcomes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp

from classmill.functions.missing import finite_or_null
from classmill.operators.ingest import in_labeled_folder, load_records
from classmill.operators.statistics import aggregate_per_column
from classmill.plans.passengers.model import (
    Examples,
    SurvivalModel,
    filter_labeled,
    get_or_create_model,
)
from classmill.plans.passengers.outcomes import filter_valid_reports
from classmill.plans.passengers.preparation import NUMBERS, PASSENGER_FILES
from classmill.sources.schemas import PASSENGER_RECORD_SCHEMA
from classmill.sources.store import Store
from classmill.sources.tables import read_table, repartition_if_needed
from classmill.streaming.interval_join import IntervalJoin
from classmill.streaming.runs import (
    append_lines,
    publish_aggregate,
    stream_lines,
    stream_table,
)

# An outcome matches a record if it is reported within seven days after the record's timestamp.
MATCH_WINDOW_SECONDS = 168 * 3600


def stream_passenger_file_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse, validate and score each line of the unlabeled passenger files once, as they arrive.

    The first run trains on the labeled folder and saves the model; later runs reuse it.
    """
    store = Store(spark, output)
    if not store.has("model"):
        labeled_df = read_table(spark, data_dir, PASSENGER_FILES.table).filter(
            in_labeled_folder()
        )
        load_result = load_records(
            PASSENGER_FILES.parse(repartition_if_needed(labeled_df)), store
        )
        Examples.of(filter_labeled(load_result.records)).fit().save(store)

    lines_df = stream_lines(
        spark, data_dir, PASSENGER_FILES, width=len(PASSENGER_RECORD_SCHEMA) - 1
    )
    parsed_df = PASSENGER_FILES.parse(lines_df.filter(~in_labeled_folder()))
    scored_df = SurvivalModel.load(store).score(parsed_df)
    output_columns = ["passenger_id", "margin", "prediction", "description"]
    accepted_df = append_lines(
        scored_df, {name: col(name) for name in output_columns}, store, "scored_lines"
    )
    return accepted_df.select("line_id", "file_name", *output_columns)


def stream_passenger_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running statistics for imputation and scaling over a stream of labeled records.

    The state is a single row of running moments, regardless of how many records are processed.
    """

    def build_aggregates(column: str) -> dict[str, Column]:
        value = finite_or_null(column).cast("double")
        return {
            "row_count": count("*"),
            "present": count(value),
            "mean": avg(value),
            "deviation": stddev_samp(value),
            "minimum": F.min(value),
            "maximum": F.max(value),
        }

    summary_df = aggregate_per_column(
        filter_labeled(stream_table(spark, data_dir, "passengers")),
        NUMBERS,
        build_aggregates,
    )
    return publish_aggregate(summary_df, Store(spark, output), "statistics")


def stream_outcome_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each arrival's prediction to the outcomes reported within the following seven days.

    Late rows are never dropped. Each batch appends one version to the ``pairs`` table.
    """
    store = Store(spark, output)
    arrivals_df = stream_table(spark, data_dir, "passenger_arrivals")
    scored_df = get_or_create_model(store, data_dir).score(arrivals_df)
    predictions_df = scored_df.select("passenger_id", "recorded_at", "prediction")
    outcomes_df = filter_valid_reports(
        stream_table(spark, data_dir, "passenger_outcomes")
    )
    interval_join = IntervalJoin(
        "passenger_id", "recorded_at", "reported_at", MATCH_WINDOW_SECONDS
    )
    return interval_join.run(predictions_df, outcomes_df, store, "pairs").select(
        "passenger_id",
        "recorded_at",
        "reported_at",
        "prediction",
        "survived",
        (col("prediction") == col("survived")).alias("is_correct"),
    )
