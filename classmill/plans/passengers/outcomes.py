"""Join passenger records to their late-arriving outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from classmill.operators.joins import Lookup
from classmill.sources.schemas import PASSENGERS_SCHEMA
from classmill.sources.store import Store
from classmill.sources.tables import read_table


def filter_valid_reports(outcomes_df: DataFrame) -> DataFrame:
    """Keep outcome rows whose label is 0 or 1."""
    return outcomes_df.filter(col("survived").isin(0, 1))


def get_latest_outcomes(outcomes_df: DataFrame) -> DataFrame:
    """Return ``passenger_id, survived, reported_at, reports, disputed`` for each passenger.

    The outcome comes from the latest valid report. Null timestamps are treated as oldest, and ties
    resolve to survival. All aggregates are fixed-width, so Spark uses a hash aggregation.
    """
    survived = col("survived")
    by_passenger = filter_valid_reports(outcomes_df).groupBy("passenger_id")
    summary_df = by_passenger.agg(
        F.max("reported_at").alias("reported_at"),
        F.max(when(survived == 1, col("reported_at"))).alias("survived_at"),
        count("*").alias("reports"),
        F.sum(survived).alias("survivals"),
    )
    has_survival_report = col("survivals") > 0
    survival_is_latest = has_survival_report & col("survived_at").eqNullSafe(
        col("reported_at")
    )
    return summary_df.select(
        "passenger_id",
        survival_is_latest.cast("int").alias("survived"),
        "reported_at",
        "reports",
        (has_survival_report & (col("survivals") < col("reports"))).alias("disputed"),
    )


def read_outcomes(spark: SparkSession, data_dir: str) -> Lookup:
    """Return a lookup of each passenger's latest outcome, deduplicated to avoid join fan-out."""
    reports_df = read_table(spark, data_dir, "passenger_outcomes")
    return Lookup(get_latest_outcomes(reports_df), ["passenger_id"])


def to_labeled_records(joined_df: DataFrame) -> DataFrame:
    """Keep joined records that have an outcome and project them to the ``passengers`` schema."""
    return joined_df.filter(isnotnull("survived")).select(*PASSENGERS_SCHEMA.names)


def passenger_label_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each arrival to its latest outcome and write the matched rows as labeled records.

    The job report also counts outcome reports with no matching arrival.
    """
    store = Store(spark, output)
    arrivals_df = read_table(spark, data_dir, "passenger_arrivals")
    outcome_lookup = read_outcomes(spark, data_dir)
    joined_df = outcome_lookup.join(arrivals_df)
    store.write(
        "labeled_records",
        to_labeled_records(joined_df),
        measure={"labeled_records": count("*")},
    )

    passenger_ids_df = arrivals_df.select("passenger_id").distinct()
    unmatched_count_df = outcome_lookup.table.join(
        passenger_ids_df, "passenger_id", "left_anti"
    ).agg(F.sum("reports"))
    store.report(
        **store.figures("labeled_records"),
        unmatched_reports=unmatched_count_df.first()[0] or 0
    )
    return joined_df.fillna({"reports": 0, "disputed": False}).select(
        "passenger_id",
        "recorded_at",
        "ticket",
        "survived",
        "reported_at",
        "reports",
        "disputed",
    )
