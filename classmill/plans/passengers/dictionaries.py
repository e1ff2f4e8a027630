"""Dictionary encoding for categorical passenger columns, including high-cardinality ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from classmill.functions.encoding import binary_flag, encode_category
from classmill.operators.categories import (
    build_dictionary,
    dictionary_encode,
    encode_unseen_values,
)
from classmill.sources.store import Store
from classmill.sources.tables import read_table

# Codes for the named ports, and the fallback code for any other or missing port.
PORT_CODES = {"C": 1, "Q": 2}
OTHER_PORT_CODE = 3


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dense code and a row count for each value of sex, ticket, cabin and port."""
    passengers_df = read_table(spark, data_dir, "passengers")
    return build_dictionary(passengers_df, ["sex", "ticket", "cabin", "embarked"])


def passenger_dictionary_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the categorical values in each passenger record with deterministic codes."""
    categorical_cols = ["ticket", "cabin"]
    passengers_df = read_table(spark, data_dir, "passengers").select(
        "passenger_id",
        binary_flag(col("sex"), "male").alias("sex_code"),
        encode_category(col("embarked"), PORT_CODES, OTHER_PORT_CODE).alias(
            "port_code"
        ),
        *categorical_cols,
    )
    return dictionary_encode(
        passengers_df,
        build_dictionary(passengers_df, categorical_cols),
        categorical_cols,
    )


def extend_ticket_dictionary(df: DataFrame, store: Store) -> DataFrame:
    """Append unseen tickets to the stored dictionary and return the full dictionary.

    Only new entries are written, so existing codes never change. ``is_new`` is false for
    entries from the initial load.
    """
    existing_df = store.read_all("tickets") if store.has("tickets") else None
    new_entries_df = encode_unseen_values(df, "ticket", existing_df)
    store.write(
        "tickets", new_entries_df.withColumn("is_new", lit(existing_df is not None))
    )
    return store.read_all("tickets")


def ticket_dictionary_extend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the ticket dictionary for ``passengers``, then extend it from ``passenger_arrivals``."""
    store = Store(spark, output)
    extend_ticket_dictionary(read_table(spark, data_dir, "passengers"), store)
    return extend_ticket_dictionary(
        read_table(spark, data_dir, "passenger_arrivals"), store
    )
