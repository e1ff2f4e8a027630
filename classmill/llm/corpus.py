"""Shared helpers for reading corpus tables and materializing intermediate results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    xxhash64,
)

from classmill.session import configured, new_scratch_path
from classmill.sources.tables import table_path

# A word is a maximal run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# Shuffle files are not needed after the write, so delete them without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def words(text: Column | str = "text") -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def doc_id() -> Column:
    """Return ``doc_id`` cast to bigint, the ID type used by all operators."""
    return col("doc_id").cast("bigint").alias("doc_id")


def assign_fold(key: Column | str, n_folds: int) -> Column:
    """Assign a fold as the key string's CRC-32 modulo ``n_folds``, reproducible outside Spark."""
    return crc32(concat_ws("", key).cast("binary")) % n_folds


def sample_by_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by key hash, so the result is independent of row order.

    Prefilter to about twice that many rows. Otherwise every task would send ``max_rows`` rows.
    """
    stride = max(1, df.count() // (2 * max(max_rows, 1)))
    candidates = df.filter(pmod(xxhash64(key), lit(stride)) == 0)
    return candidates.orderBy(xxhash64(key), key).limit(max_rows)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared scratch directory and read it back.

    The table survives executor loss and allows column pruning downstream. A join between
    materialized tables has a plain shuffle on both sides, which lets Spark split skewed partitions.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    with configured(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(df["*"]).alias("row")
