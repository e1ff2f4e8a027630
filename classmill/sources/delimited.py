"""Read and write well-formed CSV and TSV files with Spark's built-in CSV data source.

Use ``classmill.operators.ingest`` instead for input that may contain malformed lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    separator: str = ",",
) -> DataFrame:
    """Read delimited files with a header row. Empty fields are null; malformed lines raise.

    With a schema, each file's header must match its column names in order. Without one, names come
    from the header and types are inferred from all lines, which takes an extra pass.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, sep=separator, mode="FAILFAST", enforceSchema=False
    )
    if schema is None:
        return reader.csv(path, inferSchema=True)
    return reader.csv(path, schema=schema)


def write_delimited(
    df: DataFrame, path: str, separator: str = ",", line_separator: str = "\n"
) -> None:
    """Write files with a header row to a new directory.

    Nulls and empty strings are both written as empty fields.
    """
    df.write.options(
        **_CSV_OPTIONS, sep=separator, lineSep=line_separator, emptyValue=""
    ).csv(path)
