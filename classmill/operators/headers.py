"""Header detection, field count audits and type inference for input files.

A file's header is the line with the lowest id. It may be repeated anywhere in the file, and one
trailing carriage return is ignored. Lines are compared by a 120-bit SHA-256 fingerprint stored as
two integers, so headers are found with a hash aggregate and no string sorts or lookups.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count_if,
    lit,
    min_by,
    posexplode,
    sha2,
    size,
    substring,
    when,
)

from classmill.functions.text import (
    count_fields,
    parse_integer,
    parse_number,
    split_fields,
    strip_carriage_return,
)
from classmill.operators.cleaning import UNKNOWN
from classmill.operators.joins import Lookup
from classmill.sources.schemas import FILE_KEY
from classmill.sources.tables import repartition_if_needed

_FINGERPRINT_COLUMNS = ["print_high", "print_low"]
_HEX_DIGITS_PER_NUMBER = 15
_VALUE_TYPES = ["empties", "unknowns", "integers", "decimals", "texts"]


def mark_headers(lines: DataFrame, all_lines: DataFrame) -> DataFrame:
    """Add ``is_header`` to ``lines``. ``all_lines`` must contain every line of the same files."""
    marked = _with_header(_with_fingerprint(lines), _with_fingerprint(all_lines))
    return marked.select(*lines.columns, "is_header")


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop each file's header line, including any repeats."""
    return mark_headers(lines, lines).filter(~col("is_header")).drop("is_header")


def is_header_line(line: Column, separator: str, width: int) -> Column:
    """Check whether a line looks like ``width`` column names, for input with no line order."""
    name = r'"?+[A-Za-z_][\w .]*+"?+'
    pattern = rf"\A\uFEFF?+{name}(?:{re.escape(separator)}{name}){{{width - 1}}}\r?\z"
    return coalesce(line.rlike(pattern), lit(False))


def audit_files(lines: DataFrame, separator: str) -> DataFrame:
    """Return each file's header width and its counts of header, data and wrong-width lines."""
    num_fields = count_fields(col("_text"), separator).alias("fields")
    stats = _with_fingerprint(lines).select(
        *FILE_KEY, "line_id", *_FINGERPRINT_COLUMNS, num_fields
    )
    is_data = ~col("is_header")
    has_wrong_width = coalesce(col("fields") != col("header_fields"), lit(True))
    return (
        _with_header(stats, stats, "fields")
        .groupBy(*FILE_KEY, "header_fields")
        .agg(
            count_if("is_header").alias("header_lines"),
            count_if(is_data).alias("data_lines"),
            count_if(is_data & has_wrong_width).alias("odd_lines"),
        )
    )


def infer_types(lines: DataFrame, separator: str, width: int) -> DataFrame:
    """Count value types at each field position and infer the narrowest compatible column type.

    Uses every data line with ``width`` fields. Empty fields widen an integer column to double.
    """
    fields = col("fields")
    cells = (
        repartition_if_needed(drop_header_lines(lines))
        .select(strip_carriage_return(col("line")).alias("text"))
        .select(split_fields(col("text"), separator).alias("fields"))
        .select(
            posexplode(when(size(fields) == width, fields)).alias("position", "cell")
        )
    )
    counts = cells.groupBy(
        "position", _infer_value_type(col("cell")).alias("spelling")
    ).count()
    positions = lines.sparkSession.range(width).select(
        col("id").cast("int").alias("position")
    )
    count_exprs = [
        F.sum(when(col("spelling") == type_name, col("count")).otherwise(0)).alias(
            type_name
        )
        for type_name in _VALUE_TYPES
    ]
    inferred_type = (
        when(col("unknowns") + col("texts") > 0, "string")
        .when(col("decimals") + col("empties") > 0, "double")
        .otherwise("bigint")
    )
    return (
        counts.unionByName(positions, allowMissingColumns=True)
        .groupBy("position")
        .agg(*count_exprs)
        .withColumn("inferred_type", inferred_type)
    )


def _with_fingerprint(lines: DataFrame) -> DataFrame:
    def extract_hash_part(index: int) -> Column:
        digits = substring(
            "_digest", 1 + index * _HEX_DIGITS_PER_NUMBER, _HEX_DIGITS_PER_NUMBER
        )
        return conv(digits, 16, 10).cast("bigint")

    return (
        lines.withColumn("_text", strip_carriage_return(col("line")))
        .withColumn("_digest", sha2("_text", 256))
        .withColumns(
            {name: extract_hash_part(i) for i, name in enumerate(_FINGERPRINT_COLUMNS)}
        )
        .drop("_digest")
    )


def _with_header(lines: DataFrame, all_lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Add ``is_header`` and the header line's numeric ``extra_cols`` as ``header_<name>``."""
    header_aggs = (
        min_by(name, "line_id").alias(f"header_{name}")
        for name in (*_FINGERPRINT_COLUMNS, *extra_cols)
    )
    headers = Lookup(all_lines.groupBy(*FILE_KEY).agg(*header_aggs), FILE_KEY)
    high_eq, low_eq = (
        col(c).eqNullSafe(col(f"header_{c}")) for c in _FINGERPRINT_COLUMNS
    )
    return headers.join(lines).withColumn("is_header", high_eq & low_eq)


def _infer_value_type(cell: Column) -> Column:
    return (
        when(cell == "", "empties")
        .when(cell == UNKNOWN, "unknowns")
        .when(parse_integer(cell).isNotNull(), "integers")
        .when(parse_number(cell).isNotNull(), "decimals")
        .otherwise("texts")
    )
