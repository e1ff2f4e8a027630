"""Joins that handle skewed keys."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    broadcast,
    col,
    explode,
    expr,
    format_string,
    get,
    lit,
    octet_length,
    pmod,
    raise_error,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from classmill.functions.arrays import constant_array
from classmill.session import checkpoint_and_measure
from classmill.sources.tables import coalesce_for_sketches

BROADCAST_BYTES_SETTING = "spark.classmill.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20

_MAX_HOT_KEYS = 1_000
_SALTS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a table's most frequent keys and the number of salt buckets for each.

    Buckets are allocated in proportion to a key's row count, so each holds about a quarter of an
    average task's rows. In total there are about four buckets per task, plus one per hot key.
    """

    hashes: list[int]
    salts: list[int]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Detect hot keys in one pass over the key columns, using a fixed-size sketch per task."""
        top_k_expr = expr(f"approx_top_k(key, {_MAX_HOT_KEYS})")
        hashed = coalesce_for_sketches(df.select(xxhash64(*keys).alias("key")))
        total, top_k = hashed.agg(F.count("*"), top_k_expr).first()
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salts = {
            key: math.ceil(_SALTS_PER_TASK * tasks * count / total)
            for key, count in top_k
        }
        hashes = [key for key in salts if salts[key] > 1]
        return cls(hashes, [salts[key] for key in hashes])

    def own_salt(self, keys: Sequence[str], salt_source: Column) -> Column:
        """Return the salt for a row on the skewed side, based on the integer ``salt_source``."""
        return pmod(salt_source, self._salts_of(keys)).cast("int")

    def every_salt(self, keys: Sequence[str]) -> Column:
        """Explode a row on the non-skewed side into one row per salt bucket of its key."""
        return explode(sequence(lit(0), self._salts_of(keys) - 1))

    def _salts_of(self, keys: Sequence[str]) -> Column:
        position = array_position(
            constant_array(self.hashes, "bigint"), xxhash64(*keys)
        )
        return get(constant_array([1, *self.salts], "int"), position.cast("int"))


class Lookup:
    """A lookup table with at most one row per key, checkpointed and sized once for reuse in joins.

    Tables up to ``spark.classmill.broadcastBytes`` are broadcast to avoid a shuffle. Larger ones
    use a sort-merge join, with the input's hot keys salted to spread them across tasks.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table, self.size = checkpoint_and_measure(
            table, F.sum(_row_bytes(table.schema))
        )

    def join(self, df: DataFrame, keys_like: DataFrame | None = None) -> DataFrame:
        """Left join ``df`` to the lookup table. Lookup columns are null for unmatched keys.

        If ``df`` is expensive to compute, pass a cheaper ``keys_like`` for hot key detection.
        """
        keys = self.keys
        for key in keys:
            if df.schema[key].dataType != self.table.schema[key].dataType:
                raise TypeError(f"the key {key} must have the same type on both sides")
        threshold = df.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
        )
        if self.size <= int(threshold):
            return df.join(broadcast(self.table), keys, "left")

        hot_keys = HotKeys.find(df if keys_like is None else keys_like, keys)
        salted = df.withColumn("_salt", hot_keys.own_salt(keys, _row_hash(df.schema)))
        replicated = self.table.withColumn("_salt", hot_keys.every_salt(keys))
        return salted.join(replicated.hint("merge"), [*keys, "_salt"], "left").drop(
            "_salt"
        )


def join_one_to_one(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join two DataFrames derived from the same rows one-to-one on a unique key.

    DataFrames are unordered, so they cannot be zipped by position. Unmatched keys raise an error.
    """
    left = left.withColumn("_left", lit(True))
    right = right.withColumn("_right", lit(True))
    error_msg = format_string(f"only one of the tables has {key} %s", key)
    is_matched = when(col("_left") & col("_right"), True).otherwise(
        raise_error(error_msg)
    )
    return left.join(right, key, "full").filter(is_matched).drop("_left", "_right")


def _row_hash(schema: StructType) -> Column:
    """Hash a row for salting. Unlike a random number, the hash is stable across task retries.

    Uses only numeric and timestamp columns, which are cheap to read. The partition id
    distinguishes duplicate rows in different partitions.
    """
    cheap_types = (NumericType, TimestampType)
    columns = (
        field.name for field in schema if isinstance(field.dataType, cheap_types)
    )
    return xxhash64(spark_partition_id(), *columns)


def _row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size as 8 bytes per column plus its variable-length data."""
    size = lit(8 * (len(schema) + 1)).cast("bigint")
    for field in schema:
        dtype = field.dataType
        if isinstance(dtype, (StringType, BinaryType)):
            size += zeroifnull(octet_length(field.name))
        elif isinstance(dtype, ArrayType) and isinstance(
            dtype.elementType, NumericType
        ):
            size += 8 * zeroifnull(array_size(field.name)) + 16
        elif not isinstance(dtype, AtomicType):
            raise TypeError(f"cannot measure the nested lookup column {field.name}")
    return size
