"""Values derived from a row's key, time or content, the same under any session settings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    conv,
    count,
    date_from_unix_date,
    floor,
    lit,
    md5,
    substring,
    unix_seconds,
    xxhash64,
)

DEFAULT_SEED = 10
_SECONDS_PER_DAY = 86_400


def uniform(key: Column | str, seed: Column | int = DEFAULT_SEED) -> Column:
    """A number in [0, 1) fixed by key and seed: the first 32 bits of the MD5 of ``seed:key``.

    Unlike ``rand``, it does not change with partitioning, row order or task retries, and any
    other system can compute it.
    """
    hashed = md5(concat_ws(":", lit(seed), key))
    return conv(substring(hashed, 1, 8), 16, 10).cast("bigint") / float(2**32)


def utc_day(instant: Column | str) -> Column:
    """The UTC date of a timestamp as text such as ``2025-01-31``, or ``unknown`` for null."""
    days = floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    return coalesce(date_from_unix_date(days).cast("string"), lit("unknown"))


def digest(names: Sequence[str]) -> Column:
    """An aggregate that is a short text, the same for the same rows in any order."""
    return concat_ws(":", count("*"), F.sum(xxhash64(*names).cast("decimal(38,0)")))
