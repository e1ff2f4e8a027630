"""Row numbers, running totals, ranks and order statistics for groups of any size.

A standard window processes each group in a single task. These operators instead split the rows
into range partitions (``_slice``) of roughly equal size, so a large group spans many tasks. Each
partition is processed independently, then adjusted using a few aggregates from the others.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    rank,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
)

from classmill.session import checkpoint_and_measure, get_parallelism
from classmill.sources.tables import collect_bounded, create_small_dataframe

_SLICE = "_slice"
_PLACE = "_place"
_GROUP = "_group"

# Number of low bits ``monotonically_increasing_id`` uses for the row offset within a partition.
_ROW_OFFSET_BITS = 33
_MAX_CHUNKS = 1_000_000
_RANGE_BITS = 12
_COPIES_PER_CHUNK = 256


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a zero-based row number within each group as ``output_col``, using one shuffle.

    Intended for a few large groups or no grouping. ``order_by`` must be unique within each group.
    """
    sorted_df = _RangePartitions(df, [*group_by, *order_by]).rows
    chunks = sorted_df.groupBy(_SLICE, *group_by).agg(F.min(_PLACE), count("*"))
    chunks = collect_bounded(chunks, _MAX_CHUNKS, "groups and slices to number")
    rows_seen = Counter()
    offsets = []
    for partition_id, *group, start, size in sorted(
        chunks, key=lambda chunk: chunk[_SLICE]
    ):
        offsets.append((partition_id, *group, rows_seen[tuple(group)] - start))
        rows_seen[tuple(group)] += size
    schema = f"{sorted_df.select(_SLICE, *group_by).schema.toDDL()}, _shift bigint"
    offsets_df = _with_group_key(
        create_small_dataframe(df.sparkSession, offsets, schema), group_by
    ).drop(*group_by)
    return (
        _with_group_key(sorted_df, group_by)
        .join(broadcast(offsets_df), [_SLICE, _GROUP])
        .select(*df.columns, (col(_PLACE) + col("_shift")).alias(output_col))
    )


def number_duplicates(df: DataFrame, output_col: str) -> DataFrame:
    """Add a zero-based index among duplicate rows as ``output_col``, making every row unique."""
    return repeat_rows(
        df.groupBy(*df.columns).agg(count("*").alias(output_col)), output_col
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times, replacing the count with a zero-based copy index.

    Counts must be positive. Copies are generated in small chunks distributed across tasks.
    """
    starts = sequence(lit(0).cast("bigint"), col(count_col) - 1, lit(_COPIES_PER_CHUNK))
    chunks = df.withColumn("_first", explode(starts)).repartition(
        get_parallelism(df.sparkSession)
    )
    end = least(count_col, col("_first") + _COPIES_PER_CHUNK)
    return chunks.withColumn(count_col, explode(sequence("_first", end - 1))).drop(
        "_first"
    )


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add each value column's cumulative sum ``running_<name>`` and group sum ``total_<name>``.

    Cumulative sums are per group and include the current row. ``order_by`` must be unique within
    each group, so aggregate ties first.
    """
    partitions = _RangePartitions(df, [*group_by, *order_by])
    rows = partitions.with_others(
        partitions.rows, group_by, {c: col(c) for c in value_cols}
    )
    window = Window.partitionBy(_SLICE, *group_by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name in value_cols:
        totals[f"running_{name}"] = F.sum(name).over(running_window) + col(
            f"_before_{name}"
        )
        totals[f"total_{name}"] = F.sum(name).over(full_window) + col(
            f"_outside_{name}"
        )
    return partitions.for_windows(rows).withColumns(totals).select(*df.columns, *totals)


def rank_in_groups(
    df: DataFrame, group_by: Sequence[str], value_col: str, totals: Mapping[str, Column]
) -> DataFrame:
    """Add group totals and ``rank``, 1 plus the number of rows in the group with a lower value.

    Tied rows are split by their input partition id, so even ties can span range partitions.
    ``totals`` maps output column names to integer expressions to sum over each group.
    """
    tagged = df.withColumn("_origin", spark_partition_id())
    partitions = _RangePartitions(tagged, [*group_by, value_col, "_origin"])
    rows = partitions.with_others(
        partitions.rows, group_by, {"group": lit(1), **totals}
    )
    rows = partitions.with_others(rows, [*group_by, value_col], {"ties": lit(1)})
    window = Window.partitionBy(_SLICE, *group_by).orderBy(value_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_cols = {
        "rank": rank().over(window) + col("_before_group") - col("_before_ties")
    }
    for name, expr in totals.items():
        new_cols[name] = F.sum(expr).over(full_window) + col(f"_outside_{name}")
    return (
        partitions.for_windows(rows)
        .withColumns(new_cols)
        .select(*df.columns, *new_cols)
    )


def order_statistic(
    df: DataFrame, key: str, index_fn: Callable[[int], int]
) -> int | None:
    """Return the exact integer key at zero-based sorted position ``index_fn(row_count)``.

    Returns None if the position is past the end. Instead of sorting the data, each pass builds a
    histogram of about 4,096 buckets and narrows to the one containing the position, so six passes
    suffice for any keys. The range filter is pushed down to the scan.
    """
    low, high = -(2**63), 2**63 - 1
    index = None
    while True:
        shift = max((high - low).bit_length() - _RANGE_BITS, 0)
        buckets = sorted(
            df.filter(col(key).between(low, high))
            .groupBy(shiftright(col(key).cast("bigint"), shift))
            .agg(
                F.min(key).alias("low"),
                F.max(key).alias("high"),
                count("*").alias("size"),
            )
            .collect()
        )
        if index is None:
            index = index_fn(sum(bucket.size for bucket in buckets))
        for bucket in buckets:
            if index < bucket.size:
                break
            index -= bucket.size
        else:
            return None
        low, high = bucket.low, bucket.high
        if index == 0 or low == high:
            return low
        if index == bucket.size - 1:
            return high


def head(df: DataFrame, order_by: Sequence[str], n: int, offset: int = 0) -> DataFrame:
    """Return ``n`` sorted rows starting at ``offset``. Each task keeps only its local top rows."""
    return df.orderBy(*order_by).offset(offset).limit(n)


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based row number in ``place``.

    For ``n`` up to 1,000, Spark applies the limit in each input task before the shuffle
    (``WindowGroupLimit``), so a large group shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


class _RangePartitions:
    """A sorted, range-partitioned DataFrame with each row's partition id and offset.

    Range boundaries are sampled, so the rows are checkpointed to guarantee that every later
    action and retry sees the same partitions.
    """

    def __init__(self, df: DataFrame, keys: Sequence[Column | str]):
        row_offset = monotonically_increasing_id().bitwiseAND(
            (1 << _ROW_OFFSET_BITS) - 1
        )
        sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        indexed_df = sorted_df.withColumns(
            {_SLICE: spark_partition_id(), _PLACE: row_offset}
        )
        self.rows, self._last_slice = checkpoint_and_measure(indexed_df, F.max(_SLICE))

    def with_others(
        self, df: DataFrame, group_by: Sequence[str], value_exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Add group sums over preceding (``_before_*``) and all other (``_outside_*``) partitions.

        A group that spans partitions holds the first row of at least one of them, so there is at
        most one such group per partition. Both broadcasts are therefore bounded by two rows per
        partition, regardless of the data.
        """
        columns = [
            f"_{scope}_{name}"
            for name in value_exprs
            for scope in ("before", "outside")
        ]
        if not self._last_slice:
            return df.withColumns(dict.fromkeys(columns, lit(0).cast("bigint")))

        keyed_df = _with_group_key(self.rows, group_by)
        leading_groups = keyed_df.filter(col(_PLACE) == 0).select(_GROUP)
        partition_sums = (
            keyed_df.join(broadcast(leading_groups), _GROUP, "left_semi")
            .groupBy(_GROUP, _SLICE)
            .agg(*(F.sum(expr).alias(name) for name, expr in value_exprs.items()))
        )
        window = Window.partitionBy(_GROUP)
        offsets = {}
        for name in value_exprs:
            offsets[f"_before_{name}"] = F.sum(name).over(window.orderBy(_SLICE)) - col(
                name
            )
            offsets[f"_outside_{name}"] = F.sum(name).over(window) - col(name)
        offsets_df = partition_sums.withColumns(offsets).drop(*value_exprs)
        return (
            _with_group_key(df, group_by)
            .join(broadcast(offsets_df), [_GROUP, _SLICE], "left")
            .drop(_GROUP)
            .fillna(0, columns)
        )

    def for_windows(self, df: DataFrame) -> DataFrame:
        """Repartition by range partition id to avoid skew from a window's hash partitioning."""
        return (
            df.repartitionById(self._last_slice + 1, _SLICE) if self._last_slice else df
        )


def _with_group_key(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Add a null-safe join key: a struct of the group columns, or a constant if there are none."""
    return df.withColumn(_GROUP, struct(*group_by) if group_by else col(_SLICE) * 0)
