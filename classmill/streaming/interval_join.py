"""Stream-stream join on a key and time interval that never drops late rows.

Without a watermark, Spark's built-in stream-stream join keeps every row in state indefinitely. This
module instead stores past rows as plain Parquet, partitioned by side and *period* (a time bucket as
long as the interval). Each micro-batch is joined with itself and with only the periods that can
contain matches, using a regular batch join with hot keys detected per batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    lit,
    unix_seconds,
    xxhash64,
)

from classmill.operators.joins import HotKeys
from classmill.sources import filesystem
from classmill.sources.store import Store
from classmill.streaming.runs import for_each_batch


@dataclass(frozen=True)
class IntervalJoin:
    """Inner join on ``key`` where ``right_time`` is 0 to ``seconds`` after ``left_time``.

    The two sides must share no other columns. Rows with a null key or timestamp never match.
    """

    key: str
    left_time: str
    right_time: str
    seconds: int

    def run(
        self, left_df: DataFrame, right_df: DataFrame, store: Store, name: str
    ) -> DataFrame:
        """Append matches for the streams' new rows to table ``name``, and return the full table."""

        def add_partition_columns(
            df: DataFrame, side: str, time_column: str
        ) -> DataFrame:
            partition_columns = {"side": lit(side), "period": self._period(time_column)}
            return df.dropna(subset=[self.key, time_column]).withColumns(
                partition_columns
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if _is_batch_committed(store, name, batch_id):
                return
            state = _JoinStateStore(store, f"{name}_rows")
            state.add(batch_df, batch_id)
            new_left_df = state.newest("left", left_df)
            new_right_df = state.newest("right", right_df)
            all_right_df = state.near(
                "right", right_df, to_side="left", shifts=(0, 1), with_newest=True
            )
            old_left_df = state.near(
                "left", left_df, to_side="right", shifts=(-1, 0), with_newest=False
            )
            joined_df = self.pairs(
                new_left_df, new_right_df if all_right_df is None else all_right_df
            )
            if old_left_df is not None:
                joined_df = joined_df.union(self.pairs(old_left_df, new_right_df))
            store.write(name, joined_df, batch=batch_id)

        combined_df = add_partition_columns(
            left_df, "left", self.left_time
        ).unionByName(
            add_partition_columns(right_df, "right", self.right_time),
            allowMissingColumns=True,
        )
        for_each_batch(combined_df, store, name, process_batch)
        if not store.has(name):
            return store.spark.createDataFrame(
                [], combined_df.drop("side", "period").schema
            )
        return store.read_all(name)

    def pairs(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Run the interval join on two Parquet-backed DataFrames.

        Rows with a hot key are salted and replicated across the other side's salts, so each match
        is produced exactly once. The period is part of the join key, so only rows close in time
        are compared.
        """
        join_key = [self.key]
        right_period = self._period(self.right_time)
        left_hot_keys = HotKeys.find(left_df, join_key)
        right_hot_keys = HotKeys.find(right_df, join_key)
        salted_left_df = left_df.select(
            "*",
            left_hot_keys.own_salt(join_key, _unique_row_id(left_df)).alias(
                "_left_salt"
            ),
            right_hot_keys.every_salt(join_key).alias("_right_salt"),
        ).withColumn("_period", self._period(self.left_time))
        salted_right_df = right_df.select(
            "*",
            left_hot_keys.every_salt(join_key).alias("_left_salt"),
            right_hot_keys.own_salt(join_key, _unique_row_id(right_df)).alias(
                "_right_salt"
            ),
        ).withColumn("_period", explode(array(right_period - 1, right_period)))

        temp_columns = ["_period", "_left_salt", "_right_salt"]
        interval_end = col(self.left_time) + expr(f"INTERVAL {self.seconds} SECONDS")
        in_interval = col(self.right_time).between(col(self.left_time), interval_end)
        return (
            salted_left_df.join(salted_right_df, [*join_key, *temp_columns])
            .filter(in_interval)
            .drop(*temp_columns)
        )

    def _period(self, time_column: str) -> Column:
        return floor(unix_seconds(time_column) / self.seconds)


@dataclass(frozen=True)
class _JoinStateStore:
    """Join state: all rows seen so far, one version per batch, partitioned by side and period."""

    store: Store
    name: str

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        if not _is_batch_committed(self.store, self.name, batch_id):
            rebalanced_df = batch_df.hint("rebalance", "side", "period")
            self.store.write(
                self.name, rebalanced_df, ["side", "period"], batch=batch_id
            )

    def newest(self, side: str, template_df: DataFrame) -> DataFrame:
        return (
            self.store.read(self.name)
            .filter(col("side") == side)
            .select(*template_df.columns)
        )

    def near(
        self,
        side: str,
        template_df: DataFrame,
        to_side: str,
        shifts: Sequence[int],
        with_newest: bool,
    ) -> DataFrame | None:
        """Read the partitions of ``side`` that can match the latest batch of ``to_side``.

        ``shifts`` are offsets from that batch's periods. Return None if no such partition exists.
        """
        spark = self.store.spark
        root = self.store.path(self.name)
        *earlier_versions, latest_version = self.store.committed(self.name)
        batch_paths = filesystem.glob_paths(
            spark, f"{latest_version}/side={to_side}/period=*"
        )
        periods = {
            int(path.rpartition("=")[2]) + shift
            for path in batch_paths
            for shift in shifts
        }
        period_glob = "{" + ",".join(map(str, periods)) + "}"
        candidate_paths = filesystem.glob_paths(
            spark, f"{root}/*/side={side}/period={period_glob}"
        )
        included_versions = (
            {*earlier_versions, latest_version}
            if with_newest
            else set(earlier_versions)
        )
        paths = [
            path
            for path in candidate_paths
            if path.rsplit("/", 2)[0] in included_versions
        ]
        return spark.read.schema(template_df.schema).parquet(*paths) if paths else None


def _is_batch_committed(store: Store, name: str, batch_id: int) -> bool:
    return store.has(name) and store.load(name)["batch"] >= batch_id


def _unique_row_id(df: DataFrame) -> Column:
    """Return a row ID that distinguishes duplicate rows and is stable across retries."""
    metadata = df.metadataColumn("_metadata")
    return xxhash64(metadata.file_path, metadata.row_index)
