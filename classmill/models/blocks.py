"""Training rows cached across the cluster as blocks of NumPy arrays.

Iterative training scans the same rows many times. Converting them once reduces each later pass to
a few matrix products per block, returning only model-sized aggregates. Every pass starts from the
same cached DataFrame, so query plans do not grow and Spark can recompute lost blocks from lineage.

A *packed* DataFrame has one row per block and one binary column, in ``.npy`` format, per array.
"""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from classmill.session import configured

Block = dict[str, np.ndarray]
Sums = dict[str, np.ndarray]
Batches = Iterator[pa.RecordBatch]

# Up to this many partitions, partial results are merged directly. Above it, they are first
# aggregated with a shuffle.
FAN_IN = 128

# Sized so that a block of doubles fits in CPU cache and a bundle (coalesced blocks) fits easily in
# task memory. The bundle limit assumes one-byte values and scales down for wider dtypes.
_VALUES_PER_BLOCK = 1 << 18
_VALUES_PER_BUNDLE = 1 << 23

# Small Arrow batches transfer blocks to Python twice as fast as Spark's default 64 MB batches.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def small_batches(spark: SparkSession) -> AbstractContextManager:
    """Limit Arrow batches to 2 MB for jobs that run inside the context.

    A Python worker holds several copies of a batch, so the session's batch size would otherwise
    dominate its memory usage.
    """
    return configured(spark, _SMALL_BATCH_CONF)


def pack(df: DataFrame) -> DataFrame:
    """Pack a DataFrame of non-null numbers and fixed-length numeric arrays, without a shuffle."""

    def pack_partition(batches: Batches) -> Batches:
        for batch in batches:
            yield from _cut(
                {name: to_numpy(batch[name]) for name in batch.schema.names}
            )

    return df.mapInArrow(
        pack_partition, ", ".join(f"{name} binary" for name in df.columns)
    )


def repack(
    packed_df: DataFrame, name: str, transform: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Apply a row-preserving ``transform`` to one array column of a packed DataFrame."""

    def repack_partition(batches: Batches) -> Batches:
        for block in coalesce_blocks(unpack(batches)):
            yield from _cut({**block, name: transform(block[name])})

    return packed_df.mapInArrow(repack_partition, packed_df.schema)


class Blocks(AbstractContextManager):
    """A context manager that persists a packed DataFrame and unpersists it on exit."""

    def __init__(self, packed_df: DataFrame):
        self.frame = packed_df.persist(StorageLevel.MEMORY_AND_DISK)
        self.partitions = self.frame.rdd.getNumPartitions()

    def __exit__(self, *exc_info) -> None:
        self.release()

    @property
    def are_many(self) -> bool:
        """Whether there are too many partitions to merge their partial results directly."""
        return self.partitions > FAN_IN

    def release(self) -> None:
        """Unpersist the cached DataFrame."""
        self.frame.unpersist()

    def sum(self, kernel: Callable[[Block], Sums], **shapes: int | tuple) -> Sums:
        """Apply ``kernel`` to each block and sum the named arrays it returns, in one pass.

        ``shapes`` declares each array's name and shape. Empty input returns all zeros.
        """
        return self.sum_partitions(lambda blocks: map(kernel, blocks), **shapes)

    def sum_partitions(
        self, kernel: Callable[[Iterator[Block]], Iterable[Sums]], **shapes: int | tuple
    ) -> Sums:
        """Like ``sum``, but ``kernel`` maps a partition's blocks to any number of partial sums."""
        totals = {name: np.zeros(shape) for name, shape in shapes.items()}

        def aggregate_partition(batches: Batches) -> Batches:
            acc = {name: np.zeros(shape) for name, shape in shapes.items()}
            for sums in kernel(unpack(batches)):
                for name, values in sums.items():
                    acc[name] += values
            yield pa.record_batch(
                {"name": list(acc), "sums": [acc[name].ravel() for name in acc]}
            )

        partials_df = self.frame.mapInArrow(
            aggregate_partition, "name string, sums array<double>"
        )
        with small_batches(partials_df.sparkSession):
            if self.are_many:
                exploded_df = partials_df.select(
                    "name", posexplode("sums").alias("place", "value")
                )
                for name, index, value in (
                    exploded_df.groupBy("name", "place").sum("value").collect()
                ):
                    totals[name].flat[index] = value
            else:
                for name, sums in partials_df.collect():
                    totals[name] += np.reshape(sums, shapes[name])
        return totals


class BlockTrainer(AbstractContextManager):
    """Base class for trainers that keep their ``blocks`` cached until the context exits."""

    blocks: Blocks

    def __exit__(self, *exc_info) -> None:
        self.blocks.release()


def to_numpy(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column to a vector, or a list column to a matrix with one row per list."""
    values = column.flatten() if pa.types.is_list(column.type) else column
    if column.null_count or values.null_count:
        raise ValueError("features and labels must not be null")
    if values is column:
        return column.to_numpy(zero_copy_only=False)
    lengths = np.diff(column.offsets)
    width = lengths.max(initial=0)
    if (lengths != width).any():
        raise ValueError("feature arrays must all have the same length")
    return values.to_numpy(zero_copy_only=False).reshape(len(column), width)


def packed_row(block: Block, **keys: int) -> pa.RecordBatch:
    """Serialize a block as one packed row: ``int`` key columns followed by the block's arrays."""
    columns = {name: pa.array([key], pa.int32()) for name, key in keys.items()}
    for name, values in block.items():
        stream = io.BytesIO()
        np.save(stream, _downcast(values), allow_pickle=False)
        columns[name] = pa.array([stream.getvalue()], pa.binary())
    return pa.record_batch(columns)


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize packed rows, yielding one block at a time."""
    for batch in batches:
        names = [
            field.name for field in batch.schema if not pa.types.is_integer(field.type)
        ]
        for row in range(batch.num_rows):
            yield {
                name: np.load(io.BytesIO(batch[name][row].as_py())) for name in names
            }


def concatenate(blocks: Sequence[Block]) -> Block:
    """Concatenate a non-empty sequence of blocks row-wise."""
    return {
        name: np.concatenate([block[name] for block in blocks]) for name in blocks[0]
    }


def coalesce_blocks(blocks: Iterable[Block]) -> Iterator[Block]:
    """Coalesce blocks into fewer, larger ones to make partial aggregation more effective.

    Concatenation upcasts to the widest dtype, so that dtype is used to estimate the merged size.
    """
    pending, num_values, max_itemsize = [], 0, 0
    for block in blocks:
        block_size = sum(array.size for array in block.values())
        itemsize = max(array.itemsize for array in block.values())
        if (
            pending
            and (num_values + block_size) * max(max_itemsize, itemsize)
            > _VALUES_PER_BUNDLE
        ):
            yield _concatenate_and_clear(pending)
            num_values, max_itemsize = 0, 0
        pending.append(block)
        num_values = num_values + block_size
        max_itemsize = max(max_itemsize, itemsize)
    if pending:
        yield _concatenate_and_clear(pending)


def _concatenate_and_clear(blocks: list[Block]) -> Block:
    """Concatenate the blocks and clear the input list to avoid keeping two copies in memory."""
    merged = concatenate(blocks)
    blocks.clear()
    return merged


def _cut(arrays: Block) -> Batches:
    """Split the arrays into blocks of bounded size and yield each as a packed row."""
    values_per_row = sum(values[:1].size for values in arrays.values())
    rows_per_block = max(_VALUES_PER_BLOCK // max(values_per_row, 1), 1)
    for start in range(0, max(map(len, arrays.values())), rows_per_block):
        yield packed_row(
            {
                name: values[start : start + rows_per_block]
                for name, values in arrays.items()
            }
        )


def _downcast(values: np.ndarray) -> np.ndarray:
    """Downcast to a smaller integer dtype when lossless, e.g. one byte per pixel value."""
    for dtype in (np.uint8, np.int8, np.int16, np.int32):
        if dtype().itemsize < values.itemsize:
            with np.errstate(invalid="ignore"):
                cast_values = values.astype(dtype)
            if np.array_equal(cast_values, values):
                return cast_values
    return values
