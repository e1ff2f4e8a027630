"""The two Spark job types used in tree training. Both map over cached rows and reduce by node."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from classmill.models.blocks import (
    Batches,
    Block,
    Blocks,
    coalesce_blocks,
    packed_row,
    unpack,
)
from classmill.models.tree import NODE_SCHEMA
from classmill.models.tree_growth import GrowingTree, OpenNode
from classmill.models.tree_splits import Candidates, Split, SplitSearch
from classmill.models.tree_table import node_depth
from classmill.session import get_parallelism

SUBTREE_SCHEMA = f"tree int, {NODE_SCHEMA}"

# (node ID, block) pairs, where each block holds one task's data for that open node.
NodeBlocks = Iterator[tuple[int, Block]]
# Number of rows searched during a pass, keyed by (tree, depth).
WorkCounts = Counter[tuple[GrowingTree, int]]
# Reduces a node ID and all of that node's mapped blocks to result rows.
SearchFn = Callable[[int, Iterator[Block]], Iterable[dict]]

_SPLIT_SCHEMA = (
    "node int, candidate bigint, gain double, left array<bigint>, right array<bigint>"
)
# A task keeps merging its histograms in memory as long as they fit in this many cells.
_HELD_CELLS = 1 << 23
# Maximum number of nodes a task emits per Arrow batch.
_NODES_PER_BATCH = 1 << 12


class TreePass:
    """A single pass over the training data for a set of open nodes from one or more trees."""

    def __init__(self, blocks: Blocks, nodes: Iterable[OpenNode]):
        self._blocks = blocks
        # Nodes are numbered by size and assigned round-robin to balance the load across tasks.
        self._nodes = sorted(nodes, key=lambda node: node.rows, reverse=True)
        self._numbers = defaultdict(dict)
        for node_id, node in enumerate(self._nodes):
            self._numbers[node.tree][node.path] = node_id

    def split_nodes(self) -> WorkCounts:
        """Split each node once. Only histograms are shuffled, so nodes can be of any size."""
        searches = [node.tree.search for node in self._nodes]

        def merge_histograms(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
            node_id = key[0].as_py()
            yield packed_row(searches[node_id].add(unpack(batches)), node=node_id)

        def select_best_split(node_id: int, histograms: Iterator[Block]) -> list[dict]:
            split = searches[node_id].best_split(searches[node_id].add(histograms))
            return [{"node": node_id, **split._asdict()}] if split else []

        histograms_df = self._map(
            lambda routed: _count(routed, searches), "cells", "counts"
        )
        if self._blocks.are_many:
            salt = spark_partition_id() % math.isqrt(self._blocks.partitions)
            salted_groups = histograms_df.withColumn("salt", salt).groupBy(
                "node", "salt"
            )
            histograms_df = salted_groups.applyInArrow(
                merge_histograms, histograms_df.schema
            )
        for row in (
            self._reduce(histograms_df, select_best_split, _SPLIT_SCHEMA)
            .toArrow()
            .to_pylist()
        ):
            tree, path, _ = self._nodes[row.pop("node")]
            tree.add(path, Split(**row))

        work_counts = Counter()
        for tree, path, row_count in self._nodes:
            tree.waiting.remove(path)
            work_counts[tree, len(path) - 1] += row_count
        return work_counts

    def finish_subtrees(self, folder: str) -> WorkCounts:
        """Grow each node's full subtree and write it to a new table with ``SUBTREE_SCHEMA``.

        Nodes must be small, since each node's rows go to a single task. Only counts are collected.
        """
        roots = [
            (tree.number, tree.search, path, tree.max_depth)
            for tree, path, _ in self._nodes
        ]
        row_counts = [node.rows for node in self._nodes]

        def compress_blocks(routed: NodeBlocks) -> NodeBlocks:
            for node_id, block in routed:
                yield node_id, {
                    **roots[node_id][1].candidates.shrink(block["x"]),
                    "label": block["label"],
                }

        def grow_subtree(
            node_id: int, compressed_blocks: Iterator[Block]
        ) -> Iterator[dict]:
            tree_id, search, path, max_depth = roots[node_id]
            levels, labels = _assemble_node_rows(
                compressed_blocks, search.candidates, row_counts[node_id]
            )
            subtree_nodes = search.subtree(levels, labels, path, max_depth)
            return ({"tree": tree_id, **node._asdict()} for node in subtree_nodes)

        compressed_df = self._map(compress_blocks, "marks", "bins", "label")
        self._reduce(compressed_df, grow_subtree, SUBTREE_SCHEMA).write.parquet(folder)

        subtrees_df = compressed_df.sparkSession.read.schema(SUBTREE_SCHEMA).parquet(
            folder
        )
        impure_rows = F.sum(when(col("correct") < col("row_count"), col("row_count")))
        stats_df = subtrees_df.groupBy("tree", node_depth()).agg(
            count("*"), zeroifnull(impure_rows)
        )
        trees_by_id = {tree.number: tree for tree in self._numbers}
        work_counts = Counter()
        for tree_id, depth, node_count, searched_rows in stats_df.collect():
            trees_by_id[tree_id].stored_nodes += node_count
            if depth < trees_by_id[tree_id].max_depth:
                work_counts[trees_by_id[tree_id], depth] = searched_rows
        return work_counts

    def _map(
        self, map_fn: Callable[[NodeBlocks], NodeBlocks], *array_names: str
    ) -> DataFrame:
        """Route each partition's rows to their nodes and emit the named arrays from ``map_fn``."""
        routers = [tree.router(node_ids) for tree, node_ids in self._numbers.items()]

        def route_rows(batches: Batches) -> NodeBlocks:
            for block in coalesce_blocks(unpack(batches)):
                for route in routers:
                    for node_id, indices in route(block["x"]):
                        yield node_id, {
                            name: values[indices] for name, values in block.items()
                        }

        def map_partition(batches: Batches) -> Batches:
            return (
                packed_row(block, node=node_id)
                for node_id, block in map_fn(route_rows(batches))
            )

        schema = ", ".join(["node int", *(f"{name} binary" for name in array_names)])
        return self._blocks.frame.mapInArrow(map_partition, schema)

    def _reduce(
        self, mapped_df: DataFrame, search_fn: SearchFn, schema: str
    ) -> DataFrame:
        """Group the mapped blocks by node and apply ``search_fn`` to each group."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def reduce_node(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
            for rows in batched(
                search_fn(key[0].as_py(), unpack(batches)), _NODES_PER_BATCH
            ):
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        # CPU cost per byte is high, so set the partition count explicitly, not from shuffle size.
        num_partitions = min(len(self._nodes), get_parallelism(mapped_df.sparkSession))
        node_groups = mapped_df.repartitionById(num_partitions, "node").groupBy("node")
        return node_groups.applyInArrow(reduce_node, schema)


def _assemble_node_rows(
    compressed_blocks: Iterable[Block], candidates: Candidates, rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress a node's blocks into a preallocated array and return the levels and labels."""
    levels = candidates.zero_levels(rows)
    labels = []
    end = 0
    for block in compressed_blocks:
        start, end = end, end + len(block["label"])
        levels[start:end] = candidates.expand(block)
        labels.append(block["label"])
    return levels, np.concatenate(labels)


def _count(routed: NodeBlocks, searches: Sequence[SplitSearch]) -> NodeBlocks:
    """Yield one histogram per node for this task, or several if the buffer has to be flushed."""
    buffer, cell_count = defaultdict(list), 0

    def merge_and_drain() -> NodeBlocks:
        while buffer:
            node_id, partials = buffer.popitem()
            yield node_id, (
                partials[0] if len(partials) == 1 else searches[node_id].add(partials)
            )

    for node_id, block in routed:
        buffer[node_id].append(searches[node_id].histogram(block["x"], block["label"]))
        cell_count += len(buffer[node_id][-1]["cells"])
        if cell_count > _HELD_CELLS:
            buffer.update(
                {node_id: [histogram] for node_id, histogram in merge_and_drain()}
            )
            cell_count = sum(
                len(histogram["cells"]) for (histogram,) in buffer.values()
            )
            if cell_count > _HELD_CELLS // 2:
                yield from merge_and_drain()
                cell_count = 0
    yield from merge_and_drain()
