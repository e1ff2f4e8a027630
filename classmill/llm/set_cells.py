"""Set similarity self-join using prefix filtering and blocks of bounded size.

Similar sets share an element in their prefixes under the global order. Each prefix element is
assigned to the *cell* of the first set whose prefix contains it, so a set is replicated to only a
few cells regardless of its size. A pair is found only in the cell that owns its first common
element. Large cells are split into blocks, and each pair of blocks is joined independently.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from classmill.llm.arrays import distinct, iter_sorted_groups
from classmill.llm.components import connected_components
from classmill.llm.corpus import materialize
from classmill.llm.prefix_tree import SetBlock, find_similar_sets
from classmill.session import get_parallelism

# Blocks shrink to one task's share of the cell assignments, but below this size a prefix tree is
# not worth building.
_MIN_BLOCK_SETS = 48
_BLOCK_PAIRS_PER_BATCH = 1_000

_BLOCK_PAIR_KEYS = ["cell", "stored_block", "probing_block"]
_LINK_SCHEMA = "node bigint, first_id bigint, root_id bigint, n_links bigint"


class SetCells:
    """Partitions the materialized output of ``shingles.aggregate_profiles`` into cells.

    Tasks emit links as ``node, first_id, root_id, n_links`` rows: a profile's link count within a
    block pair and the minimum id it is connected to there. Individual pairs are never emitted.
    """

    def __init__(
        self, profiles: DataFrame, threshold: Fraction, max_sets: int, max_elements: int
    ):
        self._profiles = profiles
        self._threshold = threshold
        self._tasks = get_parallelism(profiles.sparkSession)
        self._seats = materialize(_seats(profiles, threshold))
        block_size = min(
            max(self._seats.count() // self._tasks, _MIN_BLOCK_SETS), max_sets
        )
        self._block_share = greatest(
            lit(1 / block_size), col("n_shared") / max_elements
        )

    def all_links(self) -> DataFrame:
        """Join all block pairs within each cell, counting every link exactly once."""
        return self._join(self._deal(self._seats, leads=lit(True)))

    def spanning_links(self) -> DataFrame:
        """Return enough links to produce the same connected components as ``all_links``.

        The first pass joins each block with only the first block of its cell. This connects most of
        a large near-duplicate cluster, whose members need no further comparison with each other.
        The second pass joins only the rest of the cell with all blocks, so the cost of such a
        cluster is linear in its size rather than quadratic.
        """
        blocked = self._deal(self._seats, leads=lit(True))
        links = self._join(blocked.withColumn("leading", lit(1)))
        remaining = blocked.filter(col("block") > 0).select(*self._seats.columns)
        if remaining.isEmpty():
            return links

        components = connected_components(links.select("first_id", "root_id")).toDF(
            "first_id", "group"
        )
        labeled = remaining.join(components, "first_id", "left")
        labeled = materialize(
            labeled.withColumn("group", coalesce("group", "first_id"))
        )
        sizes = labeled.groupBy("cell", "group").count()
        largest = sizes.groupBy("cell").agg(max_by("group", "count").alias("largest"))
        assignments = materialize(labeled.join(materialize(largest), "cell"))
        return links.union(
            self._join(self._deal(assignments, leads=col("group") != col("largest")))
        )

    def _deal(self, assignments: DataFrame, leads: Column) -> DataFrame:
        """Hash each cell's rows into blocks, numbering the blocks that match ``leads`` first."""

        def count_blocks(condition: Column) -> Column:
            load = F.sum(when(condition, self._block_share).otherwise(0))
            return least(ceil(load), count_if(condition))

        counts = count_blocks(leads).alias("leading"), count_blocks(~leads).alias(
            "following"
        )
        cells = materialize(
            assignments.groupBy("cell").agg(*counts).filter(col("leading") > 0)
        )
        leading = col("leading")
        following = col("following")
        node_hash = xxhash64("node")
        block = when(leads, pmod(node_hash, leading)).otherwise(
            leading + pmod(node_hash, following)
        )
        block_columns = {"block": block, "blocks": leading + following}
        return assignments.join(cells, "cell").withColumns(block_columns)

    def _join(self, blocked: DataFrame) -> DataFrame:
        """Join every block pair with at least one leading block and materialize the links."""
        threshold = self._threshold

        def join_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            links = (
                _find_local_links(group, threshold)
                for group in iter_sorted_groups(batches, _BLOCK_PAIR_KEYS)
            )
            return map(pa.concat_batches, batched(links, _BLOCK_PAIRS_PER_BATCH))

        sets = self._profiles.select("node", "weight", "n_shingles", "shared")
        fan_out = when(col("block") < col("leading"), col("blocks")).otherwise(
            col("leading")
        )
        return materialize(
            blocked.join(sets.hint("merge"), "node")
            .withColumn("other", explode(sequence(lit(0), fan_out - 1)))
            .withColumn("stored_block", least("block", "other"))
            .withColumn("probing_block", greatest("block", "other"))
            .select(*_BLOCK_PAIR_KEYS, "block", "first_id", "owned", *sets.columns)
            .repartition(self._tasks, *_BLOCK_PAIR_KEYS)
            .sortWithinPartitions(*_BLOCK_PAIR_KEYS)
            .mapInArrow(join_partition, _LINK_SCHEMA)
        )


def _seats(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per profile and cell, with the profile's prefix elements the cell owns."""
    # A similar set lacks at most max_missing of this set's elements, so it must contain at least
    # one of any max_missing + 1.
    missing_numerator = threshold.denominator - threshold.numerator
    max_missing = expr(f"n_shingles * {missing_numerator} div {threshold.denominator}")
    n_unshared = col("n_shingles") - col("n_shared")
    prefix = F.slice("shared", 1, (max_missing - n_unshared + 1).cast("int"))
    prefix_elements = profiles.select(
        "node", "first_id", "n_shared", explode(prefix).alias("element")
    )
    owners = prefix_elements.groupBy("element").agg(
        F.min("node").alias("cell"), F.max("node").alias("last")
    )
    owners = materialize(owners.filter(col("cell") < col("last")).drop("last"))
    assignments = prefix_elements.join(owners, "element").groupBy(
        "cell", "node", "first_id", "n_shared"
    )
    return assignments.agg(collect_list("element").alias("owned"))


def _find_local_links(block_pair: pa.Table, threshold: Fraction) -> pa.RecordBatch:
    ids, weights, sizes, block = (
        block_pair[name].to_numpy()
        for name in ("first_id", "weight", "n_shingles", "block")
    )
    elements = block_pair["shared"].to_numpy()
    build_rows = np.flatnonzero(block == block_pair["stored_block"][0].as_py())
    probe_rows = np.flatnonzero(block == block_pair["probing_block"][0].as_py())
    link_counts = np.zeros(len(ids), np.int64)
    roots = ids.copy()
    if len(build_rows) and len(probe_rows):
        owned = np.concatenate(block_pair["owned"].to_numpy())
        sides = (
            SetBlock(elements[side], sizes[side]) for side in (build_rows, probe_rows)
        )
        for build_index, probe_indices in find_similar_sets(*sides, threshold, owned):
            row = build_rows[build_index]
            matches = probe_rows[probe_indices]
            # Deduplicate pairs: a block joined with itself finds each pair in both directions.
            matches = matches[(matches > row) | (block[matches] != block[row])]
            link_counts[row] += weights[matches].sum()
            link_counts[matches] += weights[row]
            merged = distinct(np.append(roots[matches], roots[row]))
            if len(merged) > 1:
                roots[np.isin(roots, merged)] = merged[0]
    columns = {"node": block_pair["node"].to_numpy(), "first_id": ids, "root_id": roots}
    columns["n_links"] = link_counts
    return pa.record_batch(
        {name: values[link_counts > 0] for name, values in columns.items()}
    )
