"""Exact top-k inner product search over a materialized table of pivot distances.

Queries and candidates are each hash-partitioned into blocks of bounded size, and every pair of a
query block and a candidate block is searched in one task. Neither side is broadcast or collected,
and only each block's top k results per query are merged.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from classmill.llm.corpus import sample_by_hash, materialize
from classmill.llm.pivot_table import (
    PivotTable,
    Vectors,
    select_pivots,
    pivot_distances,
)
from classmill.operators.ordering import top_n_per_group
from classmill.session import get_parallelism

# Below this squared norm, the inner product of two vectors cannot overflow 64 bits.
_MAX_SQUARED_NORM = float(1 << 62)
_BLOCK_PAIRS_PER_TASK = 8

_INDEX_SCHEMA = "vec_id bigint, vector array<bigint>, distances array<float>"
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class SearchSettings:
    """Settings for selecting ``pivots`` pivots from a hash-based sample of ``sample_size`` vectors.

    A task holds about ``candidate_block`` candidates and ``query_block`` queries at a time. None of
    these settings affects the result.
    """

    pivots: int = 32
    sample_size: int = 2_048
    candidate_block: int = 8_192
    query_block: int = 4_096


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Quantize each component of an embedding to ``floor(scale * x)``.

    Returns null if the vector is null, if any component is null or not finite, or if the norm is
    large enough that a score could overflow 64 bits.
    """
    scaled = transform(embedding, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return when(squared_norm < _MAX_SQUARED_NORM, transform(scaled, lambda x: floor(x)))


@dataclass(frozen=True)
class PivotIndex:
    """A set of pivots and a materialized table of all vectors with their pivot distances."""

    pivots: np.ndarray
    table: DataFrame
    settings: SearchSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: SearchSettings = SearchSettings()
    ) -> Self:
        """Index all rows with a non-null ``vec_id`` and ``vector``; see ``quantize``."""
        valid_vectors = materialize(_filter_valid_vectors(vectors))
        sample = sample_by_hash(valid_vectors, "vec_id", settings.sample_size).toArrow()
        pivots = select_pivots(_to_matrix(sample["vector"].to_numpy()), settings.pivots)
        return cls(pivots, _index_vectors(valid_vectors, pivots), settings)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for the top ``k`` inner products of each query.

        Queries have columns ``vec_id, vector`` and never match a row with their own id. Ties are
        broken by the smaller id, and all candidates are returned if there are fewer than ``k``.
        Rows with a null id or vector are skipped; shorter vectors, including empty ones, are
        zero-padded. Duplicate candidates are ranked separately, while queries are deduplicated by
        id, keeping the minimum vector. Empty input returns no rows; other columns are ignored.
        """
        if k < 1:
            raise ValueError("k must be positive")
        query_df = (
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )
        query_df = _index_vectors(query_df, self.pivots)
        grid_rows = max(1, math.ceil(query_df.count() / self.settings.query_block))
        grid_cols = max(
            1, math.ceil(self.table.count() / self.settings.candidate_block)
        )
        min_tasks = min(get_parallelism(queries.sparkSession), grid_rows * grid_cols)
        n_tasks = max(min_tasks, grid_rows * grid_cols // _BLOCK_PAIRS_PER_TASK)

        def group_by_pair(
            df: DataFrame, axis: str, n_blocks: int, other_axis: str, n_other: int
        ):
            grid = df.withColumn(axis, pmod("draw", lit(n_blocks)))
            grid = grid.withColumn(
                other_axis, explode(sequence(lit(0), lit(n_other - 1)))
            )
            pair_id = (
                (col("row") * grid_cols + col("column")).cast("int").alias("meeting")
            )
            keyed = grid.select("vec_id", "vector", "distances", pair_id)
            return keyed.repartitionById(n_tasks, "meeting").groupBy("meeting")

        query_groups = group_by_pair(query_df, "row", grid_rows, "column", grid_cols)
        index_groups = group_by_pair(self.table, "column", grid_cols, "row", grid_rows)
        hits = query_groups.cogroup(index_groups).applyInArrow(
            lambda a, b: _search_block(a, b, k), _RESULT_SCHEMA
        )
        top_k = top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
        return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    return typed.dropna()


def _to_matrix(vectors: Sequence[Sequence[int]], width: int = 0) -> np.ndarray:
    matrix = np.zeros((len(vectors), max([width, *map(len, vectors)])), np.int64)
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector
    return matrix


def _index_vectors(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Materialize vectors with pivot distances and a ``draw`` salt that spreads duplicate ids."""

    def add_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _to_matrix(
                batch["vector"].to_numpy(zero_copy_only=False), pivots.shape[1]
            )
            distances = list(
                pivot_distances(values, _to_matrix(pivots, values.shape[1]))
            )
            yield batch.append_column(
                "distances", pa.array(distances, pa.list_(pa.float32()))
            )

    salt = xxhash64(monotonically_increasing_id())
    return materialize(
        vectors.mapInArrow(add_distances, _INDEX_SCHEMA).withColumn("draw", salt)
    )


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    hits = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(candidates):
        combined = pa.concat_tables([queries, candidates], promote_options="default")
        ids = combined["vec_id"].to_numpy()
        values = _to_matrix(combined["vector"].to_numpy())
        distances = np.stack(combined["distances"].to_numpy())
        n_queries = len(queries)
        table = PivotTable(
            Vectors(ids[n_queries:], values[n_queries:], distances[n_queries:])
        )
        for i in range(n_queries):
            top_ids, scores = table.search(
                values[i], distances[i], k, without_id=ids[i]
            )
            hits.append(np.stack([np.full(len(top_ids), ids[i]), top_ids, scores]))
    return pa.table(list(np.concatenate(hits, axis=1)), ["query_id", "vec_id", "score"])
