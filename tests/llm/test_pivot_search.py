from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from classmill.llm import pivot_search
from classmill.llm.pivot_search import PivotIndex, SearchSettings, quantize
from classmill.llm.pivot_table import (
    PivotTable,
    Vectors,
    select_pivots,
    pivot_distances,
)
from classmill.sources.tables import create_small_dataframe
from tests.llm.brute_force import find_top_k_matches
from tests.support import evaluate, collect_sorted_tuples

SMALL_BLOCK_SETTINGS = SearchSettings(
    pivots=6, sample_size=50, candidate_block=60, query_block=10
)


def make_clustered_vectors(count: int, dim: int = 12) -> np.ndarray:
    rng = np.random.default_rng(17)
    centroids = rng.integers(-250, 250, (20, dim))
    return centroids[rng.integers(0, 20, count)] + rng.integers(-9, 9, (count, dim))


def search(
    spark, queries, candidates, k: int, settings: SearchSettings = SMALL_BLOCK_SETTINGS
) -> list:
    conflicting_columns = dict.fromkeys(
        ["distances", "meeting", "row", "score", "rank"], lit("extra")
    )
    queries_df, candidates_df = (
        create_small_dataframe(
            spark, rows, "vec_id bigint, vector array<bigint>"
        ).withColumns(conflicting_columns)
        for rows in (queries, candidates)
    )
    return collect_sorted_tuples(
        PivotIndex.build(candidates_df, settings).search(queries_df, k)
    )


@pytest.mark.parametrize("chosen", [SearchSettings(), SMALL_BLOCK_SETTINGS])
def test_top_k_results_match_brute_force(spark, chosen):
    vectors = make_clustered_vectors(200).tolist()
    vectors += [vectors[0]] * 100 + [[0] * 12, [1] * 12, [10**5] * 12, [10**8 + 1] * 12]
    rows = list(
        zip(np.random.default_rng(18).permutation(len(vectors)).tolist(), vectors)
    )
    queries = rows[::10] + rows[-2:]
    assert search(spark, queries, rows, 5, chosen) == find_top_k_matches(
        queries, rows, 5
    )


def test_block_size_is_bounded_with_duplicate_candidate_ids(spark, monkeypatch):
    max_block_size = 2 * SMALL_BLOCK_SETTINGS.candidate_block

    def build_bounded_table(candidates: Vectors) -> PivotTable:
        if len(candidates.ids) > max_block_size:
            raise MemoryError("the block is too large")
        return PivotTable(candidates)

    monkeypatch.setattr(pivot_search, "PivotTable", build_bounded_table)
    rows = [
        (min(i, 400), vector)
        for i, vector in enumerate(make_clustered_vectors(600).tolist())
    ]
    assert search(spark, rows[:9], rows, 5) == find_top_k_matches(rows[:9], rows, 5)


def test_pivot_bounds_prune_most_candidates_on_clustered_data():
    vectors = make_clustered_vectors(5_000)
    distances = pivot_distances(vectors, select_pivots(vectors[:500], 32))
    table = PivotTable(Vectors(np.arange(len(vectors)), vectors, distances))
    for query_id in range(20):
        _, scores = table.search(
            vectors[query_id], distances[query_id], 5, without_id=query_id
        )
        assert (
            scores.tolist()
            == sorted(np.delete(vectors @ vectors[query_id], query_id), reverse=True)[
                :5
            ]
        )
    assert table.evaluated < 0.2 * 20 * len(vectors)


def test_handles_nulls_duplicates_and_mismatched_dimensions(spark):
    valid_rows = [
        (1, [2, 1]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, [0, 0, 5] + [1] * 5_000),
    ]
    rows = [*valid_rows, (None, [9, 9]), (5, None)]
    assert search(spark, rows, rows, 9) == find_top_k_matches(
        dict(valid_rows).items(), valid_rows, 9
    )


@pytest.mark.parametrize(
    ("queries", "candidates"), [([], []), ([(1, [1])], []), ([], [(1, [1])])]
)
def test_empty_queries_or_candidates_produce_no_matches(spark, queries, candidates):
    assert search(spark, queries, candidates, 5) == []


def test_quantize_floors_components_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001, 1 / 256], [], None, [1.0, None], [nan], [-inf], [1e30]]
    actual = evaluate(spark, vectors, "array<float>", quantize(col("value")))
    assert actual == [[128, -1, 1], [], *[None] * 5]
