import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from classmill.llm.packing import (
    PackingSettings,
    fill_batches,
    optimal_boundaries,
    pack_batches,
)
from classmill.sources.tables import create_small_dataframe
from tests.llm.brute_force import count_padded_tokens
from tests.llm.corpora import make_documents_df
from tests.support import get_max_partition_size, collect_sorted_tuples

SMALL_BATCH_SETTINGS = PackingSettings(max_length=64, buckets=4, batch_tokens=200)


def run_packing(spark, lengths: list[tuple], num_partitions: int = 3):
    rows = [(doc_id, None, length) for doc_id, length in lengths]
    documents_df = make_documents_df(spark, rows, ", tokens int").repartition(
        num_partitions
    )
    return pack_batches(documents_df, col("tokens"), SMALL_BATCH_SETTINGS)


def make_edge_case_lengths() -> list[tuple]:
    rng = random.Random(7)
    lengths = [(doc_id, int(rng.lognormvariate(3, 1))) for doc_id in range(400)]
    return [
        *lengths,
        *lengths[:9],
        (None, 5),
        (None, 5),
        (500, None),
        (501, -3),
        (502, 20_000),
    ]


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 9), max_size=10),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, num_buckets):
    actual = optimal_boundaries(histogram, num_buckets)
    candidates = combinations(sorted(histogram), min(num_buckets, len(histogram)))
    valid_candidates = (
        bounds for bounds in candidates if not histogram or bounds[-1] == max(histogram)
    )
    assert len(actual) <= num_buckets
    assert count_padded_tokens(histogram, actual) == min(
        count_padded_tokens(histogram, bounds) for bounds in valid_candidates
    )


def test_each_token_is_in_exactly_one_sequence(spark, many_slices):
    lengths = make_edge_case_lengths()
    actual = run_packing(spark, lengths).select("doc_id", "start", "n_tokens").collect()
    assert Counter(actual) == Counter(
        (doc_id, start, min(length - start, 64))
        for doc_id, length in lengths
        for start in range(0, length or 0, 64)
    )


def test_batches_are_filled_up_to_token_budget_from_a_single_bucket(spark, many_slices):
    rows = run_packing(spark, make_edge_case_lengths()).collect()
    bounds = optimal_boundaries(
        Counter(row.n_tokens for row in rows), SMALL_BATCH_SETTINGS.buckets
    )
    batches = defaultdict(list)
    partial_batch_counts = Counter()
    for row in rows:
        assert (
            row.padded_length
            == bounds[row.bucket]
            == count_padded_tokens({row.n_tokens: 1}, bounds)
        )
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    for batch_rows in batches.values():
        (padded_length,) = {row.padded_length for row in batch_rows}
        assert sorted(row.slot for row in batch_rows) == list(range(len(batch_rows)))
        assert len(batch_rows) * padded_length <= SMALL_BATCH_SETTINGS.batch_tokens
        partial_batch_counts[padded_length] += (
            len(batch_rows) + 1
        ) * padded_length <= SMALL_BATCH_SETTINGS.batch_tokens
    assert max(partial_batch_counts.values()) <= 1


def test_fill_batches_places_each_padded_sequence_in_its_slot(spark):
    lengths = {doc_id: 1 + 37 * doc_id % 150 for doc_id in range(40)}
    ids_by_doc = {
        doc_id: np.arange(length, dtype="<u4") + 1_000 * doc_id
        for doc_id, length in lengths.items()
    }
    rows = ((doc_id, ids.tobytes()) for doc_id, ids in ids_by_doc.items())
    sequences_df = run_packing(spark, [*lengths.items(), (1, lengths[1]), (None, 9)])
    batches_df = fill_batches(
        sequences_df,
        create_small_dataframe(spark, rows, "doc_id bigint, ids binary"),
        70_000,
    )
    batches = {row.batch_id: row for row in batches_df.collect()}
    for row in sequences_df.collect():
        ids, batch = (
            list(ids_by_doc.get(row.doc_id, [])[row.start :][:64]),
            batches[row.batch_id],
        )
        padding = [70_000] * (row.padded_length - len(ids))
        assert batch.lengths[row.slot] == len(ids)
        assert np.frombuffer(batch.ids[row.slot], "<u4").tolist() == ids + padding


def test_batches_are_independent_of_partitioning(spark, many_slices):
    assert collect_sorted_tuples(
        run_packing(spark, make_edge_case_lengths(), 1)
    ) == collect_sorted_tuples(run_packing(spark, make_edge_case_lengths()[::-1], 7))


def test_skewed_bucket_is_spread_across_partitions(spark, many_slices):
    assert (
        get_max_partition_size(
            run_packing(spark, [(doc_id, 10) for doc_id in range(4_000)])
        )
        < 1_000
    )


def test_empty_input_produces_no_batches(spark):
    assert run_packing(spark, []).collect() == []


def test_rejects_batch_tokens_below_max_length():
    with pytest.raises(ValueError, match="longest sequence"):
        PackingSettings(max_length=100, batch_tokens=99)
