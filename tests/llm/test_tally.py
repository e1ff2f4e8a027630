import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from classmill.llm import tally
from classmill.llm.arrays import mix64
from classmill.llm.tally import CorpusTally, KeySpec, Tally
from tests.llm.corpora import make_documents_df
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("exact", [True, False])
@pytest.mark.parametrize("receivers", [3, 4_096], ids=["through relays", "directly"])
def test_each_shard_receives_global_counts_for_its_keys(
    spark, monkeypatch, exact, receivers
):
    def count_keys(shard: pa.Table) -> Tally:
        numbers = [text.split() for text in shard["text"].to_pylist()]
        doc_ids = np.repeat(shard["doc_id"].to_numpy(), list(map(len, numbers)))
        return Tally.of(mix64(np.array(sum(numbers, []), np.uint64)), marks=doc_ids)

    def lookup_totals(shard: pa.Table, totals) -> pa.Table:
        numbers = np.array(" ".join(shard["text"].to_pylist()).split(), np.int64)
        _, counts, min_doc_ids = totals.of(mix64(numbers.view(np.uint64)))
        return pa.table(
            {"number": numbers, "total": counts, "first": min_doc_ids.astype(np.int64)}
        )

    monkeypatch.setattr(tally, "SHARD_BYTES", 500)
    monkeypatch.setattr(tally, "_KEYS_PER_BUCKET", 100)
    monkeypatch.setattr(tally, "_MOST_RECEIVERS", receivers)
    rng = random.Random(19)
    keys_by_doc = [
        [0, *rng.choices(range(900), k=rng.randrange(9))] for _ in range(300)
    ] + [[]]
    documents_df = make_documents_df(
        spark,
        [(doc_id, " ".join(map(str, keys))) for doc_id, keys in enumerate(keys_by_doc)],
    )
    corpus_tally = CorpusTally(
        documents_df.select("doc_id", "text"), KeySpec(count_keys, 4, exact)
    )

    key_counts = Counter(key for keys in keys_by_doc for key in keys)
    first_doc_ids = {
        key: doc_id
        for doc_id, keys in reversed(list(enumerate(keys_by_doc)))
        for key in keys
    }
    duplicate_stats = {
        key: (total, first_doc_ids[key])
        for key, total in key_counts.items()
        if total > 1
    }
    result_df = corpus_tally.apply(
        lookup_totals, "number bigint, total bigint, first bigint"
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (key, *duplicate_stats.get(key, (0, 0))) for key in key_counts.elements()
    )
    assert collect_sorted_tuples(corpus_tally.counts().select("count")) == sorted(
        stats[:1] for stats in duplicate_stats.values()
    )


def test_heavily_duplicated_row_is_spread_across_shards_and_fully_counted(
    spark, monkeypatch
):
    def count_keys(shard: pa.Table) -> Tally:
        return Tally.of(mix64(np.array(shard["text"].to_pylist(), np.uint64)))

    def lookup_totals(shard: pa.Table, totals) -> pa.Table:
        counts = totals.of(count_keys(shard).keys).counts
        return pa.table(
            {"total": counts, "shard_rows": np.full(len(shard), len(shard))}
        )

    monkeypatch.setattr(tally, "SHARD_BYTES", 1_000)
    rows = [(doc_id, str(doc_id)) for doc_id in range(1, 1_000)] + [(None, "0")] * 500
    corpus_tally = CorpusTally(
        make_documents_df(spark, rows).select("doc_id", "text"), KeySpec(count_keys, 4)
    )
    actual = corpus_tally.apply(
        lookup_totals, "total bigint, shard_rows bigint"
    ).collect()
    assert Counter(row.total for row in actual) == {0: 999, 500: 500}
    assert max(row.shard_rows for row in actual) < 100
