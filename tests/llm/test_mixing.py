import random
import re
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import array, col, get, lit

from classmill.llm.mixing import MixSettings, apply_mix, mix_sources
from tests.llm.brute_force import compute_mix_targets, split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_words,
)
from tests.support import (
    get_max_partition_size,
    get_physical_plan,
    collect_sorted_tuples,
)

# Document count per source, in code point order. UTF-16 order would swap the last two non-null names.
SOURCES = {
    "": 2,
    "B": 30,
    "a": 300,
    "b": 3,
    "wordless": 0,
    "～": 40,
    "😀": 25,
    None: 12,
}


def make_source_rows() -> list[tuple]:
    rng = random.Random(6)
    sources = [source for source, count in SOURCES.items() for _ in range(count)]
    rows = [
        (" ".join(generate_words(rng, rng.randint(1, 60))), source)
        for source in sources
    ]
    rows += [(text, "B") for text in EDGE_CASE_TEXTS] + [
        (None, "wordless"),
        ("long " * 20_000, "a"),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def make_source_df(spark, rows):
    return make_documents_df(spark, rows, ", source string")


def sum_by_source(pairs) -> Counter:
    totals = Counter()
    for source, amount in pairs:
        totals[source] += amount
    return totals


@pytest.mark.usefixtures("many_slices", "no_broadcast")
@pytest.mark.parametrize(
    "chosen",
    [
        MixSettings(),
        MixSettings({"a": 1, None: 3, "absent": 9}, 0.5),
        MixSettings(budget=4),
    ],
)
def test_each_source_meets_target_with_full_epochs_and_one_partial_epoch(spark, chosen):
    rows = make_source_rows()
    source_sizes = sum_by_source(
        (source, len(split_words(text))) for _, text, source in rows
    )
    has_named_weights = isinstance(chosen.weights, dict)
    weights = Counter(
        chosen.weights
        if has_named_weights
        else dict(zip(SOURCES, cycle(chosen.weights)))
    )
    targets = compute_mix_targets(
        source_sizes, weights, chosen.budget * source_sizes.total()
    )

    mix_by_id = collect_by_doc_id(mix_sources(make_source_df(spark, rows), chosen))
    for doc_id, text, source in rows:
        row, full_epochs = mix_by_id[doc_id], round(targets[source]) // max(
            source_sizes[source], 1
        )
        assert (row.size, row.source_size) == (
            len(split_words(text)),
            source_sizes[source],
        )
        assert row.target == pytest.approx(targets[source])
        assert full_epochs * row.size <= row.taken <= min(full_epochs + 1, 3) * row.size
    sampled_sizes = sum_by_source((row.source, row.taken) for row in mix_by_id.values())
    assert sampled_sizes == pytest.approx(targets, abs=0.5)
    truncated_counts = Counter(
        row.source for row in mix_by_id.values() if row.taken % max(row.size, 1)
    )
    assert set(truncated_counts.values()) <= {1}


def test_mix_depends_on_seed_but_not_partitioning(spark, many_slices):
    documents_df = make_source_df(spark, make_source_rows())
    baseline = collect_sorted_tuples(mix_sources(documents_df, MixSettings(budget=0.2)))
    assert (
        collect_sorted_tuples(
            mix_sources(documents_df.repartition(7, "text"), MixSettings(budget=0.2))
        )
        == baseline
    )
    assert (
        collect_sorted_tuples(
            mix_sources(documents_df, MixSettings(budget=0.2, seed=11))
        )
        != baseline
    )


def test_sampling_is_weighted_by_quality(spark):
    documents_df = make_source_df(
        spark, [(doc_id, "word", "only") for doc_id in range(12_000)]
    )
    quality = get(
        array(*map(lit, (1.0, 4.0, 0.0, None))), (col("doc_id") % 4).cast("int")
    )
    mix_df = mix_sources(documents_df, MixSettings(budget=0.1), quality)
    sampling_rates = dict(mix_df.groupBy("quality").avg("taken").collect())
    assert sampling_rates[0.0] == sampling_rates[None] == 0
    assert 1 - sampling_rates[4.0] == pytest.approx(
        (1 - sampling_rates[1.0]) ** 4, abs=0.05
    )


def test_skewed_source_is_spread_across_partitions_without_python_udfs(
    spark, many_slices
):
    rows = [(doc_id, "a b", "hot" if doc_id % 9 else "") for doc_id in range(4_000)]
    mix_df = mix_sources(make_source_df(spark, rows))
    assert get_max_partition_size(mix_df) < 1_000
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(mix_df))


def test_apply_mix_replicates_whole_documents_and_preserves_columns(spark):
    documents_df = make_source_df(spark, make_source_rows())
    mix_df = mix_sources(documents_df, MixSettings(cut_last=False))
    sampled_df = apply_mix(documents_df, mix_df)
    assert sampled_df.columns == documents_df.columns
    assert set(sampled_df.collect()) <= set(documents_df.collect())
    word_counts = sum_by_source(
        (row.doc_id, len(split_words(row.text))) for row in sampled_df.collect()
    )
    assert word_counts == Counter({row.doc_id: row.taken for row in mix_df.collect()})


def test_duplicate_rows_and_null_ids_are_counted_individually(spark):
    documents_df = make_source_df(
        spark, [(None, "a b", "s")] * 6 + [(1, "a b", "t")] * 6
    )
    mix_df = mix_sources(documents_df, MixSettings({"s": 1, "t": 5}))
    assert collect_sorted_tuples(mix_df.select("doc_id", "taken")) == [
        *[(None, 0)] * 4,
        *[(None, 2)] * 2,
        *[(1, 2)] * 2,
        *[(1, 4)] * 4,
    ]
    assert Counter(row.doc_id for row in apply_mix(documents_df, mix_df).collect()) == {
        None: 2,
        1: 10,
    }


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_without_words_produces_empty_mix(spark, rows):
    documents_df = make_source_df(spark, rows)
    mix_df = mix_sources(documents_df)
    assert collect_sorted_tuples(mix_df.select("target", "taken")) == [(0.0, 0)] * len(
        rows
    )
    assert apply_mix(documents_df, mix_df).collect() == []
