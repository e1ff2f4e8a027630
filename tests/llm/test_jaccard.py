import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from classmill.llm.components import connected_components
from classmill.llm.corpus import materialize
from classmill.llm.jaccard import JoinSettings, drop_near_duplicates, jaccard_join
from classmill.llm.prefix_tree import SetBlock, find_similar_sets
from classmill.llm.set_cells import SetCells
from classmill.llm.shingles import build_ordered_sets, aggregate_profiles
from classmill.sources.tables import create_small_dataframe
from tests.llm.brute_force import find_connected_components, cluster_by_jaccard
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_near_duplicate,
    assign_doc_ids,
    generate_words,
)


def make_near_duplicate_corpus() -> list[tuple]:
    rng = random.Random(1)
    shared_passage = generate_words(rng, 60)
    texts = [
        generate_words(rng, rng.randint(1, 40)) + shared_passage for _ in range(30)
    ]
    for size in (12, 60, 200):
        original = generate_words(rng, size)
        texts += [original] * 3 + [
            make_near_duplicate(rng, original, rng.randint(1, 4)) for _ in range(25)
        ]
    revision = generate_words(rng, 100)
    for _ in range(20):
        texts.append(revision := make_near_duplicate(rng, revision, 2))
    long_doc = generate_words(rng, 60_000)
    texts += [
        long_doc,
        make_near_duplicate(rng, long_doc, 300),
        long_doc[:30_000] + generate_words(rng, 30_000),
    ]
    return assign_doc_ids([" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2)


def collect_clusters(df) -> dict:
    return {doc_id: tuple(row)[1:] for doc_id, row in collect_by_doc_id(df).items()}


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)), min_size=1
    ),
    st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(1)]),
)
def test_prefix_tree_finds_similar_pairs_whose_first_common_element_is_owned(
    samples, threshold
):
    sets = [elements for elements, _ in samples]
    sizes = np.array(
        [len(elements) + num_unshared for elements, num_unshared in samples]
    )
    block = SetBlock([np.array(sorted(elements)) for elements in sets], sizes)
    owned_elements = [element for element in set.union(*sets) if element % 3]
    actual = find_similar_sets(block, block, threshold, np.array(owned_elements, int))
    assert {(i, j) for i, matches in actual for j in matches} == {
        (i, j)
        for i, left in enumerate(sets)
        for j, right in enumerate(sets)
        if len(left & right) >= threshold * int(sizes[i] + sizes[j] - len(left & right))
        and min(left & right) in owned_elements
    }


@pytest.mark.parametrize(
    "chosen",
    [JoinSettings(), JoinSettings(block_sets=4), JoinSettings(ngram=2, threshold=0.5)],
)
def test_clusters_and_link_counts_match_reference_implementation(
    spark, no_broadcast, chosen
):
    rows = make_near_duplicate_corpus()
    expected = cluster_by_jaccard(rows, chosen.ngram, chosen.ratio)
    assert (
        collect_clusters(jaccard_join(make_documents_df(spark, rows), chosen))
        == expected
    )


def test_clusters_large_near_duplicate_group_without_comparing_all_blocks(spark):
    rng = random.Random(5)
    original = generate_words(rng, 300)
    near_duplicates = [make_near_duplicate(rng, original, 2) for _ in range(400)]
    outliers = [make_near_duplicate(rng, near_duplicates[i], 6) for i in range(20)]
    rows = assign_doc_ids([" ".join(words) for words in near_duplicates + outliers])
    join_settings = JoinSettings(block_sets=20)
    clusters_df = jaccard_join(
        make_documents_df(spark, rows), join_settings, count_links=False
    )
    assert collect_clusters(clusters_df) == {
        doc_id: stats[:2] for doc_id, stats in cluster_by_jaccard(rows).items()
    }

    profiles_df = materialize(
        aggregate_profiles(
            build_ordered_sets(make_documents_df(spark, rows), 5, join_settings.ratio)
        )
    )
    links_df = SetCells(
        profiles_df, join_settings.ratio, 20, join_settings.block_shingles
    ).spanning_links()
    assert links_df.groupBy().sum("n_links").first()[0] < len(near_duplicates) ** 2 / 4


def test_similarity_threshold_is_inclusive(spark):
    first, second = ([f"{letter}{i}" for i in range(104)] for letter in "ab")
    texts = [first, first[:84], second, second[:83]]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    actual = collect_clusters(jaccard_join(make_documents_df(spark, rows)))
    assert actual == {0: (100, 0, 1), 1: (80, 0, 1), 2: (100, 2, 0), 3: (79, 3, 0)}


def test_matches_duplicate_rows_but_not_null_ids(spark):
    rows = [
        (4, "same old words"),
        (4, "same old words"),
        (None, "same old words"),
        (9, "other"),
    ]
    actual = jaccard_join(make_documents_df(spark, rows)).orderBy("doc_id").collect()
    assert actual == [(None, 1, None, 0), (4, 1, 4, 1), (4, 1, 4, 1), (9, 1, 9, 0)]


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    rows = make_near_duplicate_corpus()
    documents_df = make_documents_df(
        spark, [*rows, *rows[:40], (None, "a"), (None, "a")]
    )
    deduplicated_df = drop_near_duplicates(documents_df, JoinSettings(block_sets=4))
    assert deduplicated_df.columns == documents_df.columns
    expected_ids = sorted(
        {component for _, component, _ in cluster_by_jaccard(rows).values()}
    )
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        None,
        *expected_ids,
    ]


def test_empty_input_returns_no_clusters(spark):
    assert jaccard_join(make_documents_df(spark, [])).collect() == []


def test_connected_components_handles_long_chain_and_star_graph(spark):
    chain = random.Random(2).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 700)), (5, 5)]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert dict(components_df.collect()) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
