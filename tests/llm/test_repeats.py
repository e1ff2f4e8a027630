import random
from itertools import pairwise
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from classmill.llm import repeats, tally
from classmill.llm.bwt import StringIndex
from classmill.llm.repeats import RepeatSettings, remove_repeats
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_near_duplicate,
    assign_doc_ids,
    generate_words,
)

small_alphabet_bytes = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=40).map(bytes)


def make_repetitive_corpus() -> list[tuple]:
    rng = random.Random(3)
    passage = generate_words(rng, 50)
    line = generate_words(rng, 10)
    original = generate_words(rng, 400)
    texts = [
        generate_words(rng, 20) + passage + generate_words(rng, rng.randint(0, 20))
        for _ in range(40)
    ]
    texts += [
        generate_words(rng, 20) + line + generate_words(rng, 20) for _ in range(60)
    ]
    texts += [original] * 10 + [
        make_near_duplicate(rng, original, 8) for _ in range(10)
    ]
    texts += [["ha"] * 900, line * 30, generate_words(rng, 30_000) + passage]
    return assign_doc_ids([" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2)


def collect_dedup_results(df) -> dict:
    rows = collect_by_doc_id(df).items()
    return {
        doc_id: ([tuple(span) for span in row.removed], bytes(row.kept))
        for doc_id, row in rows
    }


@settings(deadline=None)
@given(st.lists(small_alphabet_bytes, min_size=1, max_size=6), st.integers(1, 12))
def test_suffix_array_and_capped_lcp_array_match_brute_force(strings, limit):
    index = StringIndex(strings)
    suffixes = [
        string[start:] for string in strings for start in range(len(string) + 1)
    ]
    assert index.suffixes.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
    expected = [
        min(len(commonprefix(pair)), limit) for pair in pairwise(sorted(suffixes))
    ]
    assert index.common_prefixes(limit).tolist() == [0, *expected]


@pytest.mark.parametrize(
    "chosen",
    [RepeatSettings(), RepeatSettings(index_bytes=6_000), RepeatSettings(min_length=7)],
)
def test_removed_spans_match_brute_force(spark, no_broadcast, chosen):
    rows = make_repetitive_corpus()
    actual = collect_dedup_results(
        remove_repeats(make_documents_df(spark, rows), chosen)
    )
    assert actual == remove_repeated_spans(rows, chosen.min_length)


def test_duplicate_span_must_reach_min_length_within_one_document(spark):
    text = "".join(f"{number:03d}," for number in range(50))
    rows = [(1, text[:120]), (2, text[120:]), (3, text[21:]), (4, f"<{text[:100]}>")]
    actual = collect_dedup_results(remove_repeats(make_documents_df(spark, rows)))
    assert [actual[doc_id][0] for doc_id in (1, 2, 3, 4)] == [[], [], [], [(1, 101)]]
    assert actual[4][1] == b"<>"


def test_duplicate_rows_count_as_one_document_and_null_id_rows_are_unchanged(spark):
    text = " ".join(generate_words(random.Random(4), 80))
    rows = [(None, text), *[(1, text)] * 40, (2, text), (2, text)]
    result_df = remove_repeats(
        make_documents_df(spark, rows), RepeatSettings(index_bytes=4_000)
    )
    actual = [
        (row.doc_id, bytes(row.kept).decode())
        for row in result_df.orderBy("doc_id").collect()
    ]
    assert actual == [*rows[:41], (2, ""), (2, "")]


@pytest.fixture
def small_index(monkeypatch) -> RepeatSettings:
    """Return settings with a small index size and patch StringIndex to raise above twice that size."""
    repeat_settings = RepeatSettings(index_bytes=8_000)

    def build_bounded_index(strings: list[bytes]) -> StringIndex:
        if sum(map(len, strings)) > 2 * repeat_settings.index_bytes:
            raise MemoryError("the index is too large")
        return StringIndex(strings)

    monkeypatch.setattr(repeats, "StringIndex", build_bounded_index)
    return repeat_settings


@pytest.mark.parametrize("shard_bytes", [64_000, tally.SHARD_BYTES])
def test_index_size_is_bounded_with_heavily_duplicated_row(
    spark, monkeypatch, small_index, shard_bytes
):
    monkeypatch.setattr(tally, "SHARD_BYTES", shard_bytes)
    rng = random.Random(5)
    passage = generate_words(rng, 40)
    rows = [
        (doc_id, " ".join(generate_words(rng, 60) + passage * (doc_id < 5)))
        for doc_id in range(100)
    ]
    result_df = remove_repeats(
        make_documents_df(spark, rows + [rows[3]] * 600), small_index
    )
    assert result_df.count() == 700
    assert collect_dedup_results(result_df.distinct()) == remove_repeated_spans(
        rows, small_index.min_length
    )


def test_index_size_is_bounded_when_many_texts_share_a_doc_id(spark, small_index):
    passage = " ".join(generate_words(random.Random(6), 40))
    rows = [(1, f"{passage} {i:03d}") for i in range(900)]
    actual = remove_repeats(make_documents_df(spark, rows), small_index).collect()
    assert (len(actual), sum(passage.encode() in row.kept for row in actual)) == (
        900,
        1,
    )


def test_empty_input_produces_empty_output(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
