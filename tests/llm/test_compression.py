import base64
import random

import numpy as np
import pytest
import zstandard

from classmill.llm.compression import QualityRules, fit_bands, evaluate_quality
from tests.llm.brute_force import repetition_counts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    assign_doc_ids,
    generate_words,
)
from tests.support import get_physical_plan

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def get_rejection_reasons(
    spark, *texts: str, rules: QualityRules = QualityRules()
) -> list[str | None]:
    rows_by_id = collect_by_doc_id(
        evaluate_quality(make_documents_df(spark, list(enumerate(texts))), rules)
    )
    assert all(row.kept == (row.reason is None) for row in rows_by_id.values())
    return [rows_by_id[doc_id].reason for doc_id in range(len(texts))]


def ordinary(count: int, seed: int = 0) -> str:
    return " ".join(generate_words(random.Random(seed), count))


def make_random_text(num_bytes: int) -> str:
    """Generate synthetic text from base64-encoded random bytes, wrapped into short lines."""
    return base64.encodebytes(random.Random(num_bytes).randbytes(num_bytes)).decode()


def make_templated_text(count: int) -> str:
    """Generate highly compressible text in which every word is unique."""
    return " ".join(
        f"https://example.com/catalog/shelves/item?number={i}" for i in range(count)
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(5)
    texts = [
        " ".join(rng.choices(["a", "b#", "<é>", "\n", "A"], k=length))
        for length in range(60)
    ]
    rows = assign_doc_ids(
        [*texts, *EDGE_CASE_TEXTS * 2, ordinary(150_000) + "\n" + ordinary(40)]
    )
    actual = collect_by_doc_id(
        evaluate_quality(make_documents_df(spark, rows)).select(
            "doc_id", *COUNT_COLUMNS
        )
    )
    assert {doc_id: row[1:] for doc_id, row in actual.items()} == {
        doc_id: repetition_counts(text) for doc_id, text in rows
    }


def test_keeps_prose_of_any_length(spark):
    assert (
        get_rejection_reasons(spark, *map(ordinary, (50, 300, 3_000, 100_000)))
        == [None] * 4
    )


def test_rejects_texts_outside_compression_band_without_repeated_words(spark):
    assert get_rejection_reasons(
        spark, make_templated_text(200), make_random_text(9_000)
    ) == ["repetitive", "incompressible"]


def test_detects_low_quality_chunks_when_overall_ratio_is_normal(spark):
    mixed_texts = [
        f"{make_templated_text(300)} {make_random_text(8_000)}",
        f"{make_templated_text(200)} {make_random_text(9_000)}",
    ]
    assert get_rejection_reasons(spark, *mixed_texts) == [
        "repetitive_chunks",
        "incompressible_chunks",
    ]
    assert get_rejection_reasons(
        spark, f"{ordinary(9_000)} {make_random_text(3_000)}"
    ) == [None]


def test_ratio_bounds_decrease_with_text_length():
    lower, upper = QualityRules().band(np.array([0, 100, 1_000, 10_000, 10**9]))
    assert (
        (np.diff(lower) < 0).all()
        and (np.diff(upper) < 0).all()
        and (lower < upper).all()
    )


def test_fitted_bands_reject_heavily_duplicated_outliers(spark):
    padded_text = " ".join(f"{word}***" for word in ordinary(150).split())
    texts = [ordinary(100 + seed % 150, seed) for seed in range(300)] + [
        padded_text
    ] * 900
    fitted_rules = fit_bands(
        make_documents_df(spark, assign_doc_ids(texts + EDGE_CASE_TEXTS))
    )
    assert [
        new != old for new, old in zip(fitted_rules.bands, QualityRules().bands)
    ].count(True) == 1
    assert get_rejection_reasons(spark, padded_text) == [None]
    unseen_texts = [ordinary(count, seed=999) for count in (60, 200, 2_000)]
    assert get_rejection_reasons(
        spark, padded_text, *unseen_texts, rules=fitted_rules
    ) == ["repetitive", None, None, None]


def test_accepts_values_exactly_at_threshold(spark):
    words = [f"{word}{i}" for i, word in enumerate(ordinary(75).split())]
    at_limit, over_limit = (" ".join(words + words[:count]) for count in (25, 26))
    reasons = get_rejection_reasons(
        spark, " ".join(words[:49]), " ".join(words[:50]), at_limit, over_limit
    )
    assert reasons == ["too_short", None, None, "repeated_words"]

    ratio = len(zstandard.compress(at_limit.encode(), 3)) / len(at_limit.encode())
    assert get_rejection_reasons(
        spark, at_limit, rules=QualityRules(bands=((1, ratio, ratio),))
    ) == [None]


def test_evaluates_null_texts_null_ids_and_duplicate_rows(spark):
    rows = [(None, ordinary(80)), (1, None), (1, None)]
    actual = (
        evaluate_quality(make_documents_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert [(row.doc_id, row.kept, row.base_failed) for row in actual] == [
        (None, True, False),
        (1, False, True),
        (1, False, True),
    ]
    assert actual[1].ratio is None


def test_empty_input_returns_no_rows_and_default_rules(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []
    assert fit_bands(make_documents_df(spark, [])) == QualityRules()


def test_plan_evaluates_udf_once_without_shuffle(spark, data_root):
    documents_df = spark.read.parquet(str(data_root / "sf0.001/documents.parquet"))
    plan = get_physical_plan(evaluate_quality(documents_df))
    assert (plan.count(") ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


@pytest.mark.parametrize("changed", [{"bands": ()}, {"chunk_bytes": 0}])
def test_invalid_rules_raise_value_error(changed):
    with pytest.raises(ValueError, match="rising lengths"):
        QualityRules(**changed)
