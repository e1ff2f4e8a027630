"""Test queries on the sample tables against reference SQL, brute-force results and held-out labels."""

import hashlib
import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from classmill import cli
from classmill.llm import queries, sql
from classmill.llm.tokenizing import DEFAULT_VOCABULARY
from tests.llm import brute_force
from tests.llm.corpora import collect_by_doc_id
from tests.support import (
    assert_same_table,
    append_input_files,
    run_sql,
    read_sample_table,
    collect_sorted_tuples,
)

SQL_BY_QUERY = {
    queries.near_duplicate_classes: sql.NEAR_DUPLICATE_CLASSES,
    queries.quality_verdicts: sql.REPETITION_COUNTS,
    queries.source_mix: sql.SOURCE_SIZES,
    queries.secret_report: sql.PATTERN_SECRET_COUNTS,
    queries.top_inner_products: sql.TOP_INNER_PRODUCTS,
}


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir) -> dict:
    return dict(sorted(read_id_value_pairs(data_dir, "documents", "text")))


@pytest.fixture(scope="module")
def token_ids(texts) -> dict:
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False)
        for text in texts.values()
    )
    return {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }


def read_id_value_pairs(data_dir: str, table: str, column: str) -> list[tuple]:
    return [
        (row["doc_id"], row[column])
        for row in read_sample_table(data_dir, table).to_pylist()
    ]


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(SQL_BY_QUERY[query], data_dir)
    assert_same_table(
        query(spark, data_dir).select(expected.column_names).toArrow(), expected
    )


def test_job_reads_settings_from_cli_args(spark, data_dir, tmp_path):
    options = ["--least-words", "999999", "--result", f"{tmp_path}/verdicts"]
    cli.main(["quality_verdicts", data_dir, *options], queries.JOBS)
    reasons_df = spark.read.parquet(f"{tmp_path}/verdicts").select("reason").distinct()
    assert collect_sorted_tuples(reasons_df) == [("too_short",)]


def test_quality_bands_keep_good_texts_and_reject_bad_texts_missed_by_base_rules(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    keep_flags_by_label = {0: [], 1: []}
    verdicts = collect_by_doc_id(
        queries.quality_verdicts(spark, data_dir).filter("not base_failed")
    )
    for doc_id, label in read_id_value_pairs(data_dir, "labels", "quality"):
        if doc_id in verdicts:
            keep_flags_by_label[label].append(verdicts[doc_id].kept)
    assert np.mean(keep_flags_by_label[1]) >= 0.99
    assert np.mean(keep_flags_by_label[0]) < 0.5


def test_token_file_round_trip_preserves_all_token_ids(spark, data_dir, token_ids):
    offsets = np.cumsum([0, *map(len, token_ids.values())])
    assert collect_sorted_tuples(queries.token_file_round_trip(spark, data_dir)) == [
        (doc_id, offset, len(ids), zlib.crc32(ids))
        for offset, (doc_id, ids) in zip(offsets, token_ids.items())
    ]


def test_batches_contain_all_tokens_with_low_padding_overhead(
    spark, data_dir, token_ids
):
    batches_df = queries.length_bucket_batches(spark, data_dir)
    token_counts = dict(batches_df.groupBy("doc_id").sum("n_tokens").collect())
    assert token_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert batches_df.groupBy().sum("padded_length").first()[0] < 1.1 * sum(
        token_counts.values()
    )


def test_repeated_passage_report_matches_brute_force(spark, data_dir, texts):
    expected = []
    for doc_id, (spans, deduplicated) in brute_force.remove_repeated_spans(
        texts.items(), 100
    ).items():
        bytes_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected.append(
            (
                doc_id,
                bytes_removed + len(deduplicated),
                bytes_removed,
                len(spans),
                digest,
            )
        )
    assert (
        collect_sorted_tuples(queries.repeated_passage_report(spark, data_dir))
        == expected
    )


def test_secret_report_lists_and_hashes_all_pattern_spans(spark, data_dir, texts):
    for doc_id, row in collect_by_doc_id(
        queries.secret_report(spark, data_dir)
    ).items():
        expected_spans = [
            ":".join(map(str, span))
            for span in brute_force.pattern_secrets(texts[doc_id])
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span and "random" not in span
        ] == expected_spans


def test_toxicity_model_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_dir, tmp_path
):
    scores_by_id = collect_by_doc_id(queries.toxicity_scores(spark, data_dir))
    assert all(
        row.held_out == (assign_fold(doc_id, 5) == 0)
        for doc_id, row in scores_by_id.items()
    )
    labels = dict(read_id_value_pairs(data_dir, "labels", "toxic"))
    is_correct = [
        scores_by_id[doc_id].predicted == toxic
        for doc_id, toxic in labels.items()
        if scores_by_id[doc_id].held_out
    ]
    assert np.mean(is_correct) >= 0.95

    append_input_files(tmp_path, "documents", read_sample_table(data_dir, "documents"))
    train_mask = [not scores_by_id[doc_id].held_out for doc_id in labels]
    append_input_files(
        tmp_path, "labels", read_sample_table(data_dir, "labels").filter(train_mask)
    )
    assert (
        collect_by_doc_id(queries.toxicity_scores(spark, str(tmp_path))) == scores_by_id
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, data_dir, texts
):
    scores_by_id = collect_by_doc_id(queries.language_model_scores(spark, data_dir))
    expected = brute_force.unigram_scores(
        texts.items(), lambda doc_id: assign_fold(doc_id, 7) != 2
    )
    for doc_id, row in scores_by_id.items():
        assert row.held_out == (assign_fold(doc_id, 7) == 2)
        assert row[2:6] == pytest.approx(expected[doc_id], rel=1e-12)
    assert (
        sum(row.score - row.base_score for row in scores_by_id.values() if row.held_out)
        > 0
    )
