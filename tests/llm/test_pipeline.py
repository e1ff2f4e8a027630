"""Test each pipeline stage's output against its input. Rows added to the sample are synthetic."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from classmill.llm.corpus import materialize, read_corpus_table
from classmill.llm.secret_scan import REDACTION_MARKER
from tests.llm.brute_force import cluster_by_jaccard, pattern_secrets, split_words
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS
from tests.support import (
    append_input_files,
    simulate_executor_loss,
    read_sample_table,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory) -> str:
    """Write the sample data with edge-case texts, nulls, duplicates and conflicting column names."""
    sample = read_sample_table(data_root / "sf0.01", "documents")
    input_dir = tmp_path_factory.mktemp("in")
    texts = [*EDGE_CASE_TEXTS, "my token = 0123456789abcdefXYZ", "endless " * 100_000]
    extra_rows = [{"doc_id": -1 - i, "text": text} for i, text in enumerate(texts)]
    edge_cases = pa.Table.from_pylist(
        [*extra_rows, {"text": "a row without an id"}, {}], sample.schema
    )
    documents = pa.concat_tables([sample, sample[:30], edge_cases])
    for name in CONFLICTING_COLUMN_NAMES:
        documents = documents.append_column(name, pa.repeat("extra", len(documents)))
    append_input_files(
        input_dir, "labels", read_sample_table(data_root / "sf0.01", "labels")
    )
    return append_input_files(input_dir, "documents", documents, files=3)


@pytest.fixture(scope="module")
def tables(spark, data_dir) -> dict:
    """Return the input and stage outputs, simulating executor loss before materializing each output."""
    results = {"input": (df := read_corpus_table(spark, data_dir, "documents"))}
    for name, stage in corpus_pipeline.STAGES:
        stage_df = stage(spark, df, data_dir)
        simulate_executor_loss(spark)
        results[name] = df = materialize(stage_df)
    return results


def collect_texts(df) -> dict:
    return dict(df.dropna(subset="doc_id").select("doc_id", "text").collect())


def test_all_stages_except_last_preserve_schema(tables):
    *document_dfs, _ = tables.values()
    assert all(df.dtypes == document_dfs[0].dtypes for df in document_dfs)


def test_toxicity_stage_drops_toxic_and_keeps_clean_documents(tables, data_dir):
    retained_texts = collect_texts(tables["toxicity"])
    labels = read_sample_table(data_dir, "labels").to_pylist()
    num_correct = sum(
        (row["doc_id"] in retained_texts) != row["toxic"] for row in labels
    )
    assert num_correct >= 0.97 * len(labels)


def test_deduplication_keeps_first_document_per_cluster(tables):
    input_texts = collect_texts(tables["toxicity"])
    representative_ids = {
        component
        for _, component, _ in cluster_by_jaccard(input_texts.items()).values()
    }
    assert len(representative_ids) < len(input_texts)
    retained_ids = [
        doc_id
        for (doc_id,) in collect_sorted_tuples(
            tables["near_duplicates"].select("doc_id")
        )
    ]
    assert retained_ids == [None, None, *sorted(representative_ids)]


def test_redacts_secrets_without_dropping_documents(tables):
    input_texts = collect_texts(tables["near_duplicates"])
    output_texts = collect_texts(tables["secrets"])
    assert tables["secrets"].count() == tables["near_duplicates"].count()
    assert any(map(pattern_secrets, input_texts.values()))
    assert not any(map(pattern_secrets, output_texts.values()))
    assert all(
        text == input_texts[doc_id] or REDACTION_MARKER in text
        for doc_id, text in output_texts.items()
    )


def test_mixing_resamples_documents_and_preserves_total_word_count(tables):
    input_rows, output_rows = (tables[name].collect() for name in ("secrets", "mixing"))
    max_word_count = max(len(split_words(row.text)) for row in input_rows)
    word_totals = [
        sum(len(split_words(row.text)) for row in rows)
        for rows in (input_rows, output_rows)
    ]
    assert word_totals[1] == pytest.approx(word_totals[0], abs=max_word_count / 2)
    assert set(output_rows) < set(input_rows)
    assert set(Counter(output_rows).values()) == {1, 2, 3}


def test_packs_every_sampled_row_including_duplicates(tables):
    first_sequences_df = tables["packing"].filter("start = 0")
    assert collect_sorted_tuples(
        first_sequences_df.select("doc_id")
    ) == collect_sorted_tuples(tables["mixing"].select("doc_id"))


def test_run_without_executor_loss_produces_same_batches(spark, data_dir, tables):
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, data_dir)
    ) == collect_sorted_tuples(tables["packing"])


def test_empty_tables_pass_through_all_stages(spark, data_root, tmp_path):
    for name in ("documents", "labels"):
        append_input_files(
            tmp_path, name, read_sample_table(data_root / "sf0.001", name)[:0]
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
