"""Test secret scanning and redaction. All keys and passwords in this module are fake."""

import random
import re
import string

import pytest
from pyspark.sql.functions import col

from classmill.llm.secret_model import SecretModel
from classmill.llm.secret_scan import (
    REDACTION_MARKER,
    generate_training_samples,
    redact_secrets,
    scan_secrets,
)
from classmill.sources.tables import create_small_dataframe
from tests.llm.brute_force import pattern_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    assign_doc_ids,
)
from tests.support import evaluate, get_physical_plan

HEX = "0123456789abcdef"
ACCESS = "AKIA" + "MADEUP4THETEST"
RANDOM_TOKEN = "q7Zx2LpV9wKd4RjT8mYc3HbN"
TEXT_FRAGMENTS = [
    HEX,
    HEX[:15],
    ACCESS,
    ACCESS[:17],
    "Token",
    "api_key",
    "PASSWD",
    "toKen",
    "x" * 11,
]
TEXT_FRAGMENTS += [*" =:\"'.\né😀a", " = "]

IDENTIFIERS = [
    "getElementsByTagName",
    "AbstractSingletonProxyFactoryBean",
    "maximum_number_of_connections",
    "DEFAULT_REQUEST_TIMEOUT_SECONDS",
    "content-security-policy-report-only",
    "usr/local/share/applications",
    "Donaudampfschifffahrtsgesellschaft",
    "convertUtf8ToBase64String",
    "-" * 40,
]


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return spark.read.parquet(str(data_root / "sf0.001/documents.parquet"))


@pytest.fixture(scope="module")
def model(sample) -> SecretModel:
    return SecretModel.fit(generate_training_samples(sample))


def collect_secret_spans(spark, model, *texts) -> list[list[tuple]]:
    results_by_id = collect_by_doc_id(
        scan_secrets(make_documents_df(spark, list(enumerate(texts))), model)
    )
    return [
        [span[:3] for span in results_by_id[doc_id].spans]
        for doc_id in range(len(texts))
    ]


def test_pattern_spans_match_reference_regexes(spark, model):
    rng = random.Random(9)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 30))) for _ in range(600)
    ]
    texts += [*EDGE_CASE_TEXTS, " é ".join(texts) * 8, "f" * 200_000]
    for text, spans in zip(texts, collect_secret_spans(spark, model, *texts)):
        assert [span for span in spans if span[0] != "random"] == pattern_secrets(text)


def test_model_flags_unseen_random_strings_but_not_identifiers(spark, model):
    rng = random.Random(10)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 44)))
        for alphabet in alphabets * 100
    ]
    flagged = [
        bool(spans) for spans in collect_secret_spans(spark, model, *IDENTIFIERS, *keys)
    ]
    assert not any(flagged[: len(IDENTIFIERS)])
    assert sum(flagged) >= 0.95 * len(keys)


def test_model_skips_spans_fully_covered_by_a_pattern(spark, model):
    actual = collect_secret_spans(
        spark,
        model,
        f"😀 {RANDOM_TOKEN}.",
        f"secret={RANDOM_TOKEN}",
        f"{RANDOM_TOKEN}Z{HEX}",
    )
    assert actual == [
        [("random", 2, 26)],
        [("assign", 0, 31)],
        [("random", 0, 41), ("hex", 25, 41)],
    ]


def test_log_ratio_reflects_training_labels(spark):
    rows = [("abababab", True), ("cdcdcdcd", False), (None, True), ("zz", None)]
    train_df = create_small_dataframe(
        spark, rows * 20, "token string, is_secret boolean"
    )
    log_ratio = SecretModel.fit(train_df).log_ratio(col("value"))
    secret_score, non_secret_score, null_score = evaluate(
        spark, ["abab", "cdcd", None], "string", log_ratio
    )
    assert (secret_score, null_score) == (pytest.approx(-non_secret_score), None)
    assert secret_score > 10


def test_redaction_replaces_only_secrets(spark, model):
    expected_by_text = {
        f"é password: '{HEX}' and {ACCESS}!": f"é password: '{REDACTION_MARKER}' and {REDACTION_MARKER}!",
        f"{HEX}{ACCESS}": REDACTION_MARKER,
        f"{RANDOM_TOKEN} 😀 {RANDOM_TOKEN}": f"{REDACTION_MARKER} 😀 {REDACTION_MARKER}",
        "token=short": "token=short",
    } | {text: text for text in EDGE_CASE_TEXTS if text != "x" * 300}
    rows = [
        (doc_id, text, len(text or ""))
        for doc_id, text in assign_doc_ids(list(expected_by_text))
    ]
    documents_df = make_documents_df(spark, rows, ", n_chars int")
    redacted_df = redact_secrets(documents_df, model)
    assert redacted_df.dtypes == documents_df.dtypes
    assert {
        doc_id: (row.text, row.n_chars)
        for doc_id, row in collect_by_doc_id(redacted_df).items()
    } == {
        doc_id: (expected_by_text[text], len(expected_by_text[text] or ""))
        for doc_id, text, _ in rows
    }


def test_scans_duplicate_rows_and_null_ids(spark, model):
    actual = scan_secrets(make_documents_df(spark, [(None, HEX)] * 2), model).collect()
    assert actual == [(None, [("hex", 0, 16, 0)])] * 2


def test_model_trained_on_empty_input_reports_only_pattern_matches(spark):
    empty_df = make_documents_df(spark, [])
    empty_model = SecretModel.fit(generate_training_samples(empty_df))
    assert (
        scan_secrets(empty_df, empty_model).collect()
        == redact_secrets(empty_df, empty_model).collect()
        == []
    )
    assert collect_secret_spans(spark, empty_model, f"{RANDOM_TOKEN} {HEX}") == [
        [("hex", 25, 41)]
    ]


def test_scan_and_redaction_avoid_python_udfs_and_shuffles(sample, model):
    for result_df in (scan_secrets(sample, model), redact_secrets(sample, model)):
        assert not re.search(
            "Python|Pandas|Arrow|Exchange", get_physical_plan(result_df)
        )
