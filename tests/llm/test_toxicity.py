"""Tests for toxicity scoring. The insults are made-up words."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import inline

from classmill.llm.noisy_or import Bags, loss_gradient
from classmill.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    drop_toxic,
    score_toxicity,
)
from classmill.sources.tables import create_small_dataframe
from tests.brute_force import numeric_gradient
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_near_duplicate,
    generate_words,
)

INSULTS = ["Zorkwit", "blarghead", "snivelmuck"]


def generate_sentences(rng: random.Random, count: int) -> list[str]:
    return [
        " ".join(generate_words(rng, rng.randint(3, 12))) + rng.choice(".!?")
        for _ in range(count)
    ]


def make_labelled_texts(count: int, seed: int) -> list[tuple[int, str, int]]:
    """Generate (doc_id, text, toxic) rows, where every fifth text contains one toxic sentence."""
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        sentences = generate_sentences(rng, rng.randint(1, 30))
        if doc_id % 5 == 0:
            sentences.insert(
                rng.randrange(len(sentences)),
                f"{rng.choice(INSULTS)}, {generate_sentences(rng, 1)[0]}",
            )
        rows.append((doc_id, " ".join(sentences), int(doc_id % 5 == 0)))
    return rows


def fit(spark, rows, settings: ToxicitySettings = ToxicitySettings()) -> ToxicityModel:
    labelled_df = make_documents_df(spark, rows, ", toxic int")
    return ToxicityModel.fit(labelled_df, labelled_df.drop("text"), settings)


def collect_toxicity_scores(spark, model: ToxicityModel, *texts: str | None) -> dict:
    return collect_by_doc_id(
        score_toxicity(make_documents_df(spark, list(enumerate(texts))), model)
    )


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rows = make_labelled_texts(400, seed=11)
    invalid_rows = [
        (None, "no id", 1),
        (900, None, 1),
        (901, "no label", None),
        (902, "bad label", 7),
    ]
    return fit(spark, rows + rows[:20] + invalid_rows)


def test_gradient_matches_finite_differences():
    bags = Bags(
        labels=np.array([1, 0, 1]),
        plain=np.array([2, 5, 0]),
        instance_bag=np.array([0, 0, 1, 2]),
        hit_instance=np.array([0, 0, 1, 2, 3]),
        hit_feature=np.array([0, 1, 1, 1, 0]),
    )

    def loss(parameters: np.ndarray) -> float:
        w0, w1, bias = parameters
        logits = [[w0 + w1, w1, 0, 0], [w1, 0, 0, 0, 0, 0], [w0]]
        clean_probs = [
            np.prod(1 / (1 + np.exp(np.array(bag_logits) + bias)))
            for bag_logits in logits
        ]
        return -np.log([1 - clean_probs[0], clean_probs[1], 1 - clean_probs[2]]).sum()

    point = np.array([0.7, 1.3, -2.0])
    assert loss_gradient(bags, point[:2], point[2]) == pytest.approx(
        numeric_gradient(loss, point)
    )


def test_drop_toxic_generalizes_to_unseen_documents(spark, model):
    rows = make_labelled_texts(300, seed=12)
    documents_df = make_documents_df(spark, rows, ", toxic int")
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert sorted(collect_by_doc_id(filtered_df)) == [
        doc_id for doc_id, _, toxic in rows if not toxic
    ]


def test_locates_toxic_spans_in_long_text(spark, model):
    rng = random.Random(13)
    toxic_sentences = ["😀 you ZORKWIT there!", "“blarghead” on a line"]
    clean_text = " ".join(generate_sentences(rng, 8_000))
    text = (
        f"{clean_text} {toxic_sentences[0]} {clean_text}\n{toxic_sentences[1]}\nthe end"
    )
    results = collect_toxicity_scores(
        spark, model, "", "é" + clean_text, text, toxic_sentences[0]
    )
    assert results[1].score < 0.5 <= results[2].score
    assert [
        text[span.start : span.end] for span in results[2].offending
    ] == toxic_sentences
    assert [span[:2] for span in results[3].offending] == [(0, len(toxic_sentences[0]))]


def test_span_offsets_are_relative_to_each_document(spark, model):
    text = "Añé first. Then zorkwit. Last."
    documents_df = make_documents_df(spark, [(None, text)] * 9).coalesce(1)
    spans = score_toxicity(documents_df, model).select(inline("offending")).collect()
    assert [text[span.start : span.end] for span in spans] == ["Then zorkwit."] * 9


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    scaled_model = ToxicityModel(model.cues, model.weights / 10, bias=-2.0)
    sentences = ["Plain words.", "What a zorkwit!", "Snivelmuck and blarghead?"]
    results = collect_toxicity_scores(
        spark, scaled_model, *sentences, " ".join(sentences)
    )
    assert 1 - results[3].score == pytest.approx(
        np.prod([1 - results[doc_id].score for doc_id in range(3)])
    )


def test_edge_case_texts_are_not_toxic(spark, model):
    results = collect_toxicity_scores(spark, model, *EDGE_CASE_TEXTS)
    assert [results[doc_id].score for doc_id in range(3)] == [0, 0, 0]
    assert all(0 <= row.score < 0.5 and not row.offending for row in results.values())


def test_toxic_near_duplicates_do_not_cause_false_positives(spark):
    rng = random.Random(20)
    original = generate_words(rng, 300)
    near_duplicates = [
        (-i, " ".join(["Zorkwit!", *make_near_duplicate(rng, original, 2)]), 1)
        for i in range(1, 300)
    ]
    rows = make_labelled_texts(300, seed=12)
    fitted_model = fit(spark, make_labelled_texts(400, seed=11) + near_duplicates)
    filtered_df = drop_toxic(
        make_documents_df(spark, rows, ", toxic int"), fitted_model
    )
    assert sorted(collect_by_doc_id(filtered_df)) == [
        doc_id for doc_id, _, toxic in rows if not toxic
    ]


def test_training_texts_with_duplicate_doc_id_count_once(spark):
    rng = random.Random(21)
    duplicate_id_rows = [
        (-1, " ".join(generate_sentences(rng, 8)), 1) for _ in range(600)
    ]
    rows = make_labelled_texts(300, seed=12)
    fitted_model = fit(spark, make_labelled_texts(400, seed=11) + duplicate_id_rows)
    filtered_df = drop_toxic(
        make_documents_df(spark, rows, ", toxic int"), fitted_model
    )
    assert sorted(collect_by_doc_id(filtered_df)) == [
        doc_id for doc_id, _, toxic in rows if not toxic
    ]


def test_bounded_training_sample_is_independent_of_row_order(spark):
    rows = make_labelled_texts(400, seed=11)
    settings = ToxicitySettings(300, most_bytes=150_000)
    forward_model = fit(spark, rows, settings)
    reversed_model = fit(spark, rows[::-1], settings)
    assert len(forward_model.cues) and forward_model.bias == reversed_model.bias
    assert dict(zip(forward_model.cues, forward_model.weights)) == dict(
        zip(reversed_model.cues, reversed_model.weights)
    )


@pytest.mark.parametrize("rows", [[], [(1, "Quite harmless.", 0)]])
def test_model_trained_without_toxic_examples_scores_zero(spark, rows):
    empty_model = fit(spark, rows)
    assert score_toxicity(make_documents_df(spark, []), empty_model).collect() == []
    assert score_toxicity(
        make_documents_df(spark, [(1, "zorkwit")]), empty_model
    ).collect() == [(1, 0, [])]


def test_labels_without_matching_document_are_ignored(spark):
    labels_df = create_small_dataframe(spark, [(7, 1)], "doc_id bigint, toxic int")
    assert not len(
        ToxicityModel.fit(make_documents_df(spark, [(1, "text")]), labels_df).cues
    )
