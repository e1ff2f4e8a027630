import math
import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from classmill.llm.hmm import Hmm
from classmill.llm.language_model import LanguageModelSettings, score_corpus
from tests.llm.brute_force import path_probabilities, unigram_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    assign_doc_ids,
    generate_words,
)

SEQUENCES = [[2], [0, 3, 3, 1, 2], [1, 1], [3, 0, 2, 2, 0], [0]]
MODEL = Hmm(*map(np.random.default_rng(14).random, (3, (3, 3), (4, 3)))).normalized()
FAST_SETTINGS = LanguageModelSettings(states=3, iterations=2, common_words=40)


def concatenate_sequences(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(sequences), np.array(
        [len(sequence) for sequence in sequences]
    )


def make_bilingual_corpus() -> list[tuple]:
    rng = random.Random(15)
    vocabularies = [
        [word + suffix for word in generate_words(rng, 40)] for suffix in "xy"
    ]
    return list(
        enumerate(" ".join(rng.choices(words, k=80)) for words in vocabularies * 60)
    )


class TestRecursions:
    def test_forward_algorithm_sums_over_all_paths(self):
        expected = [
            math.log10(sum(path_probabilities(MODEL, symbols).values()))
            for symbols in SEQUENCES
        ]
        assert MODEL.log_likelihoods(
            *concatenate_sequences(SEQUENCES)
        ) == pytest.approx(expected)

    def test_expected_counts_match_posterior_weighted_path_counts(self):
        expected = Hmm(*map(np.zeros_like, MODEL))
        for symbols in SEQUENCES:
            path_probs = path_probabilities(MODEL, symbols)
            for path, joint_prob in path_probs.items():
                posterior = joint_prob / sum(path_probs.values())
                expected.start[path[0]] += posterior
                for transition in pairwise(path):
                    expected.transition[transition] += posterior
                for emission in zip(symbols, path):
                    expected.emission[emission] += posterior
        counts, log_likelihood = MODEL.expected_counts(
            *concatenate_sequences(SEQUENCES)
        )
        assert counts.flat() == pytest.approx(expected.flat())
        assert log_likelihood == pytest.approx(
            MODEL.log_likelihoods(*concatenate_sequences(SEQUENCES)).sum()
        )

    def test_scaling_prevents_underflow_on_long_sequences(self):
        uniform_model = MODEL._replace(emission=np.full((4, 3), 0.25))
        actual = uniform_model.log_likelihoods(*concatenate_sequences([[1] * 30_000]))
        assert actual == pytest.approx([30_000 * math.log10(0.25)])


class TestCorpus:
    def test_unigram_scores_match_brute_force(self, spark):
        rng = random.Random(16)
        texts = [
            " ".join(generate_words(rng, count)) for count in (*range(100), 40_000)
        ]
        rows = assign_doc_ids(
            texts + [text.upper() for text in texts[:30]] + EDGE_CASE_TEXTS * 2
        )
        result = score_corpus(
            make_documents_df(spark, rows), col("doc_id") % 3 != 0, FAST_SETTINGS
        )
        scores_by_id = collect_by_doc_id(result.scores)
        for doc_id, expected in unigram_scores(rows, lambda doc_id: doc_id % 3).items():
            row = scores_by_id[doc_id]
            actual = row.n_tokens, row.n_known, row.train_tokens, row.unigram_score
            assert actual == pytest.approx(expected, rel=1e-12)
            assert -math.inf < row.score < 0

    def test_training_increases_likelihood_and_outperforms_unigram_on_held_out_texts(
        self, spark
    ):
        result = score_corpus(
            make_documents_df(spark, make_bilingual_corpus()), col("doc_id") >= 20
        )
        assert result.history == sorted(result.history)
        held_out_rows = result.scores.filter("not training").collect()
        assert len(held_out_rows) == 20
        assert all(row.score > row.unigram_score + 10 for row in held_out_rows)

    def test_model_is_independent_of_partitioning(self, spark, many_slices):
        documents_df = make_documents_df(spark, make_bilingual_corpus())
        baseline, repartitioned = (
            score_corpus(documents_df.repartition(n), lit(True), FAST_SETTINGS)
            for n in (1, 7)
        )
        assert baseline.model.flat() == pytest.approx(
            repartitioned.model.flat(), rel=1e-9
        )

    def test_trains_on_duplicate_rows_and_scores_null_ids(self, spark):
        documents_df = make_documents_df(spark, [(1, "a b"), (1, "a b"), (None, "a c")])
        scores_df = score_corpus(documents_df, col("doc_id") > 0, FAST_SETTINGS).scores
        actual = scores_df.orderBy("doc_id").collect()
        assert [row[:5] for row in actual] == [
            (None, False, 3, 2, 6),
            *[(1, True, 3, 3, 6)] * 2,
        ]
        assert actual[1].score == pytest.approx(actual[2].score)

    @pytest.mark.parametrize("rows", [[], [(1, "never seen")]])
    def test_scores_texts_with_empty_training_set(self, spark, rows):
        actual = score_corpus(
            make_documents_df(spark, rows), lit(False), FAST_SETTINGS
        ).scores.collect()
        assert [(row.n_known, math.isfinite(row.score)) for row in actual] == [
            (0, True)
        ] * len(rows)
