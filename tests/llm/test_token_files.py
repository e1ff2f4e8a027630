import math
import os
import random
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from classmill.llm import token_files, tokenizing
from classmill.llm.elias_fano import EliasFano
from classmill.llm.texts import text_blocks
from classmill.llm.token_files import (
    TokenFile,
    TokenFileSettings,
    read_token_files,
    write_token_files,
)
from classmill.llm.tokenizing import DEFAULT_VOCABULARY, Encoder, Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    assign_doc_ids,
    generate_words,
)

TEXT_FRAGMENTS = [*" \n\t.,'sAé7!\xa0\x85 　漢😀", "'ll", "word", "<|endoftext|>"]


def read_tokenizer_definition(name: str = DEFAULT_VOCABULARY) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_definition())


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    word_encoder = Encoder(read_tokenizer_definition())
    assert word_encoder.by_word
    return word_encoder


@pytest.fixture(scope="module")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(spark)


def encode_reference(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_to_lists(encoder: Encoder, texts: list) -> list[list[int]]:
    blocks = map(encoder.encode, text_blocks(pa.array(texts, pa.string())))
    return [
        ids[start:end].tolist()
        for ids, offsets in blocks
        for start, end in pairwise(offsets)
    ]


def read_token_ids(spark, directory) -> list[tuple]:
    rows = read_token_files(spark, str(directory)).orderBy("start").collect()
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


class TestEliasFano:
    @settings(deadline=None)
    @given(
        st.lists(st.sampled_from([0, 1, 2, 77, 5_000, 2**40]), min_size=1),
        st.integers(1, 30),
    )
    def test_select_and_decode_round_trip_all_values(self, gaps, repeats):
        values = list(accumulate(gaps * repeats))
        sequence = EliasFano.from_bytes(EliasFano.encode(np.array(values)).to_bytes())
        assert sequence.decode().tolist() == values
        assert [sequence.select(i) for i in range(len(values))] == values

    def test_overhead_is_under_three_bits_per_value(self):
        values = np.random.default_rng(0).geometric(1 / 700, 20_000).cumsum()
        assert (
            8 * len(EliasFano.encode(values).to_bytes()) / len(values)
            < math.log2(700) + 3
        )

    def test_rejects_decreasing_values_and_out_of_range_index(self):
        with pytest.raises(ValueError, match="never fall"):
            EliasFano.encode(np.array([3, 2]))
        with pytest.raises(IndexError):
            EliasFano.encode(np.array([3])).select(1)


class TestEncoder:
    @settings(deadline=None, max_examples=300)
    @given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=4))
    def test_per_word_encoding_matches_full_text_encoding(
        self, tokenizer, encoder, texts
    ):
        assert encode_to_lists(encoder, texts) == [
            encode_reference(tokenizer, text) for text in texts
        ]

    def test_word_cache_eviction_does_not_change_token_ids(
        self, tokenizer, encoder, monkeypatch
    ):
        monkeypatch.setattr(tokenizing, "_MOST_WORDS", 2)
        for text in EDGE_CASE_TEXTS:
            assert encode_to_lists(encoder, [text]) == [
                encode_reference(tokenizer, text)
            ]

    def test_invalid_utf8_is_encoded_as_replacement_character(self, tokenizer, encoder):
        # The input deliberately contains a truncated UTF-8 sequence.
        (block,) = text_blocks(pa.array([b"cut \xe6\xbc off"]))
        assert encoder.encode(block)[0].tolist() == encode_reference(
            tokenizer, "cut \ufffd off"
        )

    def test_other_tokenizer_types_fall_back_to_full_text_encoding(self):
        definition = read_tokenizer_definition("word_bpe_49k.json")
        word_bpe_tokenizer = Tokenizer.from_str(definition)
        expected = [
            encode_reference(word_bpe_tokenizer, text) for text in EDGE_CASE_TEXTS
        ]
        assert encode_to_lists(Encoder(definition), EDGE_CASE_TEXTS) == expected


class TestFiles:
    def test_round_trip_returns_all_documents_in_doc_id_order(
        self, spark, tokenizer, vocabulary, tmp_path
    ):
        rng = random.Random(8)
        texts = [
            " ".join(generate_words(rng, count))
            for count in (*range(200), 150_000, 150_000)
        ]
        rows = assign_doc_ids(texts + EDGE_CASE_TEXTS)
        rows = [(None, "no id"), *sorted(rows + rows[:5], key=lambda row: row[0])]
        file_settings = TokenFileSettings(ids_per_file=1_000)
        manifest_df = write_token_files(
            make_documents_df(spark, rows), str(tmp_path), vocabulary, file_settings
        )
        assert manifest_df.count() > 1
        expected = [
            (doc_id, [*encode_reference(tokenizer, text), 0]) for doc_id, text in rows
        ]
        assert read_token_ids(spark, tmp_path) == expected

    def test_heavily_duplicated_row_is_written_by_multiple_tasks(
        self, spark, tokenizer, vocabulary, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(token_files, "_TEXT_BYTES_PER_TASK", 100)
        documents_df = make_documents_df(spark, [(7, "same text")] * 300)
        manifest_df = write_token_files(documents_df, str(tmp_path), vocabulary)
        assert max(entry.n_documents for entry in manifest_df.collect()) < 150
        assert (
            read_token_ids(spark, tmp_path)
            == [(7, [*encode_reference(tokenizer, "same text"), 0])] * 300
        )

    @pytest.mark.parametrize(("end_id", "width"), [(0, 2), (70_000, 4)])
    def test_token_file_supports_random_access(
        self, spark, tokenizer, vocabulary, tmp_path, end_id, width
    ):
        texts = [f"text {number} " * number for number in range(300)]
        documents_df = make_documents_df(spark, list(enumerate(texts)))
        file_settings = TokenFileSettings(end_id)
        (entry,) = write_token_files(
            documents_df, str(tmp_path), vocabulary, file_settings
        ).collect()
        path = tmp_path / "shards" / entry.file
        assert path.stat().st_size < width * entry.n_tokens + 10 * len(texts)
        with TokenFile(path.as_uri()) as token_file:
            for i in (299, 0, 128):
                assert token_file[i].tolist() == [
                    *encode_reference(tokenizer, texts[i]),
                    end_id,
                ]

    def test_partial_file_from_failed_task_is_never_read(
        self, spark, vocabulary, tmp_path
    ):
        write_token_files(
            make_documents_df(spark, [(1, "")]), str(tmp_path), vocabulary
        )
        (tmp_path / "shards/lost.tokens").write_bytes(b"cut off")
        assert read_token_ids(spark, tmp_path) == [(1, [0])]
        with pytest.raises(ValueError, match="no complete token file"):
            TokenFile((tmp_path / "shards/lost.tokens").as_uri())

    def test_existing_output_is_not_overwritten_even_if_empty(
        self, spark, vocabulary, tmp_path
    ):
        write_token_files(make_documents_df(spark, []), str(tmp_path), vocabulary)
        assert read_token_ids(spark, tmp_path) == []
        with pytest.raises(FileExistsError):
            write_token_files(
                make_documents_df(spark, [(1, "a")]), str(tmp_path), vocabulary
            )
