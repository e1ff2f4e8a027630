"""Tokenize text with a ``tokenizers`` vocabulary, caching each word's token ids per worker."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer, models
from tokenizers.pre_tokenizers import ByteLevel

from classmill.llm.arrays import sizes_to_offsets, concat_ranges
from classmill.llm.texts import TextBlock, text_blocks
from classmill.sources import filesystem

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ENCODING_BLOCK_BYTES = 2 << 20

# An encoder resets its word cache when the word count or byte size exceeds these limits.
_MOST_WORDS = 1 << 20
_MAX_WORD_BYTES = 32 << 20
_SLOT_BITS = 22
_WORDS_PER_TEXT = 512

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition broadcast to executors. The payload is just the tokenizer file."""

    shared: Broadcast
    size: int

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer file, defaulting to the byte-level BPE in ``TOKENIZER_DIR``."""
        if path is None:
            path = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_VOCABULARY}"
        definition = filesystem.read_text(spark, path)
        vocab_size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(spark.sparkContext.broadcast({"definition": definition}), vocab_size)

    def encoder(self) -> "Encoder":
        """Return this worker's encoder, cached in the broadcast value for reuse across tasks."""
        worker_state = self.shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]

    def token_count(self, text: Column) -> Column:
        """Return the number of tokens in the full text, or 0 for null."""

        @arrow_udf("bigint")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = self.encoder()
            for texts in batches:
                blocks = text_blocks(texts, ENCODING_BLOCK_BYTES)
                yield pa.array(
                    np.concatenate(
                        [np.diff(encoder.encode(block)[1]) for block in blocks]
                    )
                )

        return count_tokens(text)


class Encoder:
    """A caching encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across pre-tokenization boundaries, so texts are split there and
    only uncached words are tokenized. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.by_word = _is_plain_byte_level_bpe(self._tokenizer)
        self._token_bytes = _token_bytes(self._tokenizer)
        self._forget()

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's concatenated token ids and each text's offset into them."""
        if not (self.by_word and block.is_utf8()):
            ids_per_text = self._encode_whole(block)
            return np.concatenate(ids_per_text), sizes_to_offsets(
                [len(ids) for ids in ids_per_text]
            )

        boundaries = _find_word_boundaries(block)
        cache_indices = self._look_up(block._replace(offsets=boundaries))
        starts = self._offsets[cache_indices]
        token_counts = self._offsets[1:][cache_indices] - starts
        offsets = sizes_to_offsets(token_counts)[
            np.searchsorted(boundaries, block.offsets)
        ]
        return self._ids[concat_ranges(starts, token_counts)], offsets

    def _forget(self) -> None:
        """Reset the cache to hold only the empty word, with every hash slot pointing to it."""
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words = pa.array([b""], pa.large_binary())
        self._ids, self._offsets = np.zeros(0, np.uint32), np.zeros(2, np.int32)

    def _look_up(self, block: TextBlock) -> np.ndarray:
        """Return each word's cache index, encoding and appending any cache misses.

        Each hash slot points to a cached word. Bytes are compared to guard against collisions.
        """
        if len(self._words) > _MOST_WORDS or self._words.nbytes > _MAX_WORD_BYTES:
            self._forget()
        hashes = block.hashes(block.offsets[:-1], block.offsets[1:])
        slots = (hashes >> (64 - _SLOT_BITS)).view(np.int64)
        words = block.to_arrow()
        indices = self._slots[slots].astype(np.int64)
        misses = np.flatnonzero(pc.not_equal(self._words.take(indices), words))
        new_words = words.take(misses).dictionary_encode()
        self._slots[slots[misses]] = indices[misses] = (
            len(self._words) + new_words.indices.to_numpy()
        )
        self._words = pa.concat_arrays([self._words, new_words.dictionary])
        for word_block in text_blocks(new_words.dictionary, ENCODING_BLOCK_BYTES):
            self._learn(word_block)
        return indices

    def _learn(self, words: TextBlock) -> None:
        """Encode and cache new words, concatenating those the pre-tokenizer will split again.

        This is twice as fast as encoding each word separately. Word boundaries are recovered from
        the tokens' byte lengths.
        """
        offsets = words.offsets
        can_concat = np.isin(
            offsets,
            _find_word_boundaries(words._replace(offsets=offsets[:0])),
            kind="table",
        )
        can_concat[::_WORDS_PER_TEXT] = False
        ids = np.concatenate(
            self._encode_whole(words._replace(offsets=offsets[~can_concat]))
        )
        ends = np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets[1:]) + 1
        self._offsets = np.append(self._offsets, len(self._ids) + ends.astype(np.int32))
        self._ids = np.append(self._ids, ids)

    def _encode_whole(self, block: TextBlock) -> list[np.ndarray]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        texts = (text.decode(errors="replace") for text in block.texts())
        return [np.array(encode([text])[0].ids, np.uint32) for text in texts]


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return token lengths in bytes, indexed by token id. Only valid for byte-level tokenizers."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE with a token for every byte."""
    model = tokenizer.model
    if not isinstance(model, models.BPE) or model.continuing_subword_prefix:
        return False
    if model.end_of_word_suffix or None in map(model.token_to_id, ByteLevel.alphabet()):
        return False
    pre_tokenizer = tokenizer.pre_tokenizer
    if tokenizer.normalizer or not isinstance(pre_tokenizer, ByteLevel):
        return False
    crosses_boundary = (
        token.lstrip
        or token.rstrip
        or token.single_word
        or set(token.content) & set(" \n.,")
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(crosses_boundary)
    )


def _find_word_boundaries(block: TextBlock) -> np.ndarray:
    """Return the byte offsets of text boundaries and of guaranteed pre-tokenizer splits.

    The byte-level regex always splits before a space or newline that follows a non-whitespace
    character, and before a period or comma that follows an ASCII letter.
    """
    data = block.data
    is_boundary = np.zeros(len(data) + 1, bool)
    whitespace_pos = (
        np.flatnonzero((data[3:] == ord(" ")) | (data[3:] == ord("\n"))) + 3
    )
    prev1, prev2, prev3 = (data[whitespace_pos - lag] for lag in (1, 2, 3))
    # Non-ASCII whitespace always has a UTF-8 lead byte of C2 or E1 to E3.
    is_boundary[whitespace_pos] = (
        ((prev1 > 0x20) & (prev1 < 0x7F))
        | ((prev2 >= 0xC3) & (prev2 <= 0xDF))
        | ((prev3 >= 0xE4) & (prev3 <= 0xEF))
    )
    punctuation_pos = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    is_boundary[punctuation_pos] = _IS_LETTER[data[punctuation_pos - 1]]
    is_boundary[block.offsets] = True
    return np.flatnonzero(is_boundary)
