"""Train a hidden Markov language model on a full corpus and score every document.

Tokens are ASCII-lowercased words plus an end-of-text token. States emit *symbols*: each common word
has its own symbol, and all other words are grouped into classes by their last byte. Within a class,
a word's probability comes from its add-one smoothed count, so every word contributes even though
the emission table has a fixed size. The full word counts stay in DataFrames and are never broadcast
or collected.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, length, lit

from classmill.llm.arrays import sizes_to_offsets, segment_sums
from classmill.llm.corpus import doc_id, materialize
from classmill.llm.hmm import Hmm
from classmill.llm.tally import CorpusTally, KeySpec, Tally, KeyTotals
from classmill.llm.texts import TextBlock, text_blocks
from classmill.sources.tables import coalesce_for_sketches

# A token's key is a hash with the token's last byte as its low byte. No word ends in a space, so
# the end-of-text key cannot collide with a word.
_CLASSES = 256
_END_KEY = np.uint64(ord(" "))
_SYMBOL = np.dtype("<u2")

_BYTES_PER_DISTINCT_WORD = 24
# Forward-backward stores two values per (token, state) cell of a block.
_CELLS_PER_BLOCK = 4 << 20
_COUNT_SLABS = 16
_SELF_TRANSITION_PROB = 0.9

_ENCODED_SCHEMA = (
    "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, unigram_score double, "
    "class_score double, symbols binary"
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LanguageModelSettings:
    """Settings for training ``states`` hidden states with ``iterations`` full Baum-Welch passes.

    The ``common_words`` most frequent words get their own symbols. ``seed`` controls the random
    initialization.
    """

    states: int = 8
    iterations: int = 5
    common_words: int = 16_384
    seed: int = 10

    def __post_init__(self):
        if self.states < 1 or not 0 <= self.common_words <= (1 << 16) - _CLASSES:
            raise ValueError("there must be a state, and all symbols must fit 16 bits")


class ScoredCorpus(NamedTuple):
    """Document scores, the model, and the training symbols' log10 likelihood before each pass."""

    scores: DataFrame
    model: Hmm
    history: list[float]


def score_corpus(
    documents: DataFrame,
    training: Column,
    settings: LanguageModelSettings = LanguageModelSettings(),
) -> ScoredCorpus:
    """Train on the ``doc_id, text`` rows where ``training`` is true, then score all rows.

    The output columns are ``doc_id, training, n_tokens, n_known, train_tokens, unigram_score,
    score, perplexity``. ``score`` is the log10 probability of the full text under the HMM,
    ``unigram_score`` is the same under an add-one smoothed unigram model, and ``n_known`` counts
    the tokens seen in training. Words are compared by their 64-bit keys.

    A null or empty text consists of just the end-of-text token. Rows where ``training`` is null
    are excluded from training, and null ids are passed through. Duplicate rows each contribute to
    training and get equal scores. Ties in selecting common words are broken by key. With no
    training rows, all symbols are equally likely. Empty input returns no rows; other columns are
    ignored.
    """
    texts = documents.select(
        doc_id(), training.eqNullSafe(True).alias("training"), "text"
    )
    word_spec = KeySpec(_token_tally, _BYTES_PER_DISTINCT_WORD, exact=True, least=1)
    tally = CorpusTally(texts, word_spec)
    symbols = _Symbols.choose(materialize(tally.counts()), settings.common_words)
    encoded = materialize(
        tally.apply(partial(_encode, symbols=symbols), _ENCODED_SCHEMA)
    )

    model, history = _init_hmm(symbols, settings), []
    for _ in range(settings.iterations):
        counts, log_likelihood = _expected_counts(encoded.where("training"), model)
        model = _reestimate_hmm(counts, symbols)
        history.append(log_likelihood)
        logger.info("log10 probability of the training symbols: %.1f", log_likelihood)

    passthrough_cols = ["doc_id", "training", "n_tokens", "n_known"]
    scored = _with_scores(encoded, model).select(
        *passthrough_cols,
        lit(int(symbols.tokens.sum())).cast("bigint").alias("train_tokens"),
        "unigram_score",
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )
    return ScoredCorpus(scored, model, history)


class _Symbols(NamedTuple):
    """Training token and distinct word counts per symbol: classes first, then common words."""

    common_keys: np.ndarray
    tokens: np.ndarray
    words: np.ndarray

    @classmethod
    def choose(cls, counts: DataFrame, max_common_words: int) -> "_Symbols":
        group_keys = col("key").bitwiseAND(_CLASSES - 1), length(F.bin("count")) - 1
        histogram = (
            counts.groupBy(*group_keys).agg(F.sum("count"), count("*")).collect()
        )
        tokens, words = np.zeros((2, _CLASSES, 64), np.int64)
        for last_byte, log2_count, n_tokens, n_words in histogram:
            tokens[last_byte, log2_count], words[last_byte, log2_count] = (
                n_tokens,
                n_words,
            )
        # The log2 histogram gives a minimum count for common words, so fewer rows need sorting.
        cumulative_words = np.cumsum(words.sum(axis=0)[::-1])
        min_count = 1 << max(
            int(np.count_nonzero(cumulative_words > max_common_words)) - 1, 1
        )
        tokens = tokens.sum(axis=1)
        words = words.sum(axis=1)
        frequent = counts.where(col("count") >= min_count)
        top_words = (
            frequent.orderBy(desc("count"), "key").limit(max_common_words).collect()
        )
        keys, totals = np.array(top_words, np.int64).reshape(-1, 2).T
        np.subtract.at(tokens, keys % _CLASSES, totals)
        np.subtract.at(words, keys % _CLASSES, 1)
        return cls(
            keys.astype(np.uint64),
            np.append(tokens, totals),
            np.append(words, totals > 0),
        )

    @property
    def classes(self) -> np.ndarray:
        """The last byte of each symbol's words."""
        return np.append(
            np.arange(_CLASSES), (self.common_keys % _CLASSES).astype(np.int64)
        )

    @property
    def added(self) -> np.ndarray:
        """Add-one pseudocounts per symbol. Each class gets one extra for all unseen words."""
        return self.words + (np.arange(len(self.words)) < _CLASSES)


def _tokenize(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token keys of all texts and the token count of each text."""
    lowered, words = block.lowered(), block.words()
    keys = (lowered.hashes(words.starts, words.ends) << 8) | lowered.data[
        words.ends - 1
    ]
    return np.insert(keys, words.offsets[1:], _END_KEY), words.counts + 1


def _token_tally(rows: pa.Table) -> Tally:
    """Count tokens in training texts only, but include the keys of all texts for later lookup."""
    keys, lengths = map(np.concatenate, zip(*map(_tokenize, text_blocks(rows["text"]))))
    codes, distinct_keys = pd.factorize(keys)
    is_training = np.repeat(rows["training"].to_numpy(), lengths)
    return Tally.of(
        distinct_keys, np.bincount(codes[is_training], minlength=len(distinct_keys))
    )


def _encode(rows: pa.Table, totals: KeyTotals, symbols: _Symbols) -> pa.Table:
    """Encode each text as symbols and compute the score terms that depend only on word counts."""
    common_index = pd.Index(symbols.common_keys)
    log_unigram_total = np.log10(symbols.tokens.sum() + symbols.words.sum() + 1)
    log_symbol_totals = np.log10(symbols.tokens + symbols.added)
    tables = []
    for block in text_blocks(rows["text"]):
        keys, lengths = _tokenize(block)
        offsets, counts = sizes_to_offsets(lengths), totals.of(keys).counts
        positions = common_index.get_indexer(keys)
        symbol_ids = np.where(
            positions < 0, keys.astype(np.uint8), positions + _CLASSES
        )
        log_count_sums = segment_sums(np.log10(counts + 1), offsets)
        packed = [
            part.tobytes()
            for part in np.split(symbol_ids.astype(_SYMBOL), offsets[1:-1])
        ]
        columns = {name: rows[name][block.rows] for name in ("doc_id", "training")} | {
            "n_tokens": lengths,
            "n_known": segment_sums(counts > 0, offsets),
            "unigram_score": log_count_sums - lengths * log_unigram_total,
            "class_score": log_count_sums
            - segment_sums(log_symbol_totals[symbol_ids], offsets),
            "symbols": pa.array(packed, pa.binary()),
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


def _init_hmm(symbols: _Symbols, settings: LanguageModelSettings) -> Hmm:
    """Initialize an HMM with sticky transitions and emissions randomized by symbol and class."""
    rng = np.random.default_rng(settings.seed)
    states = settings.states
    noise = rng.exponential(size=(len(symbols.tokens), states))
    noise *= rng.exponential(size=(_CLASSES, states))[symbols.classes]
    emission = (
        (symbols.tokens + symbols.added)[:, None] * noise / noise.sum(axis=1)[:, None]
    )
    transition = (
        _SELF_TRANSITION_PROB * np.eye(states) + (1 - _SELF_TRANSITION_PROB) / states
    )
    return Hmm(np.ones(states), transition, emission).normalized()


def _reestimate_hmm(counts: Hmm, symbols: _Symbols) -> Hmm:
    """Run the M-step, splitting each word's pseudocount across states by their occupancy."""
    occupancy = counts.emission.sum(axis=0) + 1
    emission = counts.emission + np.outer(symbols.added, occupancy / occupancy.sum())
    return Hmm(counts.start + 1, counts.transition + 1, emission).normalized()


def _iter_sequences(
    batch: pa.RecordBatch, model: Hmm
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    block_bytes = _CELLS_PER_BLOCK // len(model.start) * _SYMBOL.itemsize
    for block in text_blocks(batch["symbols"], block_bytes):
        yield block.data.view(_SYMBOL), np.diff(block.offsets) // _SYMBOL.itemsize


def _expected_counts(encoded: DataFrame, model: Hmm) -> tuple[Hmm, float]:
    """Run the E-step: sum counts per partition, then reduce chunks of the sums in parallel."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(model.flat().size + 1)
        for batch in batches:
            for symbols, lengths in _iter_sequences(batch, model):
                counts, log_likelihood = model.expected_counts(symbols, lengths)
                sums += np.append(counts.flat(), log_likelihood)
        chunks = np.array_split(sums, _COUNT_SLABS)
        yield pa.record_batch(
            {"slab": np.arange(_COUNT_SLABS), "sums": pa.array(chunks)}
        )

    # Sort by length so that the sequences in a block stay active until its last vectorized step.
    sequences = (
        coalesce_for_sketches(encoded)
        .sortWithinPartitions("n_tokens")
        .select("symbols")
    )
    partial_sums = sequences.mapInArrow(
        count_partition, "slab bigint, sums array<double>"
    )
    reduced = (
        partial_sums.groupBy("slab")
        .agg(Summarizer.sum(array_to_vector("sums")))
        .collect()
    )
    parts = [vector.toArray() for _, vector in sorted(reduced)]
    sums = np.concatenate(parts) if parts else np.zeros(model.flat().size + 1)
    return model.like(sums[:-1]), float(sums[-1])


def _with_scores(encoded: DataFrame, model: Hmm) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hmm_scores = [
                model.log_likelihoods(*block) for block in _iter_sequences(batch, model)
            ]
            score = np.concatenate(hmm_scores) + batch["class_score"].to_numpy()
            yield batch.drop_columns("symbols").append_column("score", pa.array(score))

    schema = f"{encoded.drop('symbols').schema.toDDL()}, score double"
    return encoded.sortWithinPartitions("n_tokens").mapInArrow(score_partition, schema)
