"""Toxicity scoring with multiple-instance learning: a document is toxic if any sentence is.

Each sentence is scored by a logistic function of its *cues*, the selected word and prefix features.
Scores are combined with a noisy-OR, so the model trains on document-level labels but can still
identify the toxic sentences. Document length does not dilute a single toxic sentence.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    log,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)

from classmill.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    distinct,
    mix64,
    sizes_to_offsets,
    segment_ids,
    segment_sums,
)
from classmill.llm.corpus import sample_by_hash, materialize
from classmill.llm.noisy_or import Bags, fit_noisy_or, hazard, probability
from classmill.llm.texts import Spans, TextBlock, min_hashes, text_blocks
from classmill.sources.tables import create_small_dataframe

_PREFIX_BYTES = (4, 6)
_NUM_LSH_BANDS = 4
_COUNTING_BLOCK_BYTES = 2 << 20
_IS_SENTENCE_END = np.isin(np.arange(256), list(b".!?"))

_SCORE_SCHEMA = (
    "score double, offending array<struct<start:bigint,end:bigint,score:double>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity model.

    Labelled documents are sampled by id hash, up to ``most_documents`` documents and ``most_bytes``
    of untruncated text. The ``most_cues`` features most associated with toxic documents become
    cues, provided they multiply the odds of toxicity by at least ``least_odds``. ``sparsity`` is
    the L1 penalty on cues whose association may be spurious. It decays as the log-likelihood ratio
    exceeds ``sure_evidence``, so a significant cue is not dropped in favour of another.
    """

    most_documents: int = 30_000
    most_bytes: int = 128 << 20
    most_cues: int = 2_000
    least_odds: float = 3.0
    sure_evidence: float = 12.0
    sparsity: float = 0.2
    steps: int = 300


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: cue hashes, their weights, and the bias (a cue-free sentence's logit)."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> Self:
        """Fit on ``doc_id, text`` and ``doc_id, toxic``. Features come from the text only.

        Spark samples the documents, selects the cues and reduces each text to its cue hits. The
        weights are then fitted on the driver. Labels other than 0 and 1, and labels without a
        matching document, are ignored. Duplicates count once, and conflicting labels resolve to 1.
        If texts share an id, the one with the smallest hash is kept. Without toxic examples, the
        model scores every text as non-toxic.
        """
        sample_df = _sample_training_documents(documents, labels, settings)
        cues, llr = _select_toxic_features(sample_df, settings)
        bags = _build_bags(sample_df, cues)
        if not bags.labels.any():
            return cls(cues[:0], np.zeros(0), -np.inf)
        penalty_scale = probability(hazard(settings.sure_evidence - llr))
        weights, bias = fit_noisy_or(
            bags, settings.sparsity * penalty_scale, settings.steps
        )
        return cls(cues[weights > 0], weights[weights > 0], bias)

    def assess(self, text: Column) -> Column:
        """Score the full text and return a ``score, offending`` struct.

        ``offending`` lists the sentences that score 0.5 or more, with ``start`` and exclusive
        ``end`` in code points. A text that is null or has no words has no sentences and scores 0.
        """

        @arrow_udf(_SCORE_SCHEMA)
        def assess(texts: pa.Array) -> pa.Array:
            cues = pd.Index(self.cues)
            return pa.concat_arrays(
                [self._assess_block(block, cues) for block in text_blocks(texts)]
            )

        return assess(text)

    def _assess_block(self, block: TextBlock, cues: pd.Index) -> pa.StructArray:
        sentences, sentence_ids, cue_ids = _find_cue_hits(block, cues)
        weight_sums = np.bincount(
            sentence_ids, self.weights[cue_ids], len(sentences.starts)
        )
        hazards = hazard(self.bias + weight_sums)
        toxic_ids = np.flatnonzero(self.bias + weight_sums >= 0)
        row_ids = np.searchsorted(sentences.offsets, toxic_ids, "right") - 1
        continuation_offsets = np.flatnonzero((block.data & 0xC0) == 0x80)
        doc_start, start, end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                block.offsets[row_ids],
                sentences.starts[toxic_ids],
                sentences.ends[toxic_ids],
            )
        )
        toxic_spans = pa.record_batch(
            {
                "start": start - doc_start,
                "end": end - doc_start,
                "score": probability(hazards[toxic_ids]),
            }
        )
        offsets = np.searchsorted(toxic_ids, sentences.offsets).astype(np.int32)
        return pa.record_batch(
            {
                "score": probability(segment_sums(hazards, sentences.offsets)),
                "offending": pa.ListArray.from_arrays(
                    offsets, toxic_spans.to_struct_array()
                ),
            }
        ).to_struct_array()


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score, offending`` for every ``doc_id, text`` row, without a shuffle.

    Texts are scored independently, so duplicate rows get identical results and null ids pass
    through. Null or empty text scores 0. Empty input returns no rows; other columns are ignored.
    """
    scored_df = documents.select(
        "doc_id", model.assess(col("text")).alias("assessment")
    )
    return scored_df.select("doc_id", "assessment.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return documents.where(model.assess(col("text")).score < threshold)


class _Features(NamedTuple):
    """Feature hashes and the starting byte offset of each feature's word."""

    hashes: np.ndarray
    starts: np.ndarray


def _features(block: TextBlock) -> _Features:
    """Hash each lowercased alphanumeric word and its prefixes, which approximate stemming."""
    lowered = block.lowered()
    data = lowered.data
    is_word_byte = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    # Typographic quotes, dashes and spaces (U+2000 to U+203F) also delimit words.
    delimiter_starts = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    is_word_byte[delimiter_starts[:, None] + np.arange(3)] = False
    words = lowered.runs(is_word_byte)
    hashes = [lowered.hashes(words.starts, words.ends)]
    starts = [words.starts]
    for prefix_len in _PREFIX_BYTES:
        starts.append(words.starts[words.ends - words.starts >= prefix_len])
        hashes.append(
            lowered.hashes(starts[-1], starts[-1] + prefix_len) + GOLDEN_GAMMA
        )
    return _Features(np.concatenate(hashes), np.concatenate(starts))


def _split_sentences(block: TextBlock) -> Spans:
    """Split texts into sentences at newlines and after words ending in ``.``, ``!`` or ``?``."""
    words = block.words()
    is_boundary = np.zeros(len(words.starts) + 1, bool)
    is_boundary[1:] = _IS_SENTENCE_END[block.data[words.ends - 1]]
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(block.data == ord("\n")))
    ] = True
    is_boundary[words.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = words.starts[boundaries[:-1]]
    ends = words.ends[boundaries[1:] - 1]
    return Spans(starts, ends, np.searchsorted(boundaries, words.offsets))


def _find_cue_hits(
    block: TextBlock, cues: pd.Index
) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Return the sentence spans and the sorted, distinct (sentence, cue) index pairs."""
    sentences = _split_sentences(block)
    features = _features(block)
    cue_ids = cues.get_indexer(features.hashes)
    sentence_ids = (
        np.searchsorted(sentences.starts, features.starts[cue_ids >= 0], "right") - 1
    )
    pairs = distinct((sentence_ids << 32) | cue_ids[cue_ids >= 0])
    return sentences, pairs >> 32, pairs & 0xFFFFFFFF


def _sample_training_documents(
    documents: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample ``draw, text, label`` rows within the document and byte limits.

    Near-duplicates with the same label are dropped; otherwise every word of a heavily duplicated
    text would become a cue. Only tables of bounded size are broadcast.
    """
    spark = documents.sparkSession
    valid_labels = labels.where(col("toxic").cast("int").isin(0, 1))
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("label")
    )
    matched_labels = materialize(
        deduped_labels.join(documents.select("doc_id").distinct(), "doc_id")
    )
    candidates = materialize(
        documents.select("doc_id", "text")
        .where(octet_length("text") <= settings.most_bytes)
        .join(
            broadcast(
                sample_by_hash(matched_labels, "doc_id", settings.most_documents)
            ),
            "doc_id",
        )
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
        .withColumns({"draw": xxhash64("text"), "size": octet_length("text")})
        .withColumn("sketches", arrow_udf(_minhash_bands, "array<bigint>")("text"))
    )
    first_by_hash = F.min(struct("draw", "size", "label", "sketches")).alias("first")
    seen_buckets = set()
    selected_hashes = []
    total_bytes = 0
    for row in sorted(
        candidates.groupBy("doc_id").agg(first_by_hash).select("first.*").collect()
    ):
        buckets = {(row.label, band_hash) for band_hash in row.sketches}
        if (
            seen_buckets.isdisjoint(buckets)
            and total_bytes + row.size <= settings.most_bytes
        ):
            selected_hashes.append([row.draw])
            total_bytes += row.size
        seen_buckets |= buckets
    selected_df = broadcast(
        create_small_dataframe(spark, selected_hashes, "draw bigint")
    )
    return candidates.join(selected_df, "draw", "left_semi").select(
        "draw", "text", "label"
    )


def _minhash_bands(texts: pa.Array) -> pa.Array:
    """Return each text's LSH band hashes (two MinHash values each) for near-duplicate detection."""
    signatures = np.concatenate(
        [min_hashes(block, 2 * _NUM_LSH_BANDS) for block in text_blocks(texts)]
    )
    return pa.array(
        list((mix64(signatures[:, ::2]) + signatures[:, 1::2]).view(np.int64))
    )


def _select_toxic_features(
    sample_df: DataFrame, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most associated with toxicity and their log-likelihood ratios (LLR)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"], _COUNTING_BLOCK_BYTES):
                yield _document_counts(block, batch["label"].to_numpy()[block.rows])

    prior = sample_df.agg((F.sum("label") + 1) / (count("*") + 2)).first()[0] or 0.5
    num_toxic = col("toxic")
    num_clean = col("all") - col("toxic")
    llr = num_toxic * log(num_toxic / col("all") / prior) + zeroifnull(
        num_clean * log(num_clean / col("all") / (1 - prior))
    )
    top_features = (
        sample_df.mapInArrow(
            count_partition, "feature bigint, toxic bigint, all bigint"
        )
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"))
        .where(
            (num_toxic >= 2)
            & (num_toxic * (1 - prior) >= settings.least_odds * num_clean * prior)
        )
        .select("feature", llr.alias("evidence"))
        .orderBy(desc("evidence"), "feature")
        .limit(settings.most_cues)
        .toArrow()
    )
    return (
        top_features["feature"].to_numpy().view(np.uint64),
        top_features["evidence"].to_numpy(),
    )


def _document_counts(block: TextBlock, labels: np.ndarray) -> pa.RecordBatch:
    features = _features(block)
    row_ids = np.searchsorted(block.offsets, features.starts, "right") - 1
    is_first_in_doc = ~pd.Index(
        features.hashes + mix64(row_ids.view(np.uint64))
    ).duplicated()
    codes, unique_hashes = pd.factorize(features.hashes[is_first_in_doc])
    num_toxic = np.bincount(
        codes, labels[row_ids[is_first_in_doc]], len(unique_hashes)
    ).astype(np.int64)
    counts = {
        "toxic": num_toxic,
        "all": np.bincount(codes, minlength=len(unique_hashes)),
    }
    return pa.record_batch({"feature": unique_hashes.view(np.int64)} | counts)


def _build_bags(sample_df: DataFrame, cue_hashes: np.ndarray) -> Bags:
    def find_partition_hits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cues = pd.Index(cue_hashes)
        for batch in batches:
            for block in text_blocks(batch["text"]):
                sentences, sentence_ids, cue_ids = _find_cue_hits(block, cues)
                offsets = np.searchsorted(sentence_ids, sentences.offsets).astype(
                    np.int32
                )
                yield pa.record_batch(
                    {
                        "draw": batch["draw"][block.rows],
                        "label": batch["label"][block.rows],
                        "sentences": sentences.counts,
                        "opens": pa.ListArray.from_arrays(
                            offsets, run_start_mask(sentence_ids)
                        ),
                        "cues": pa.ListArray.from_arrays(
                            offsets, cue_ids.astype(np.int32)
                        ),
                    }
                )

    schema = "draw bigint, label int, sentences bigint, opens array<boolean>, cues array<int>"
    hits_df = sample_df.mapInArrow(find_partition_hits, schema).where(
        col("sentences") > 0
    )
    hits_table = hits_df.toArrow().sort_by("draw")
    first_hit_masks, cues = (
        hits_table[name].combine_chunks() for name in ("opens", "cues")
    )
    is_first_hit = first_hit_masks.flatten().to_numpy(zero_copy_only=False)
    hit_sentence_counts = segment_sums(
        is_first_hit, sizes_to_offsets(first_hit_masks.value_lengths().to_numpy())
    )
    return Bags(
        labels=hits_table["label"].to_numpy(),
        plain=hits_table["sentences"].to_numpy() - hit_sentence_counts,
        instance_bag=segment_ids(hit_sentence_counts),
        hit_instance=np.cumsum(is_first_hit) - 1,
        hit_feature=cues.flatten().to_numpy(),
    )
