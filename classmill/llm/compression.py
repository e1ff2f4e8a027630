"""Quality filters based on word and line repetition and on compression ratio bands.

The compression ratio of prose falls in a narrow band that depends on its length. Text below the
band is repetitive, and text above it is noise such as an encoded file. The document-level ratio
detects long-range repetition, while ratios of fixed-size chunks detect low-quality sections that
would otherwise average out. The default bands are wide enough for prose in any script, and
``fit_bands`` narrows them to a corpus.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, floor, when
from pyspark.sql.pandas.types import from_arrow_type

from classmill.llm.arrays import run_start_mask, mix64, segment_ids, segment_sums
from classmill.llm.texts import (
    Spans,
    TextBlock,
    min_hashes,
    text_blocks,
    window_hashes,
    window_starts,
)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WINDOW = 3
_STEPS_PER_BAND = 1_000

_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_RATIO_COLUMNS = [
    "ratio",
    "least_ratio",
    "most_ratio",
    "repetitive_share",
    "incompressible_share",
]
_METRICS_TYPE = pa.struct(
    [(name, pa.int64()) for name in _COUNT_COLUMNS]
    + [(name, pa.float64()) for name in _RATIO_COLUMNS]
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    ``bands`` lists ``(length in bytes, min ratio, max ratio)``, where the ratio is compressed size
    over raw size at zstandard's ``level``. Bounds are interpolated over the logarithm of the length
    and clamped outside the listed range. ``most_odd_share`` is the maximum fraction of a document's
    bytes in outlier chunks, whose ratio is outside the band for the chunk's length.
    """

    least_words: int = 50
    most_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = (
        (64, 0.50, 1.25),
        (256, 0.36, 0.95),
        (1_024, 0.27, 0.78),
        (4_096, 0.22, 0.68),
        (16_384, 0.18, 0.62),
        (65_536, 0.15, 0.58),
        (262_144, 0.13, 0.56),
    )
    chunk_bytes: int = 2_048
    most_odd_share: float = 0.3
    level: int = 3

    def __post_init__(self):
        lengths = [length for length, _, _ in self.bands]
        if (
            not lengths
            or lengths != sorted(set(lengths))
            or min(self.chunk_bytes, *lengths) < 1
        ):
            raise ValueError(
                "the bands need positive, rising lengths, and a chunk at least a byte"
            )

    def band(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum compression ratio for each text length."""
        knots, lower, upper = np.array(self.bands).T
        log_len = np.log(np.maximum(lengths, 1))
        return np.interp(log_len, np.log(knots), lower), np.interp(
            log_len, np.log(knots), upper
        )


def fit_bands(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    iqr_factors: tuple[float, float] = (2.0, 6.0),
    min_documents: int = 100,
) -> QualityRules:
    """Return the rules with each band narrowed to the compression ratios observed in the corpus.

    Each in-band document is assigned to the band nearest to its length. A cluster of duplicates
    counts once so that it cannot skew the bounds. The new bounds lie ``iqr_factors`` interquartile
    ranges below the first and above the third quartile. Bands never widen, and those with fewer
    than ``min_documents`` documents are unchanged, as are all bands for empty input. Only a
    fixed-size histogram is collected to the driver.

    Writing systems compress differently, so fit each one separately for a multilingual corpus.
    """

    @arrow_udf("band bigint, step bigint, family bigint")
    def assign_bands_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_assign_bands(block, rules) for block in text_blocks(texts)]
        )

    assignments = documents.select(assign_bands_udf("text").alias("place")).select(
        "place.*"
    )
    clusters = assignments.groupBy("band", "family").agg(
        floor(avg("step")).alias("step")
    )
    bins = clusters.where(col("step").between(0, _STEPS_PER_BAND - 1)).groupBy(
        "band", "step"
    )
    histogram = np.zeros((len(rules.bands), _STEPS_PER_BAND), np.int64)
    for band, bin_index, count in bins.count().collect():
        histogram[band, bin_index] = count

    def narrow_band(
        length: int, lower: float, upper: float, counts: np.ndarray
    ) -> tuple:
        if counts.sum() < min_documents:
            return length, lower, upper
        q1, q3 = np.searchsorted(np.cumsum(counts) / counts.sum(), [0.25, 0.75]) + [
            0,
            1,
        ]
        bounds = np.array(
            [q1 - iqr_factors[0] * (q3 - q1), q3 + iqr_factors[1] * (q3 - q1)]
        )
        return length, *np.interp(bounds, [0, _STEPS_PER_BAND], [lower, upper]).tolist()

    bands = (narrow_band(*band, counts) for band, counts in zip(rules.bands, histogram))
    return replace(rules, bands=tuple(bands))


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics and ``base_failed, kept, reason`` for each ``doc_id, text`` row.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` the words in trigrams that occur more than
    once in the document. The base rules reject documents with too few words or too many repeated
    words; the rest are checked against the compression bands. ``reason`` is the first failed rule,
    or null if the document passes.

    Rows are evaluated independently in one pass without a shuffle, so duplicate rows get identical
    results and null IDs pass through. Null text is treated as empty: it fails as too short and has
    a null ratio. Long documents are not truncated, and thresholds are inclusive. Empty input
    returns no rows, and extra columns are ignored.
    """
    metrics_df = documents.select(
        "doc_id", _compute_metrics(col("text"), rules).alias("measures")
    )
    too_short = col("n_words") < rules.least_words
    too_many_repeats = 100 * col("n_repeat_words") > rules.most_repeat_percent * col(
        "n_words"
    )
    chunks_failed = (
        col("repetitive_share") + col("incompressible_share") > rules.most_odd_share
    )
    mostly_repetitive = col("repetitive_share") >= col("incompressible_share")
    reason = (
        when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(col("ratio") < col("least_ratio"), "repetitive")
        .when(col("ratio") > col("most_ratio"), "incompressible")
        .when(chunks_failed & mostly_repetitive, "repetitive_chunks")
        .when(chunks_failed, "incompressible_chunks")
    )
    status = {
        "base_failed": too_short | too_many_repeats,
        "kept": reason.isNull(),
        "reason": reason,
    }
    return metrics_df.select("doc_id", "measures.*").withColumns(status)


def _assign_bands(block: TextBlock, rules: QualityRules) -> pa.StructArray:
    """Return each text's nearest band, histogram bin within its ratio bounds, and MinHash key."""
    compress = zstandard.ZstdCompressor(level=rules.level).compress
    sizes = np.maximum(np.diff(block.offsets), 1)
    ratios = np.array([len(compress(text)) for text in block.texts()]) / sizes
    lengths, (lower, upper) = np.array(rules.bands)[:, 0], rules.band(sizes)
    return pa.record_batch(
        {
            "band": np.searchsorted(np.sqrt(lengths[:-1] * lengths[1:]), sizes),
            "step": np.floor(
                _STEPS_PER_BAND * (ratios - lower) / (upper - lower)
            ).astype(np.int64),
            "family": min_hashes(block, 1).ravel().view(np.int64),
        }
    ).to_struct_array()


def _compute_metrics(text: Column, rules: QualityRules) -> Column:
    @arrow_udf(from_arrow_type(_METRICS_TYPE))
    def compute_metrics_udf(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=rules.level)
        parts = []
        for block in text_blocks(texts):
            metrics = _word_counts(block) | _compression_ratios(
                block, compressor, rules
            )
            columns = [
                pa.array(metrics[f.name], f.type, from_pandas=True)
                for f in _METRICS_TYPE
            ]
            parts.append(
                pa.StructArray.from_arrays(columns, fields=list(_METRICS_TYPE))
            )
        return pa.concat_arrays(parts)

    return compute_metrics_udf(text)


def _word_counts(block: TextBlock) -> dict[str, np.ndarray]:
    words = block.words()
    continuation_bytes = segment_sums((block.data & 0xC0) == 0x80, block.offsets)
    lines_by_doc = (
        [line for line in text.split(b"\n") if line.strip()] for text in block.texts()
    )
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(words.ends - words.starts, words.offsets)
        - continuation_bytes,
        "n_symbols": segment_sums(_IS_SYMBOL[block.data], block.offsets),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_by_doc]
        ),
        "n_repeat_words": segment_sums(
            _in_repeated_window(block, words), words.offsets
        ),
    }


def _in_repeated_window(block: TextBlock, words: Spans) -> np.ndarray:
    starts, counts = window_starts(words.offsets, _REPEAT_WINDOW)
    hashes = window_hashes(block.hashes(words.starts, words.ends), _REPEAT_WINDOW)[
        starts
    ]
    hashes += mix64(segment_ids(counts).view(np.uint64))
    order = np.argsort(hashes)
    duplicate_idx = np.flatnonzero(~run_start_mask(hashes[order]))
    repeated_starts = starts[
        np.concatenate([order[duplicate_idx - 1], order[duplicate_idx]])
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return is_repeated


def _compression_ratios(
    block: TextBlock, compressor: zstandard.ZstdCompressor, rules: QualityRules
) -> dict[str, np.ndarray]:
    compressed_sizes, chunks = [], []
    for row, text in enumerate(block.texts()):
        compressed_sizes.append(len(compressor.compress(text)))
        if len(text) > rules.chunk_bytes:
            for start in range(0, len(text), rules.chunk_bytes):
                chunk = text[start : start + rules.chunk_bytes]
                chunks.append((row, len(chunk), len(compressor.compress(chunk))))
    rows, chunk_sizes, chunk_compressed_sizes = (
        np.array(chunks, np.int64).reshape(-1, 3).T
    )
    chunk_lower, chunk_upper = rules.band(chunk_sizes)
    sizes = np.diff(block.offsets)

    def byte_fraction(chunk_mask: np.ndarray) -> np.ndarray:
        return np.bincount(rows, chunk_sizes * chunk_mask, len(sizes)) / np.maximum(
            sizes, 1
        )

    lower, upper = rules.band(sizes)
    return {
        "ratio": np.array(compressed_sizes) / np.where(sizes > 0, sizes, np.nan),
        "least_ratio": lower,
        "most_ratio": upper,
        "repetitive_share": byte_fraction(
            chunk_compressed_sizes < chunk_lower * chunk_sizes
        ),
        "incompressible_share": byte_fraction(
            chunk_compressed_sizes > chunk_upper * chunk_sizes
        ),
    }
