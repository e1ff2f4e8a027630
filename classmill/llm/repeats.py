"""Exact substring deduplication: keep only the first occurrence of each long byte string.

A suffix array of the whole corpus does not fit in one task, so the corpus is partitioned to
co-locate identical *windows* (substrings of the minimum length):

1. A window's *seed* is its minimizer, the substring with the smallest hash. Seeds are counted
   across the corpus, and a window whose seed is unique cannot be a duplicate.
2. Each remaining window gets a partition key, its *cell*, from its seed. Adjacent seeds usually map
   to the same cell, so whole passages are shuffled and each byte is sent about once.
3. A Burrows-Wheeler index over a bucket of cells finds identical windows, and all but the first are
   removed. Hashes are only used for partitioning; equality is always checked on the bytes.
4. A cell too large for one index is split into parts. The first occurrences in each part go through
   another pass, with each window as its own seed, until no cell is oversized.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from classmill.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    mix64,
    segment_ids,
    concat_ranges,
    iter_sorted_groups,
)
from classmill.llm.bwt import StringIndex
from classmill.llm.corpus import doc_id, materialize
from classmill.llm.tally import CorpusTally, KeySpec, Tally, KeyTotals
from classmill.llm.texts import TextBlock, text_blocks
from classmill.operators.joins import Lookup
from classmill.session import get_parallelism

# Suffix sorting takes one round per doubling of the longest string, so passage length is capped.
_PASSAGE_BYTES = 1_024
# Small cells are grouped into buckets: one per this many corpus bytes, only some of which repeat.
_CORPUS_BYTES_PER_BUCKET = 256 << 10
_BUCKETS_PER_TASK = 512
_SEED_BLOCK_BYTES = 64 << 10

_PASSAGE_SCHEMA = (
    "doc_id bigint, variant bigint, offset bigint, size bigint, text binary"
)
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary"


@dataclass(frozen=True)
class RepeatSettings:
    """Minimum repeat length and approximate maximum input size per index, both in bytes."""

    min_length: int = 100
    index_bytes: int = 1 << 20

    def __post_init__(self):
        if not 0 < 8 * self.min_length <= self.index_bytes:
            raise ValueError(
                "min_length must be positive, and an eighth of index_bytes at most"
            )


def remove_repeats(
    documents: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove repeats, returning ``doc_id, n_bytes, removed, kept`` for each ``doc_id, text`` row.

    A byte of the UTF-8 text is removed if a window covering it also occurs earlier: in a document
    with a smaller id, or at a lower offset in the same one. Windows never cross documents and are
    compared against the original input. ``removed`` lists the maximal removed byte ranges, end
    exclusive. ``kept`` holds the remaining bytes; it is binary because a range can split a
    multi-byte character.

    Null text is treated as empty, and long texts are never truncated. Rows with a null id are
    excluded from matching and kept intact. Duplicate rows count as one document and get the same
    result; different texts with the same id are ordered by hash. Empty input returns no rows, and
    other columns are ignored.
    """
    text = coalesce(col("text").cast("binary"), lit(b"")).alias("text")
    texts = documents.select(doc_id(), xxhash64("text").alias("variant"), text)
    spans = materialize(
        _find_repeated_ranges(texts.where(col("doc_id").isNotNull()), settings)
        .groupBy("doc_id", "variant")
        .agg(collect_list(array("offset", "size")).alias("spans"))
    )
    # Avoid a broadcast join: the spans grow with the corpus and Spark underestimates their size.
    texts_with_spans = texts.join(spans.hint("merge"), ["doc_id", "variant"], "left")
    return texts_with_spans.mapInArrow(_remove_spans_from_batches, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _SearchPass:
    """Parameters for one partition-and-search pass. ``number`` salts its hashes."""

    number: int
    window: int
    index_bytes: int

    @property
    def seed(self) -> int:
        return self.window if self.number else math.ceil(self.window / 3)

    @property
    def stretch(self) -> int:
        """Chunk size per cell key. Even stored separately, a chunk's windows fill half an index."""
        return self.index_bytes // (2 * self.window)

    @property
    def passage_windows(self) -> int:
        max_passage_bytes = min(
            max(_PASSAGE_BYTES, 4 * self.window), self.index_bytes // 4
        )
        return max_passage_bytes - self.window + 1


def _find_repeated_ranges(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return possibly overlapping byte ranges that cover exactly the windows seen earlier."""
    passages = texts.withColumn("offset", lit(0).cast("bigint"))
    repeated_ranges = []
    for pass_number in itertools.count():
        step = _SearchPass(pass_number, settings.min_length, settings.index_bytes)
        results = materialize(_search_passages(passages, step))
        repeated_ranges.append(results.where(col("text").isNull()).drop("text"))
        passages = results.where(col("text").isNotNull()).drop("size")
        if passages.isEmpty():
            return reduce(DataFrame.unionByName, repeated_ranges)


def _search_passages(passages: DataFrame, step: _SearchPass) -> DataFrame:
    """Run one pass, returning repeated ranges (null text) and passages that need another pass."""
    seed_spec = KeySpec(
        partial(_seed_tally, step=step), (step.window - step.seed + 2) / 2
    )
    tally = CorpusTally(passages, seed_spec, may_merge=True)
    shared = tally.apply(
        partial(_find_shared_passages, step=step), f"{_PASSAGE_SCHEMA}, cell bigint"
    )
    n_buckets = 1 + tally.size // min(_CORPUS_BYTES_PER_BUCKET, step.index_bytes // 4)
    # Later passes use far more buckets so that the same cells do not keep colliding.
    bucket_id = pmod(xxhash64("cell"), n_buckets * 4**step.number)
    shared = materialize(shared).withColumn("bundle", bucket_id).drop("cell")

    n_tasks = max(
        get_parallelism(passages.sparkSession), n_buckets // _BUCKETS_PER_TASK
    )
    oversized_buckets = Lookup(
        _find_oversized_buckets(shared, step, n_tasks), ["bundle"]
    )
    salt = pmod(xxhash64("doc_id", "variant", "offset"), col("parts"))
    partition_id = pmod(col("bundle") + col("part"), lit(n_tasks)).cast("int")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_sorted_groups(batches, ["bundle", "part"]):
            yield from _search_bucket(rows, step.window)

    return (
        oversized_buckets.join(shared)
        .withColumn("part", zeroifnull(salt))
        .repartitionById(n_tasks, partition_id)
        .sortWithinPartitions("bundle", "part")
        .mapInArrow(search_partition, _PASSAGE_SCHEMA)
    )


def _find_oversized_buckets(
    shared: DataFrame, step: _SearchPass, n_tasks: int
) -> DataFrame:
    """Return the buckets too large to search at once, with the number of ``parts`` to split into.

    The first pass does most of the work, so it also splits buckets larger than twice the average
    task's input, and uses small parts. Later passes use index-sized parts, which guarantees that
    each pass shrinks the remaining input.
    """
    max_bytes = part_bytes = step.index_bytes
    if not step.number:
        bytes_per_task = (shared.agg(F.sum("size")).first()[0] or 0) // n_tasks
        max_bytes = min(
            max(2 * bytes_per_task, step.index_bytes // 4), step.index_bytes
        )
        part_bytes = max_bytes // 4
    sizes = shared.groupBy("bundle").agg(F.sum("size").alias("size"))
    n_parts = ceil(col("size") / part_bytes).alias("parts")
    return sizes.where(col("size") > max_bytes).select("bundle", n_parts)


class _Seeds(NamedTuple):
    """Runs of ``count`` consecutive windows sharing a seed, from offset ``start`` in ``row``."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    key: np.ndarray


def _find_seeds(texts: pa.ChunkedArray, step: _SearchPass) -> _Seeds:
    seeds_by_block = [
        _block_seeds(block, step) for block in text_blocks(texts, _SEED_BLOCK_BYTES)
    ]
    return _Seeds(*map(np.concatenate, zip(*seeds_by_block)))


def _block_seeds(block: TextBlock, step: _SearchPass) -> _Seeds:
    hashes = _substring_hashes(block, step.seed, step.number)
    minima = hashes
    for shift in _doubling_shifts(1, step.window - step.seed + 1):
        minima = np.minimum(minima[:-shift], minima[shift:])
    # A run also ends when its seed slides out of the window, even if the next seed is identical.
    is_run_start = run_start_mask(minima)
    is_run_start[1:] |= (hashes[: len(minima)] == minima)[:-1]
    is_run_start[block.offsets[block.offsets < len(is_run_start)]] = True
    starts = np.flatnonzero(is_run_start)
    row = segment_ids(np.diff(np.searchsorted(starts, block.offsets)))
    ends = np.minimum(
        np.append(starts, len(minima))[1:], block.offsets[row + 1] - step.window + 1
    )
    has_full_window = starts < ends
    starts = starts[has_full_window]
    ends = ends[has_full_window]
    row = row[has_full_window]
    local_starts = starts - block.offsets[row]
    return _Seeds(
        row + block.rows.start, local_starts, ends - starts, mix64(minima[starts])
    )


def _substring_hashes(block: TextBlock, length: int, salt: int) -> np.ndarray:
    hashes = block.octets() << (8 * max(8 - length, 0))
    hashes += np.uint64(salt + 1)
    hashes *= GOLDEN_GAMMA
    hashes ^= hashes >> 29
    for shift in _doubling_shifts(8, length):
        hashes = (
            hashes[:-shift] * np.uint64(int(GOLDEN_GAMMA) + 2 * shift) + hashes[shift:]
        )
    return hashes


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding window from ``width`` to ``target_width`` by doubling."""
    while width < target_width:
        shift = min(width, target_width - width)
        yield shift
        width += shift


def _deduplicate_rows(rows: pa.Table) -> pa.Table:
    """Drop duplicate rows from a shard, since they count as one document."""
    keys = rows.drop_columns("text").append_column(
        "size", pc.binary_length(rows["text"])
    )
    is_duplicate = keys.to_pandas().duplicated().to_numpy()
    return rows.filter(~is_duplicate) if is_duplicate.any() else rows


def _seed_tally(rows: pa.Table, step: _SearchPass) -> Tally:
    """Count seeds, tagging each with its chunk's hash. A seed's smallest tag is its cell key."""
    rows = _deduplicate_rows(rows)
    seeds = _find_seeds(rows["text"], step)
    ids, variants = (
        rows[name].to_numpy().view(np.uint64) for name in ("doc_id", "variant")
    )
    chunk_ids = (rows["offset"].to_numpy()[seeds.row] + seeds.start) // step.stretch
    chunk_hashes = (
        mix64((mix64(ids) ^ variants)[seeds.row] + chunk_ids.view(np.uint64)) >> 32
    )
    return Tally.of(seeds.key, marks=chunk_hashes)


def _find_shared_passages(
    rows: pa.Table, totals: KeyTotals, step: _SearchPass
) -> pa.Table:
    """Select windows with a repeated seed and merge adjacent ones in the same cell into passages."""
    rows = _deduplicate_rows(rows)
    seeds = _find_seeds(rows["text"], step)
    _, counts, chunk_hashes = totals.of(seeds.key)
    cell_keys = np.where(counts > 1, chunk_hashes.astype(np.int64), -1)
    run_starts = np.flatnonzero(run_start_mask(cell_keys) | run_start_mask(seeds.row))
    n_windows = np.add.reduceat(seeds.count, run_starts) * (cell_keys[run_starts] >= 0)
    n_passages = -(-n_windows // step.passage_windows)
    run_ids = segment_ids(n_passages)
    offsets = (
        concat_ranges(np.zeros_like(n_passages), n_passages) * step.passage_windows
    )
    sizes = (
        np.minimum(n_windows[run_ids] - offsets, step.passage_windows) + step.window - 1
    )
    seed_idx = run_starts[run_ids]
    passages = _build_passages(
        rows, seeds.row[seed_idx], seeds.start[seed_idx] + offsets, sizes
    )
    return passages.append_column("cell", pa.array(cell_keys[seed_idx]))


def _build_passages(
    rows: pa.Table,
    row_idx: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    with_text: bool = True,
) -> pa.Table:
    """Build a passage table from byte ranges in ``rows``, with document-relative offsets."""
    texts = [None] * len(row_idx)
    if with_text:
        source_texts = rows["text"].to_pylist()
        ranges = zip(row_idx.tolist(), starts.tolist(), (starts + sizes).tolist())
        texts = [source_texts[i][start:end] for i, start, end in ranges]
    return pa.table(
        {
            "doc_id": rows["doc_id"].to_numpy()[row_idx],
            "variant": rows["variant"].to_numpy()[row_idx],
            "offset": rows["offset"].to_numpy()[row_idx] + starts,
            "size": sizes,
            "text": pa.array(texts, pa.binary()),
        }
    )


def _search_bucket(rows: pa.Table, window_size: int) -> Iterator[pa.RecordBatch]:
    rows = rows.sort_by([("doc_id", "ascending"), ("variant", "ascending")])
    index = StringIndex(rows["text"].to_pylist())
    is_group_start = index.common_prefixes(window_size) < window_size
    is_window = index.remaining[index.suffixes] >= window_size
    windows = index.suffixes[is_window]
    is_group_start = is_group_start[is_window]

    # Pack the document rank and window offset into a single sort key.
    doc_rank = np.cumsum(
        run_start_mask(rows["doc_id"].to_numpy())
        | run_start_mask(rows["variant"].to_numpy())
    )
    base_keys = (doc_rank << 32) + rows["offset"].to_numpy() - index.offsets[:-1]
    sort_keys = np.repeat(base_keys, np.diff(index.offsets))[windows] + windows
    min_keys = np.minimum.reduceat(sort_keys, np.flatnonzero(is_group_start))
    is_duplicate = sort_keys > min_keys[np.cumsum(is_group_start) - 1]

    def merge_windows(
        window_starts: np.ndarray, with_text: bool
    ) -> list[pa.RecordBatch]:
        mask = np.zeros(len(index.suffixes), bool)
        mask[window_starts] = True
        starts, ends = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
        row_idx = np.searchsorted(index.offsets, starts, "right") - 1
        sizes = ends - starts + window_size - 1
        return _build_passages(
            rows, row_idx, starts - index.offsets[row_idx], sizes, with_text
        ).to_batches()

    yield from merge_windows(windows[is_duplicate], with_text=False)
    if rows["parts"][0].is_valid:
        yield from merge_windows(windows[~is_duplicate], with_text=True)


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"], 4 << 20):
            removed = [
                _merge_spans(spans or [])
                for spans in batch["spans"][block.rows].to_pylist()
            ]
            deduped = [
                _remove_spans(text, spans)
                for text, spans in zip(block.texts(), removed)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][block.rows],
                    "n_bytes": np.diff(block.offsets),
                    "removed": pa.array(removed, pa.list_(_SPAN_TYPE)),
                    "kept": pa.array(deduped, pa.binary()),
                }
            )


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ``(start, size)`` spans into ``(start, end)`` ranges."""
    merged = []
    for start, size in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], start + size)
        else:
            merged.append((start, start + size))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *itertools.chain.from_iterable(spans), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
