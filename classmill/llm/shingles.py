"""Convert documents to sets of word n-grams (shingles) in a global order, rarest first."""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, monotonically_increasing_id, size

from classmill.llm.arrays import distinct
from classmill.llm.corpus import doc_id
from classmill.llm.tally import CorpusTally, KeySpec, Tally, KeyTotals
from classmill.llm.texts import text_blocks, window_hashes

_BYTES_PER_WORD = 6
# A shingle's global sort key is its frequency class followed by this many bits of its hash.
_HASH_BITS = 57

_SET_SCHEMA = "doc_id bigint, n_shingles bigint, profile binary, shared array<bigint>"


def build_ordered_sets(
    documents: DataFrame, ngram: int, threshold: Fraction
) -> DataFrame:
    """Return ``doc_id, n_shingles, profile, shared`` for each ``doc_id, text`` row.

    Shingles unique to one document cannot contribute to an overlap, so only their count is kept.
    Documents with the same size and *shared* shingles, such as duplicates, have the same similarity
    to every other document and get the same ``profile``. The profile is null if too few shingles
    are shared to reach the threshold. Shared shingles are listed once per profile and shard.
    """
    key_spec = KeySpec(partial(_shingle_tally, ngram=ngram), _BYTES_PER_WORD)
    tally = CorpusTally(documents.select(doc_id(), "text"), key_spec)
    return tally.apply(
        partial(_order_sets, ngram=ngram, threshold=threshold), _SET_SCHEMA
    )


def aggregate_profiles(sets: DataFrame) -> DataFrame:
    """Return one row per profile, with its document count as ``weight``.

    ``node`` is nondeterministic, so materialize the result to keep it stable.
    """
    return (
        sets.filter(col("profile").isNotNull())
        .groupBy("profile", "n_shingles")
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("weight"),
            first("shared", ignorenulls=True).alias("shared"),
        )
        .withColumns(
            {"node": monotonically_increasing_id(), "n_shared": size("shared")}
        )
    )


def _shingle_sets(texts: pa.ChunkedArray, ngram: int) -> Iterator[np.ndarray]:
    for block in text_blocks(texts):
        words = block.words()
        hashes = block.lowered().hashes(words.starts, words.ends)
        windows = window_hashes(hashes, ngram)
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= ngram:
                yield distinct(windows[start : end - ngram + 1])
            else:
                yield window_hashes(hashes[start:end], max(end - start, 1))


def _shingle_tally(rows: pa.Table, ngram: int) -> Tally:
    return Tally.of(np.concatenate(list(_shingle_sets(rows["text"], ngram))))


def _order_sets(
    rows: pa.Table, totals: KeyTotals, ngram: int, threshold: Fraction
) -> pa.Table:
    sets = list(_shingle_sets(rows["text"], ngram))
    sizes = [len(shingles) for shingles in sets]
    hashes, counts, _ = totals.of(np.concatenate(sets))
    frequency_class = np.frexp(counts)[1].astype(np.int64)
    sort_keys = (frequency_class << _HASH_BITS) | (hashes >> (64 - _HASH_BITS)).view(
        np.int64
    )

    profiles, shared_lists, seen = [], [], set()
    for document_id, doc_keys in zip(
        rows["doc_id"].to_pylist(), np.split(sort_keys, np.cumsum(sizes)[:-1])
    ):
        shared = doc_keys[doc_keys >= 1 << _HASH_BITS]
        profile = None
        if (
            document_id is not None
            and len(doc_keys)
            and len(shared) >= math.ceil(threshold * len(doc_keys))
        ):
            shared.sort()
            profile = xxhash.xxh3_128_digest(shared, seed=len(doc_keys))
        profiles.append(profile)
        shared_lists.append(shared if profile and profile not in seen else None)
        seen.add(profile)
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_shingles": pa.array(sizes, pa.int64()),
            "profile": pa.array(profiles, pa.binary()),
            "shared": pa.array(shared_lists, pa.list_(pa.int64())),
        }
    )
