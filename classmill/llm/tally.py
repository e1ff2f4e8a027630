"""Look up the corpus-wide frequency of each text's keys (words, shingles, seeds).

A plain join would shuffle one row per word in the corpus, with common words as hot keys. Instead,
texts are partitioned into *shards* of bounded size. Each shard pre-aggregates its keys and sends
one packed row to each *bucket* of the key space. Each bucket sums the counts and responds with one
packed row per shard, and a cogroup joins the responses back to the texts. A key that occurs in
every text therefore costs one entry per shard, and no count table is ever broadcast or collected.

On a very large corpus, each packed row would hold only a key or two, and a bucket would receive
rows from millions of shards. *Relays* then add an intermediate aggregation stage. Each acts as a
bucket for a subset of the shards over a wider key range, and as a shard for the buckets in that
range. Results are the same either way.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from classmill.llm.arrays import run_start_mask
from classmill.llm.corpus import materialize
from classmill.session import get_parallelism

SHARD_BYTES = 8 << 20
_KEYS_PER_BUCKET = 1 << 20
_GROUPS_PER_TASK = 16
# Maximum number of rows a shard sends. With more buckets than this, rows go through relays.
_MOST_RECEIVERS = 4_096

_PACKET_SCHEMA = "sender int, receiver int, keys binary, counts binary, marks binary"


class Tally(NamedTuple):
    """64-bit key hashes with counts (aggregated by sum) and 32-bit marks (aggregated by min)."""

    keys: np.ndarray
    counts: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts=1, marks=0) -> "Tally":
        """Build a tally from unsorted occurrences. A scalar count or mark applies to every key."""
        counts = np.asarray(counts, np.int64)
        marks = np.asarray(marks, np.uint32)
        return cls(
            keys,
            np.broadcast_to(counts, keys.shape),
            np.broadcast_to(marks, keys.shape),
        )

    def take(self, indices: np.ndarray | slice) -> "Tally":
        return Tally(self.keys[indices], self.counts[indices], self.marks[indices])

    def combined(self) -> tuple["Tally", np.ndarray]:
        """Aggregate by key and return the sorted tally plus each input entry's index in it."""
        order = np.argsort(self.keys)
        keys = self.keys[order]
        is_run_start = run_start_mask(keys)
        starts = np.flatnonzero(is_run_start)
        inverse = np.empty(len(order), np.int32)
        inverse[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
        counts = np.add.reduceat(self.counts[order], starts)
        return (
            Tally(keys[starts], counts, np.minimum.reduceat(self.marks[order], starts)),
            inverse,
        )


@dataclass(frozen=True)
class KeySpec:
    """Defines the keys to count. ``find`` extracts about one per ``bytes_per_key`` from a table.

    Unless ``exact`` is set, keys are shuffled as their bucket plus 32 bits. About one in 4,000 then
    collides with another key, so totals are upper bounds, though consistent across lookups.
    Totals below ``least`` are omitted from responses and read as 0.
    """

    find: Callable[[pa.Table], Tally]
    bytes_per_key: float
    exact: bool = False
    least: int = 2


@dataclass(frozen=True)
class _ShuffleStage:
    """One shuffle towards the ``buckets``, which are equal ranges of the key space.

    Each receiver handles the keys of ``span`` buckets for one in every ``span`` senders. With a
    span of 1, the receivers are the buckets themselves.
    """

    buckets: int
    exact: bool
    span: int = 1

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Map keys to slots: the full key if exact, otherwise its bucket and low 32 bits.

        Sorting by slot also sorts by bucket.
        """
        return (
            keys if self.exact else (self._range_of(keys) << 32) | (keys & 0xFFFFFFFF)
        )

    def send(self, sender: int, occurrences: Tally) -> pa.Table:
        """Pre-aggregate a shard's keys and pack them into one row per receiver."""
        return self.forward(
            sender, occurrences._replace(keys=self.slots(occurrences.keys))
        )

    def forward(self, sender: int, entries: Tally) -> pa.Table:
        """Aggregate entries already keyed by slot and pack them into one row per receiver."""
        subtotals, _ = entries.combined()
        buckets = self._range_of(subtotals.keys) if self.exact else subtotals.keys >> 32
        receivers = buckets // self.span * self.span + sender % self.span
        return self._pack(
            subtotals, np.broadcast_to(sender, receivers.shape), receivers
        )

    def reply(
        self, receiver: int, senders: np.ndarray, totals: Tally, least: int
    ) -> pa.Table:
        """Pack the requested totals into one row per sender, dropping those below ``least``."""
        frequent = np.flatnonzero(totals.counts >= least)
        return self._pack(
            totals.take(frequent), senders[frequent], np.full(len(frequent), receiver)
        )

    def unpack(self, packets: pa.Table) -> tuple[Tally, np.ndarray]:
        """Deserialize packed rows into entries keyed by slot, plus the sender of each entry."""
        keys, counts, marks = (
            np.frombuffer(b"".join(packets[name].to_pylist()), dtype)
            for name, dtype in zip(Tally._fields, self._types())
        )
        sizes = pc.binary_length(packets["marks"]).to_numpy() // marks.itemsize
        if keys.itemsize < 8:
            keys = (
                np.repeat(packets["receiver"].to_numpy().astype(np.uint64) << 32, sizes)
                | keys
            )
        return Tally(keys, counts, marks), np.repeat(
            packets["sender"].to_numpy(), sizes
        )

    def _pack(
        self, entries: Tally, senders: np.ndarray, receivers: np.ndarray
    ) -> pa.Table:
        starts = np.flatnonzero(run_start_mask(senders) | run_start_mask(receivers))
        bounds = list(pairwise([*starts, len(senders)]))
        endpoints = {"sender": senders[starts], "receiver": receivers[starts]}
        columns = {name: ids.astype(np.int32) for name, ids in endpoints.items()}
        for name, values, dtype in zip(Tally._fields, entries, self._types()):
            typed = values.astype(dtype, copy=False)
            columns[name] = pa.array(
                [typed[a:b].tobytes() for a, b in bounds], pa.binary()
            )
        return pa.table(columns)

    def _range_of(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> 32) * np.uint64(self.buckets)) >> 32

    def _types(self) -> tuple[str, str, str]:
        """Return the serialized dtypes of keys, counts and marks.

        The upper half of an inexact slot is its bucket id, so it is omitted when the receiver is
        that bucket.
        """
        return "<u8" if self.exact or self.span > 1 else "<u4", "<i8", "<u4"


class KeyTotals:
    """Lookup table of corpus-wide totals for the keys requested by one shard or relay."""

    def __init__(self, responses: pa.Table, stage: _ShuffleStage):
        totals, _ = stage.unpack(responses)
        self._hop = stage
        self._slots = pd.Index(totals.keys)
        # Missing keys resolve to index -1, so append a zero as their default.
        self._counts = np.append(totals.counts, 0)
        self._marks = np.append(totals.marks, np.uint32(0))

    def of(self, keys: np.ndarray) -> Tally:
        return self.of_slots(self._hop.slots(keys))._replace(keys=keys)

    def of_slots(self, slots: np.ndarray) -> Tally:
        indices = self._slots.get_indexer(slots)
        return Tally(slots, self._counts[indices], self._marks[indices])


class CorpusTally:
    """Counts keys across a DataFrame with a ``text`` column, sharded by a hash of the whole row.

    An initial scan measures the text so that shard and bucket sizes are independent of corpus size.
    If duplicates of one row would overflow a shard, rows are sharded by position instead. Callers
    that do not need duplicates can set ``may_merge`` to deduplicate the rows in that case.
    """

    def __init__(self, texts: DataFrame, kind: KeySpec, may_merge: bool = False):
        self.size, duplicate_bytes = _measure_text_bytes(texts)
        if may_merge and duplicate_bytes > SHARD_BYTES:
            texts = materialize(texts.distinct())
            duplicate_bytes = 0
        self._texts, self._kind = texts, kind
        self._has_hot_row = duplicate_bytes > SHARD_BYTES
        self._tasks = get_parallelism(texts.sparkSession)
        self._shards = self._whole_waves(self.size / SHARD_BYTES)
        n_buckets = self._whole_waves(self.size / kind.bytes_per_key / _KEYS_PER_BUCKET)
        self._first_hop = _ShuffleStage(
            n_buckets, kind.exact, math.ceil(n_buckets / _MOST_RECEIVERS)
        )
        self._last_hop = _ShuffleStage(n_buckets, kind.exact)

    def counts(self) -> DataFrame:
        """Return ``key, count`` for keys that reach the minimum count, without shuffling text."""
        key_spec = self._kind
        first_stage = self._first_hop
        last_stage = self._last_hop

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shards = _rebatch_to_shard_size(batches)
            for sender, rows in enumerate(
                shards, start=TaskContext.get().partitionId()
            ):
                yield from first_stage.send(sender, key_spec.find(rows)).to_batches()

        def merge_counts(packets: pa.Table) -> pa.Table:
            totals, _ = last_stage.unpack(packets)[0].combined()
            totals = totals.take(totals.counts >= key_spec.least)
            return pa.table({"key": totals.keys.view(np.int64), "count": totals.counts})

        received = self._received(
            self._texts.mapInArrow(count_partition, _PACKET_SCHEMA)
        )
        return self._at_buckets(received).applyInArrow(
            merge_counts, "key bigint, count bigint"
        )

    def apply(
        self, func: Callable[[pa.Table, KeyTotals], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each shard's rows and the corpus-wide totals of its keys."""
        key_spec = self._kind
        first_stage = self._first_hop

        def build_requests(key: tuple, rows: pa.Table) -> pa.Table:
            return first_stage.send(key[0].as_py(), key_spec.find(rows))

        def process_shard(rows: pa.Table, responses: pa.Table) -> pa.Table:
            return func(rows, KeyTotals(responses, first_stage))

        shards = self._grouped(self._dealt(), "sender", self._shards)
        responses = self._answers(
            self._received(shards.applyInArrow(build_requests, _PACKET_SCHEMA))
        )
        cogrouped = shards.cogroup(self._grouped(responses, "sender", self._shards))
        return cogrouped.applyInArrow(process_shard, schema)

    def _dealt(self) -> DataFrame:
        """Add each row's shard id as the ``sender`` column.

        Row positions can change on a task retry, so position-based assignments are materialized.
        """
        shard_keys = (
            [monotonically_increasing_id()]
            if self._has_hot_row
            else self._texts.columns
        )
        sender = pmod(xxhash64(*shard_keys), self._shards).cast("int")
        sharded = self._texts.withColumn("sender", sender)
        return materialize(sharded) if self._has_hot_row else sharded

    def _answers(self, requests: GroupedData) -> DataFrame:
        """Return the packed totals for the shards' requests, which are grouped by receiver."""
        min_count = self._kind.least
        first_stage = self._first_hop
        last_stage = self._last_hop

        def build_responses(key: tuple, packets: pa.Table) -> pa.Table:
            requested, senders = last_stage.unpack(packets)
            totals, inverse = requested.combined()
            return last_stage.reply(
                key[0].as_py(), senders, totals.take(inverse), min_count
            )

        def relay_responses(
            key: tuple, packets: pa.Table, responses: pa.Table
        ) -> pa.Table:
            requested, senders = first_stage.unpack(packets)
            totals = KeyTotals(responses, last_stage).of_slots(requested.keys)
            return first_stage.reply(key[0].as_py(), senders, totals, min_count)

        responses = self._at_buckets(requests).applyInArrow(
            build_responses, _PACKET_SCHEMA
        )
        if first_stage == last_stage:
            return responses
        by_relay = requests.cogroup(
            self._grouped(responses, "sender", last_stage.buckets)
        )
        return by_relay.applyInArrow(relay_responses, _PACKET_SCHEMA)

    def _at_buckets(self, received: GroupedData) -> GroupedData:
        first_stage = self._first_hop
        last_stage = self._last_hop

        def relay(key: tuple, packets: pa.Table) -> pa.Table:
            return last_stage.forward(key[0].as_py(), first_stage.unpack(packets)[0])

        return (
            received
            if first_stage == last_stage
            else self._received(received.applyInArrow(relay, _PACKET_SCHEMA))
        )

    def _received(self, packets: DataFrame) -> GroupedData:
        return self._grouped(packets, "receiver", self._last_hop.buckets)

    def _whole_waves(self, n_groups: float) -> int:
        return self._tasks * max(1, math.ceil(n_groups / self._tasks))

    def _grouped(self, df: DataFrame, number: str, count: int) -> GroupedData:
        """Assign numbered groups to partitions round-robin; hash partitioning would cause skew."""
        n_partitions = max(self._tasks, math.ceil(count / _GROUPS_PER_TASK))
        return df.repartitionById(n_partitions, number).groupBy(number)


def _measure_text_bytes(texts: DataFrame) -> tuple[int, int]:
    """Return total bytes and the most bytes added by one row's duplicates. No text is shuffled."""
    row_bytes = zeroifnull(octet_length("text")) + 8 * len(texts.columns)
    row_counts = texts.groupBy(
        xxhash64(*texts.columns), row_bytes.alias("size")
    ).count()
    size, count = col("size"), col("count")
    total_bytes, duplicate_bytes = row_counts.agg(
        F.sum(size * count), F.max(size * (count - 1))
    ).first()
    return total_bytes or 0, duplicate_bytes or 0


def _rebatch_to_shard_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch a partition into tables of about ``SHARD_BYTES``, regardless of input batch size."""
    pending, size = [], 0
    for batch in batches:
        step = max(1, len(batch) * SHARD_BYTES // max(4 * batch.nbytes, 1))
        for start in range(0, len(batch), step):
            pending.append(batch.slice(start, step))
            size += pending[-1].nbytes
            if size >= SHARD_BYTES:
                yield pa.Table.from_batches(pending)
                pending, size = [], 0
    if pending:
        yield pa.Table.from_batches(pending)
