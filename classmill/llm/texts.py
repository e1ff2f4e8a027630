"""Vectorized word splitting and hashing over a text column, in blocks of UTF-8 bytes."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import xxhash

from classmill.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    slice_by_budget,
    concat_ranges,
)

# Small enough for the arrays derived from one block to fit in the CPU cache.
BLOCK_BYTES = 256 << 10

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN = 64
_MINHASH_SHINGLE_WORDS = 5


class Spans(NamedTuple):
    """Ordered byte ranges within a block. Text ``i``'s ranges begin at index ``offsets[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


class TextBlock(NamedTuple):
    """Complete texts concatenated in one buffer. ``rows`` is their slice of the source column."""

    data: np.ndarray
    offsets: np.ndarray
    rows: slice

    def texts(self) -> list[bytes]:
        buffer = self.data.tobytes()
        return [buffer[start:end] for start, end in pairwise(self.offsets.tolist())]

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def is_utf8(self) -> bool:
        """Return whether all texts are valid UTF-8. Spark does not validate the bytes it reads."""
        try:
            self.to_arrow().cast(pa.large_string())
        except pa.ArrowInvalid:
            return False
        return True

    def lowered(self) -> Self:
        """Return a copy with ASCII letters lowercased and all other bytes unchanged."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return self._replace(data=self.data + is_upper.view(np.uint8) * np.uint8(32))

    def words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs(
            (self.data != ord(" ")) & (self.data - np.uint8(ord("\t")) > 4)
        )

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask`` within each text."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each byte offset as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the full contents of each byte range."""
        chunks, lengths = self.octets(), ends - starts
        first_chunk = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_chunk ^ (lengths.view(np.uint64) * GOLDEN_GAMMA))
        active = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_SPAN, 8):
            remaining = lengths[active] - offset
            chunk = (
                chunks[starts[active] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[active] = mix64(hashes[active] ^ chunk)
            active = active[remaining > 8]
        for span in active:
            hashes[span] = xxhash.xxh3_64_intdigest(
                self.data[starts[span] : ends[span]]
            )
        return hashes


def text_blocks(
    column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    """Yield a string or binary column in blocks of bounded size.

    Texts are never split across blocks. Nulls are treated as empty strings.
    """
    row_offset = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if not len(chunk):
            continue
        texts = chunk.cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        _, offset_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)
        for part in slice_by_budget(offsets, block_bytes):
            block_offsets = offsets[part.start : part.stop + 1]
            rows = slice(row_offset + part.start, row_offset + part.stop)
            yield TextBlock(
                data[block_offsets[0] : block_offsets[-1]],
                block_offsets - block_offsets[0],
                rows,
            )
        row_offset += len(texts)


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive words."""
    count = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:count].copy()
    for step in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[step : step + count]
    return mix64(hashes)


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices of windows that fit within one text, and the count per text."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), counts


def min_hashes(block: TextBlock, n_hashes: int) -> np.ndarray:
    """Return a MinHash signature of ``n_hashes`` values over each text's five-word shingles.

    Near-duplicates share most values. Texts with fewer than five words use a hash of all their
    bytes, or zero if they have no words.
    """
    words = block.words()
    starts, counts = window_starts(words.offsets, _MINHASH_SHINGLE_WORDS)
    shingles = window_hashes(
        block.hashes(words.starts, words.ends), _MINHASH_SHINGLE_WORDS
    )[starts]
    signatures = np.zeros((len(counts), n_hashes), np.uint64)
    short_rows = np.flatnonzero((counts == 0) & (words.counts > 0))
    signatures[short_rows] = block.hashes(
        block.offsets[short_rows], block.offsets[short_rows + 1]
    )[:, None]
    text_starts = sizes_to_offsets(counts)[:-1][counts > 0]
    for i in range(n_hashes):
        signatures[counts > 0, i] = np.minimum.reduceat(
            shingles * (GOLDEN_GAMMA + 2 * i), text_starts
        )
    return signatures
