"""Elias-Fano encoding of non-decreasing sequences.

Uses about ``2 + log2(mean gap)`` bits per value and supports random access.
"""

import struct
from dataclasses import dataclass
from typing import Self

import numpy as np

# Store the bit position of every Nth value to speed up ``select``.
_SAMPLE_STEP = 128
# Header fields: value count, size of the high bits in bytes, and low-bit width.
_HEADER_FORMAT = "<IIB"


@dataclass(frozen=True)
class EliasFano:
    """An Elias-Fano encoded integer sequence.

    The low ``width`` bits of each value are bit-packed in ``low``. The high bits are unary-coded:
    value ``i`` sets bit ``i + (value >> width)`` of ``high``.
    """

    count: int
    width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        """Encode a non-empty, non-decreasing sequence of non-negative integers."""
        values = np.asarray(values, np.int64)
        if not len(values) or (np.diff(values, prepend=0) < 0).any():
            raise ValueError("the values must start at 0 or above and never fall")
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        low = (values[:, None] >> np.arange(width)) & 1
        ones = (values >> width) + np.arange(len(values))
        high = np.zeros(ones[-1] + 1, bool)
        high[ones] = True
        return cls(
            len(values),
            width,
            _pack(low),
            _pack(high),
            ones[::_SAMPLE_STEP].astype("<u4"),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        count, high_size, width = struct.unpack_from(_HEADER_FORMAT, data)
        low_size = -(-count * width // 8)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        low, high, samples = np.split(body, [low_size, low_size + high_size])
        return cls(count, width, low, high, samples.view("<u4"))

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER_FORMAT, self.count, len(self.high), self.width)
        return b"".join(
            [header, self.low.tobytes(), self.high.tobytes(), self.samples.tobytes()]
        )

    def select(self, index: int) -> int:
        """Return the value at ``index``, scanning only the bytes between two sampled positions."""
        if not 0 <= index < self.count:
            raise IndexError(f"place {index} is not among {self.count} values")
        sample, offset = divmod(index, _SAMPLE_STEP)
        start, *next_sample = self.samples[sample : sample + 2].tolist()
        end = next_sample[0] if next_sample else 8 * len(self.high)
        bits = _unpack(self.high[start // 8 : end // 8 + 1])[start % 8 :]
        upper = start + int(np.flatnonzero(bits)[offset]) - index
        byte, shift = divmod(index * self.width, 8)
        lower = int.from_bytes(self.low[byte : byte + 9].tobytes(), "little") >> shift
        return (upper << self.width) | (lower & ((1 << self.width) - 1))

    def decode(self) -> np.ndarray:
        """Decode all values for sequential access."""
        upper = np.flatnonzero(_unpack(self.high)) - np.arange(self.count)
        bits = _unpack(self.low)[: self.count * self.width].reshape(
            self.count, self.width
        )
        return (upper << self.width) | (bits @ (1 << np.arange(self.width)))


def _pack(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits.astype(bool).ravel(), bitorder="little")


def _unpack(packed: np.ndarray) -> np.ndarray:
    return np.unpackbits(packed, bitorder="little")
