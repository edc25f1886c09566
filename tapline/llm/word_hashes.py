"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Arrow batches of texts are joined into blocks of half a megabyte; a word's hash
is a difference of running polynomial sums, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_UPPER = bytes(range(65, 91))

# Byte tables for ``bytes.translate``: A-Z become a-z, separators become 0.
SPACE_SEPARATED = bytes(0 if b in b" \t\n\r\v\f" else b + 32 if b in _UPPER else b or 1
                        for b in range(256))
ALPHANUMERIC = bytes(b + 32 if b in _UPPER
                     else b if b >= 128 or chr(b).isalnum() else 0 for b in range(256))

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[0] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Spread hashes evenly over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse, extended on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, BLOCK_BYTES + 1024)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.multiply.accumulate(factors))
        return cls.up, cls.down


@dataclass
class Words:
    """Words of a run of rows: row ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    first_row: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: bytes

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.bounds))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``width`` consecutive words, at each start, and whether the run ends in its row."""
        n = len(self.hashes)
        total = np.zeros(n, np.uint64)
        for i in range(min(width, n)):
            total[: n - i] += self.hashes[i:] * np.uint64(pow(_BASE, 2 * i + 3, 1 << 64))
        room = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(n)
        return mix(total), room >= width


def split_words(column: pa.Array, table: bytes) -> Iterator[Words]:
    """Cut whole texts into words, in blocks of rows; null has no words."""
    texts = [t or b"" for t in column.cast(pa.binary()).to_pylist()]
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) < BLOCK_BYTES):
            size += len(texts[last]) + 1
            last += 1
        yield _block(first, texts[first:last], table)
        first = last


def _block(first: int, texts: list[bytes], table: bytes) -> Words:
    data = b"\0".join([t.translate(table) for t in texts]) + b"\0"
    codes = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(codes) + 1, np.int8)
    inside[1:] = codes != 0
    edges = np.flatnonzero(np.diff(inside))  # the last byte is a separator, so edges pair up
    starts, ends = edges[::2], edges[1::2]
    up, down = _Powers.upto(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[codes] * up[: len(codes)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    row_starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return Words(first, np.searchsorted(starts, row_starts), hashes, starts, ends, data)
