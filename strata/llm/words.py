"""Words of whole Arrow text columns as numpy arrays.

A word is a run of bytes that are neither a space nor one of the ASCII
control characters 9 to 13; in UTF-8 that cuts exactly where the code points
do. Hashes are 64 bits and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer document is handled alone.
BLOCK_BYTES = 4 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Lower-cases A-Z and leaves every other byte.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_BYTE_CODES = np.random.Generator(np.random.PCG64(20_11)).integers(1, 2**64, 256, np.uint64, endpoint=False)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


@dataclass
class Block:
    """Some rows of a text column: their bytes, and where rows and words begin."""

    first_row: int
    data: np.ndarray
    #: Byte offsets of the rows, one more than rows.
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: Index of each row's first word, one more than rows.
    row_words: np.ndarray

    def __len__(self) -> int:
        return len(self.rows) - 1

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def blocks(column: pa.Array, table: np.ndarray | None = None, space: np.ndarray = SPACE, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of about ``size`` bytes, whole rows each; NULL is an empty text.

    ``table`` maps every byte first (for example :data:`ASCII_LOWER`), and
    ``space`` marks the bytes that part words.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        last = min(max(last, row + 1), len(column))
        own = data[offsets[row] : offsets[last]]
        yield _block(row, own if table is None else table[own], offsets[row : last + 1] - offsets[row], space)
        row = last


def _block(first_row: int, data: np.ndarray, rows: np.ndarray, space: np.ndarray) -> Block:
    blank = space[data]
    padded = np.concatenate(([True], blank, [True]))
    before, after = padded[:-2].copy(), padded[2:].copy()
    before[rows[:-1][rows[:-1] < len(data)]] = True
    after[rows[1:][rows[1:] > 0] - 1] = True
    starts = np.flatnonzero(~blank & before)
    ends = np.flatnonzero(~blank & after) + 1
    return Block(first_row, data, rows, starts, ends, np.searchsorted(starts, rows))


_LOW_BITS = 16


@lru_cache(2)
def _low_powers(base: int) -> np.ndarray:
    """The first ``2**16`` powers; the only table that a process keeps."""
    out = np.full(1 << _LOW_BITS, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Powers:
    """Powers of ``base`` modulo ``2**64`` up to ``n``, by place, as products of two short tables."""

    def __init__(self, base: int, n: int):
        self.low = _low_powers(base)
        self.high = np.full((n >> _LOW_BITS) + 1, pow(base, 1 << _LOW_BITS, 2**64), np.uint64)
        self.high[0] = 1
        self.high = np.multiply.accumulate(self.high)

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return self.high[places >> _LOW_BITS] * self.low[places & ((1 << _LOW_BITS) - 1)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def running_codes(data: np.ndarray) -> tuple[np.ndarray, Powers]:
    """Sums of a polynomial over the bytes, and the factors that make a span's sum independent of its place."""
    powers, sums = Powers(_BASE, len(data)), np.zeros(len(data) + 1, np.uint64)
    step = 1 << _LOW_BITS
    for i, high in enumerate(powers.high):
        own = data[i * step : (i + 1) * step]
        np.multiply(_BYTE_CODES[own] * high, powers.low[: len(own)], out=sums[i * step + 1 : i * step + 1 + len(own)])
    return np.cumsum(sums, out=sums), Powers(_BASE_INVERSE, len(data))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes (the polynomial is the one that Karp and Rabin roll)."""
    sums, inverse = running_codes(data)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(block: Block) -> np.ndarray:
    """64-bit hash of every word of the block."""
    return span_hashes(block.data, block.starts, block.ends)


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words; a shorter text is one run of all its words, an empty one has none."""
    if len(hashes) == 0:
        return hashes
    n = min(n, len(hashes))
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + hashes[i : len(hashes) - n + 1 + i]
    return mix(out)
