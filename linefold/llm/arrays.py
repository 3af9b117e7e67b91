"""Texts as flat byte arrays: word boundaries and rolling hashes with numpy.

The text operators run inside Arrow batches.  A batch's string column is used
as it is stored (one byte buffer and the offsets of the rows), so words,
n-grams and window hashes of thousands of documents are computed by a few
array operations and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled by one round of array operations.  A longer text is handled alone.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (in place)."""
    x ^= x >> np.uint64(32)
    x *= _MULTIPLIER
    x ^= x >> np.uint64(32)
    x *= _MULTIPLIER
    x ^= x >> np.uint64(32)
    return x


#: A random-looking 64-bit value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
#: Maps A-Z to a-z and leaves other bytes alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Space and the control characters TAB to CR, which separate words.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


class _Powers:
    """Powers of the hash base and their inverses, as far as needed so far."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            up, down = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
            up[0] = down[0] = 1
            cls.up, cls.down = np.cumprod(up), np.cumprod(down)
            if size > 4 * SLICE_BYTES:  # one very long text: don't keep its tables
                up, down, cls.up, cls.down = cls.up, cls.down, cls.up[:1], cls.down[:1]
                return up, down
        return cls.up, cls.down


class RangeHash:
    """Hashes of any range of a sequence of 64-bit values, in constant time each."""

    def __init__(self, values: np.ndarray):
        up, self.down = _Powers.get(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * up[:len(values)], out=self.sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.down[start]
        h += (end - start).astype(np.uint64) * _MULTIPLIER
        return mix(h)

    def windows(self, length: int) -> np.ndarray:
        """The hash of every run of ``length`` values, by its start."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        h = (self.sums[length:] - self.sums[:n]) * self.down[:n]
        h += np.uint64(length * int(_MULTIPLIER) % (1 << 64))
        return mix(h)


def text_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string or binary column; null counts as empty."""
    column = column.cast(pa.binary()) if pa.types.is_string(column.type) else column
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), offsets


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold at most ``size`` bytes, or one longer row."""
    row = 0
    while row < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), len(offsets) - 1)
        yield row, end
        row = end


class Words:
    """The words of several texts: where they lie, and whose they are.

    ``start`` and ``end`` are byte positions, ``first`` has the number of the
    first word of each text and, at its end, the number of all words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = IS_SPACE):
        inside = np.zeros(len(data) + 2, dtype=bool)
        np.logical_not(separator[data], out=inside[1:-1])
        word = inside[1:-1]
        begins = word & ~inside[:-2]
        ends = word & ~inside[2:]
        cuts = offsets[(offsets > 0) & (offsets < len(data))]
        begins[cuts] = word[cuts]
        ends[cuts - 1] = word[cuts - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self, data: np.ndarray) -> np.ndarray:
        return RangeHash(BYTE_VALUES[data]).ranges(self.start, self.end)


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, by the first one's position."""
    have = 1
    while 2 * have <= width:
        x = np.minimum(x[:-have], x[have:])
        have *= 2
    rest = width - have
    return np.minimum(x[:len(x) - rest], x[rest:]) if rest else x


def merge_intervals(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of intervals as maximal disjoint ones that do not touch."""
    if not len(start):
        return start, end
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.ones(len(start), dtype=bool)
    new[1:] = start[1:] > reach[:-1]
    heads = np.flatnonzero(new)
    return start[heads], reach[np.append(heads[1:], len(start)) - 1]
