"""Text columns as numpy arrays: the bytes of many rows at once, their words and word hashes.

Functions for ``mapInArrow`` read the string buffers of an Arrow batch in
place.  They work on runs of at most ``SLICE_ROWS`` whole rows holding about
``SLICE_BYTES`` of text, so their memory depends on those sizes and on the
longest single text only.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
SLICE_ROWS = 1024
SEPARATORS = b"\x20\x09\x0a\x0b\x0c\x0d"

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over all 64 output bits."""
    x = values.astype(_U, copy=True)
    x += _U(0x9E3779B97F4A7C15)
    x ^= x >> _U(30)
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


BYTE_VALUES = mix(np.arange(256, dtype=_U))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[list(SEPARATORS)] = False


class _Powers:
    """Powers of an odd number modulo 2**64, kept for the longest input so far."""

    def __init__(self, base: int):
        self.base, self.values = _U(base), np.ones(1, dtype=_U)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, SLICE_BYTES + 1), self.base, dtype=_U)
            steps[0] = 1
            self.values = np.multiply.accumulate(steps)
        return self.values[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``values[start:end]``, whatever its place in the array."""
    sums = np.zeros(len(values) + 1, dtype=_U)
    np.cumsum(values * _UP.upto(len(values)), out=sums[1:])
    found = (sums[ends] - sums[starts]) * _DOWN.upto(len(values) + 1)[starts]
    return mix(found + (ends - starts).astype(_U) * _U(0xD6E8FEB86659FD93))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each row's offset in them (one more than rows).  Nulls are empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    at = np.frombuffer(offsets, dtype=kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def release_memory() -> None:
    """Return freed memory to the system.

    Spark keeps Python workers for later tasks, and allocators keep what the last task freed.
    """
    pa.default_memory_pool().release_unused()
    # Only glibc has this function.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of whole rows with about ``slice_bytes`` of text: (rows, their bytes, row offsets).

    The rows are copies, so that a caller's last run does not keep its whole batch in memory.
    """
    for batch in batches:
        _, at = column_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(at, at[start] + slice_bytes, side="right")) - 1
            stop = min(max(stop, start + 1), start + SLICE_ROWS, batch.num_rows)
            part = batch.take(pa.array(np.arange(start, stop)))
            yield part, *column_bytes(part.column(column))
            start = stop
        del batch, _, at
        release_memory()


class Words:
    """The words (runs of bytes other than space, tab, line feed, vertical tab, form feed and return) of many texts.

    ``starts`` and ``ends`` are byte positions, ``bounds[r]:bounds[r + 1]`` are
    the words of row ``r`` and ``rows`` is each word's row.
    """

    def __init__(self, data: np.ndarray, at: np.ndarray):
        self.data = data
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = _IN_WORD[data]
        first = np.zeros(len(data) + 1, dtype=bool)
        first[at] = True
        self.starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
        self.ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
        self.bounds = np.searchsorted(self.starts, at)
        self.rows = np.repeat(np.arange(len(at) - 1), np.diff(self.bounds))

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash per word, optionally with A-Z in lower case."""
        values = BYTE_VALUES[LOWER] if lower else BYTE_VALUES
        return range_hashes(values[self.data], self.starts, self.ends)


def runs(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start position and hash of every run of ``size`` consecutive words inside one row."""
    lengths = np.diff(bounds)
    last = np.repeat(bounds[1:] - size, lengths)
    starts = np.flatnonzero(np.arange(len(hashes)) <= last)
    return starts, range_hashes(hashes, starts, starts + size)


def signed(values: np.ndarray) -> np.ndarray:
    """Unsigned hashes as Spark's bigint."""
    return values.view(np.int64)


def byte_ngrams(data: np.ndarray, at: np.ndarray, size: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash bucket of every run of ``size`` bytes inside one row.  ``buckets`` is a power of two."""
    n = len(data) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    total = np.zeros(n, dtype=np.uint32)
    for k in range(size):
        total += _NGRAM_VALUES[k][data[k:k + n]]
    total ^= total >> np.uint32(15)
    rows = np.repeat(np.arange(len(at) - 1), np.diff(at))
    inside = rows[:n] == rows[size - 1:]
    return rows[:n][inside], (total & np.uint32(buckets - 1)).astype(np.int64)[inside]


_NGRAM_VALUES = [(mix(BYTE_VALUES + _U(k)) >> _U(32)).astype(np.uint32) for k in range(8)]
