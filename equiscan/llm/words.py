"""Vectorised hashing of words and word windows over Arrow string columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes are 64 bits wide and depend on nothing but
the words, so every task and every run agrees on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.RandomState(7).randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64) | np.uint64(1)
_BYTE_CODES[_IS_SPACE] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values, so that any bits of them serve as a hash."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offset of each row; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` bytes of text (a longer text is a slice of its own)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = string_bytes(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + size, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def _power_table(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        table = np.full(max(n, 64), _STEP)
        table[0] = 1
        _powers = np.multiply.accumulate(table)
    return _powers


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of the first word of each row (one more at the end)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    gap = _IS_SPACE[data]
    after_break = np.empty(len(data) + 1, bool)
    after_break[0] = True
    after_break[1:] = gap
    after_break[offsets] = True
    starts = np.flatnonzero(~gap & after_break[:-1])
    before_break = np.empty(len(data), bool)
    before_break[:-1] = gap[1:]
    before_break[-1] = True
    inner = offsets[(offsets > 0)] - 1
    before_break[inner] = True
    ends = np.flatnonzero(~gap & before_break) + 1
    return starts, ends, np.searchsorted(starts, offsets)


#: The same codes for either case, and none for marks, so that "Word," at the end of a clause is "word".
PLAIN_CODES = _BYTE_CODES.copy()
PLAIN_CODES[65:91] = PLAIN_CODES[97:123]
PLAIN_CODES[[b for b in range(33, 127) if not chr(b).isalnum()]] = 0


def word_hashes(data: np.ndarray, starts: np.ndarray, byte_codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """A hash of each word's bytes, as ``byte_codes`` tells them apart."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    out = np.empty(len(starts), np.uint64)
    # Sums over pieces of the buffer, cut at word starts, keep the working arrays small.
    cuts = np.searchsorted(starts, np.arange(starts[0], len(data), SLICE_BYTES))
    cuts = np.unique(np.append(cuts, len(starts)))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        lo, hi = starts[a], starts[b] if b < len(starts) else len(data)
        first = starts[a:b] - lo
        place = np.arange(hi - lo) - np.repeat(first, np.diff(np.append(first, hi - lo)))
        codes = byte_codes[data[lo:hi]]
        codes *= _power_table(int(place.max()) + 1)[place]
        out[a:b] = np.add.reduceat(codes, first)
    return mix(out)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive values, by doubling; runs that cross rows are included."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, done, total, block, size = _STEP, 0, None, hashes, 1
    while True:
        if width & size:
            part = block[done:done + n]
            total = part.copy() if total is None else total * power + part
            done += size
        if done == width:
            return mix(total)
        block = block[:-size] * power + block[size:]
        size *= 2
        power = np.uint64(int(power) ** 2 % 2**64)


def rows_of(firsts: np.ndarray) -> np.ndarray:
    """The row of each word, from the number of the first word of each row."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
