"""Words, byte n-grams and hashes of Arrow text columns, computed for a batch at once.

A word is a run of bytes other than the six ASCII white-space characters. Texts
are never turned into Python strings here: the functions work on the UTF-8 buffer
of an Arrow column and on the offsets of its rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from basketrank.functions.shipping import ship_by_value

ship_by_value(__name__)

#: The same characters as a pattern for SQL functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MULTIPLIER = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 .. n-1 of an odd number modulo 2^64, and their inverses."""
    if not _POWERS or len(_POWERS["up"]) < n:
        inverse = pow(_MULTIPLIER, -1, 1 << 64)
        for name, base in (("up", _MULTIPLIER), ("down", inverse)):
            values = np.full(max(n, 1 << 16), base, np.uint64)
            values[0] = 1
            _POWERS[name] = np.cumprod(values)
    return _POWERS["up"][:n], _POWERS["down"]


def slices(batches, column: str = "text", max_bytes: int = 1 << 21, max_rows: int = 2048):
    """Cuts batches so that a piece holds at most ``max_bytes`` of text, or one row.

    Yields (rows, buffer, offsets): the rows, the UTF-8 bytes of their texts one after
    another, and where each text starts; a null text counts as empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column(batch.schema.get_field_index(column))
        text = text.cast(pa.large_binary()).fill_null(b"")
        _, where, data = text.buffers()
        where = np.frombuffer(where, np.int64)[text.offset:text.offset + len(text) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        start = 0
        while start < len(text):
            stop = int(np.searchsorted(where, where[start] + max_bytes, "right")) - 1
            stop = min(max(stop, start + 1), start + max_rows, len(text))
            yield (batch.slice(start, stop - start), data[where[start]:where[stop]],
                   where[start:stop + 1] - where[start])
            start = stop


def words(buffer: np.ndarray, offsets: np.ndarray):
    """Byte positions (start, end) of all words, and the index of each row's first word."""
    word_byte = np.ones(256, bool)
    word_byte[[9, 10, 11, 12, 13, 32]] = False
    inside = word_byte[buffer]
    edge = np.zeros(len(buffer) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))[:len(inside)]))
    end = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False]))[:len(inside)])) + 1
    return start, end, np.searchsorted(start, offsets)


def word_hashes(buffer: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    up, down = _powers(len(buffer) + 1)
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    total = np.zeros(len(buffer) + 1, np.uint64)
    np.cumsum(codes[buffer] * up[:-1], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def window_hashes(values: np.ndarray, first: np.ndarray, length: int):
    """Hashes of all windows of ``length`` consecutive values that lie in one row.

    ``first`` holds the index of each row's first value. Returns (positions, hashes).
    """
    count = max(0, len(values) - length + 1)
    row_end = np.repeat(first[1:], np.diff(first))
    at = np.flatnonzero(np.arange(count) + length <= row_end[:count])
    up, down = _powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return at, mix((total[at + length] - total[at]) * down[at])


def byte_ngrams(buffer: np.ndarray, offsets: np.ndarray, n: int, bits: int):
    """Row number and bucket (0 .. 2^bits - 1) of every run of ``n`` (at most 4) bytes."""
    count = max(0, len(buffer) - n + 1)
    code = np.zeros(count, np.uint32)
    for i in range(n):
        code = (code << np.uint32(8)) | buffer[i:count + i]
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = row[:count] == row[n - 1:] if count else np.zeros(0, bool)
    bucket = (code * np.uint32(2654435761)) >> np.uint32(32 - bits)
    return row[:count][whole], bucket[whole]
