"""Hashed words of whole texts, computed a block of bytes at a time.

A word is a run of characters other than blank, tab, newline, vertical tab,
form feed and carriage return.  Each word becomes a 64-bit number that is the
same on every machine, so later steps compare, count and shuffle numbers
instead of strings.  Two different words share a number with a chance of about
2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20  # bytes hashed at once; a longer word makes a longer block
_SPACES = np.array([32, 9, 10, 11, 12, 13], np.uint8)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[_SPACES] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so its powers have inverses modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        codes[65:91] = codes[97:123]
    return codes


_CODES = {flag: _byte_codes(flag) for flag in (False, True)}
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for blocks of up to ``n`` bytes."""
    size = max(BLOCK + 4096, 1 << int(n).bit_length() if n > BLOCK + 4096 else 0)
    if size not in _powers:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps))
        if size > BLOCK + 4096:
            return tables[0], tables[1]
        _powers[size] = (tables[0], tables[1])
    return _powers[size]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array and the offsets of its rows; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(texts: pa.Array, size: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``size`` bytes each, or one longer row."""
    _, bounds = text_bytes(texts)
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1
        end = min(max(end, at + 1), len(texts))
        yield at, end
        at = end


def word_spans(data: np.ndarray, bounds: np.ndarray, apart: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words in each row; ``apart`` marks the bytes between words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds) - 1, np.int64)
    inside = ~apart[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | first[1:-1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return begin, end, np.diff(np.searchsorted(begin, bounds))


def word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit number for every word; ``lower`` reads A-Z as a-z."""
    out = np.empty(len(begin), np.uint64)
    codes, at = _CODES[lower], 0
    while at < len(begin):
        start = begin[at]
        upto = max(int(np.searchsorted(end, start + BLOCK, side="right")), at + 1)
        piece = data[start:end[upto - 1]]
        power, inverse = _power_tables(len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(codes[piece] * power[:len(piece)], out=sums[1:])
        a, b = begin[at:upto] - start, end[at:upto] - start
        out[at:upto] = mix((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))
        at = upto
    return out


def runs_of(hashes: np.ndarray, k: int) -> np.ndarray:
    """One number for each run of ``k`` consecutive words, by its first word."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out = out * np.uint64(_BASE) + hashes[i:i + n]
    return mix(out)


def range_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One number for each range of consecutive words, of any length."""
    power, inverse = _power_tables(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[:len(hashes)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))
