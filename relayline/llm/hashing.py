"""Vectorised word hashing over Arrow text columns.

Words are maximal runs of word bytes in a text's UTF-8 form; A-Z count as a-z.
Every word gets a 64-bit hash that depends on its bytes alone, computed for a
whole record batch at a time with numpy, so no Python object is made per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at a time; bounds the working arrays, not the text length.
CHUNK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def byte_codes(separators: bytes) -> np.ndarray:
    """A random code per byte value, 0 for separators, equal for A-Z and a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


# Words between ASCII white space.
SPACED = byte_codes(b" \t\n\v\f\r")
# Words of digits, letters and everything beyond ASCII.
ALPHANUMERIC = byte_codes(bytes(b for b in range(128) if not chr(b).isalnum()))


def _powers(n: int, cache: dict = {}) -> tuple[np.ndarray, np.ndarray]:
    if len(cache.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        for key, base in (("up", _BASE), ("down", _INVERSE)):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            cache[key] = np.multiply.accumulate(factors)
    return cache["up"], cache["down"]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets in them.

    A null row has no bytes.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start byte and hash of every word, and each row's bounds among the words."""
    all_starts, all_hashes, at, end = [], [], 0, len(data)
    while at < end:
        to = min(at + CHUNK_BYTES, end)
        if to < end:
            to = _cut(data, offsets, codes, at, to)
        values = codes[data[at:to]]
        inside = values != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        rows = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, to)] - at
        begins[rows] = inside[rows]
        starts = np.flatnonzero(begins)
        if len(starts):
            up, down = _powers(to - at)
            values *= up[: to - at]
            all_hashes.append(mix(np.add.reduceat(values, starts) * down[starts]))
            all_starts.append(starts + at)
        at = to
    if not all_starts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts = np.concatenate(all_starts)
    return starts, np.concatenate(all_hashes), np.searchsorted(starts, offsets)


def _cut(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray, at: int, to: int) -> int:
    """The last place up to ``to`` that splits no word, or the first one after it."""
    row = offsets[np.searchsorted(offsets, to, side="right") - 1]
    if row > at:
        return int(row)
    gaps = np.flatnonzero(codes[data[at:to]] == 0)
    if len(gaps) and gaps[-1] > 0:
        return at + int(gaps[-1])
    end = int(offsets[np.searchsorted(offsets, to, side="right")])
    while to < end:
        gaps = np.flatnonzero(codes[data[to : min(to + CHUNK_BYTES, end)]] == 0)
        if len(gaps):
            return to + int(gaps[0])
        to = min(to + CHUNK_BYTES, end)
    return end


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct ``words``-word shingles, sorted, and the rows' bounds.

    A row of fewer words has its whole word sequence as its one shingle; a row
    without words has none.
    """
    n = len(hashes)
    rolled = np.zeros(n, dtype=np.uint64)
    for k in range(min(words, n)):
        rolled[: n - k] += hashes[k:] * np.uint64(pow(_BASE, 2 * k + 1, 1 << 64))
    rolled = mix(rolled)
    sets, sizes = [], np.zeros(len(bounds) - 1, dtype=np.int64)
    for row in np.flatnonzero(bounds[1:] > bounds[:-1]):
        a, b = bounds[row], bounds[row + 1]
        if b - a < words:
            weights = np.array([pow(_BASE, 2 * k + 1, 1 << 64) for k in range(b - a)], dtype=np.uint64)
            own = mix(np.array([(hashes[a:b] * weights).sum() + np.uint64(b - a)], dtype=np.uint64))
        else:
            own = np.sort(rolled[a : b - words + 1])
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        sets.append(own)
        sizes[row] = len(own)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), np.concatenate(([0], np.cumsum(sizes)))
