"""Hashed words and word shingles of whole Arrow text columns, with numpy.

A word is a run of bytes other than space and the controls 9 to 13; A-Z count
as a-z. Words and shingles are 64-bit hashes, computed for a slice of
documents at once from running sums of the bytes, so no Python string is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_ONE = np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``; kept for later calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known[:n]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of documents of about ``limit`` bytes:
    (index of the first document, bytes, offsets of each document in them).
    Null texts are empty. A longer document is a run of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span, with A-Z as a-z."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[_LOWER[data]] * powers(_BASE, len(data)), out=sums[1:])
    inverse = powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
    return mix((sums[end] - sums[begin]) * inverse[begin])


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _IS_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, index of each document's first word and the end).
    ``gaps`` says for each byte whether it separates words."""
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    inside = ~gaps[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return span_hashes(data, begin, end), np.searchsorted(begin, offsets)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, by its first word's index."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        out = out * _STEP + words[k : k + count]
    return mix(out)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words;
    of a shorter text the whole sequence as one, of a text without words none."""
    for _, data, offsets in slices(texts):
        words, bounds = word_hashes(data, offsets)
        runs = window_hashes(words, size)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= size:
                yield np.unique(runs[a : b - size + 1])
            else:
                yield window_hashes(words[a:b], b - a) if b > a else words[:0]
