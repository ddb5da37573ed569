"""Hashes of words and of runs of words, computed for whole Arrow batches at once.

A word is a run of bytes other than the space and 0x09 to 0x0D, and ``A`` to ``Z``
count as ``a`` to ``z``. Equal words have equal 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE = 5
SLAB = 1 << 20

_random = np.random.default_rng(20_240_229)
_BYTES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
_PLACES = _random.integers(1, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 2**64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each starts; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    if data is None or bounds[-1] == bounds[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts in a row, and where each text's words start."""
    data, bounds = text_bytes(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = ~_BLANK[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    del first
    cuts = np.searchsorted(starts, np.arange(0, len(data), SLAB))
    parts = [np.empty(0, np.uint64)]
    for a, b in zip(cuts, [*cuts[1:], len(starts)], strict=True):
        if a == b:
            continue
        begin, end = starts[a], starts[b] if b < len(starts) else len(data)
        powers = np.cumprod(np.full(end - begin, _STEP))
        values = np.where(inside[begin:end], _BYTES[data[begin:end]] * powers, np.uint64(0))
        own = starts[a:b] - begin
        undo = np.cumprod(np.full(end - begin, _BACK))[own]
        parts.append(mixed(np.add.reduceat(values, own) * undo))
    return np.concatenate(parts), np.searchsorted(starts, bounds)


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, repeats included, and where each text's start.

    A text of one to four words has one run, all its words; one without words has none.
    """
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    sizes = np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], sizes)
    limit = np.repeat(bounds[1:], sizes)
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    for i in range(SHINGLE):
        total += np.where(at + i < limit, padded[at + i] * _PLACES[i], np.uint64(0))
    return mixed(total), ends


def distinct_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order."""
    hashes, bounds = shingle_hashes(texts)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        own = np.sort(hashes[a:b])
        yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def slabs(texts: pa.Array, most: int = 4 << 20) -> Iterator[slice]:
    """Consecutive rows whose texts hold about ``most`` bytes together, or one longer text."""
    lengths = text_bytes(texts)[1]
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(lengths, lengths[start] + most, side="right")) - 1)
        yield slice(start, end)
        start = end
