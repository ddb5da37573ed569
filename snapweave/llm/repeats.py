"""Stretches of words that repeat with a period, as stuck generators and templates leave them.

A run is a stretch of words with smallest period ``p``: words ``p`` apart are equal. It
holds its period at least twice, and no word beside it continues it. Words are read in
order, some at a time. Their earlier occurrences lengthen the matches at those distances
(lags), and a match that ends is a run if it is as long as its lag.

Matches are sparse, yet no run is missed: one at lag ``p`` needs ``p`` equal words in a
row, so at lags from ``n`` to ``2n`` only earlier occurrences of the same ``n`` words count.
Where these words have a short period themselves, its multiples are left out, since
they would only find the same run again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from snapweave.llm.words import mixed, slabs

#: Words in the shortest run.
SHORTEST = 12
#: Pairs of equal stretches that are looked at together.
PAIRS = 1 << 21
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _pairs(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places sorted by key, and for each place which of them, from one up to another, are its earlier occurrences.

    ``keys`` has one key for each stretch of ``size`` words. Lags are below ``2 * size`` and,
    except at the smallest size, not below ``size``.
    """
    places = np.arange(len(keys))
    order = np.argsort(keys, kind="stable")
    fresh = np.concatenate([[True], keys[order[1:]] != keys[order[:-1]]])
    group = (np.cumsum(fresh) - 1) * len(keys)
    ranked = group + order
    low = np.searchsorted(ranked, group + np.maximum(order - 2 * size + 1, 0))
    high = places
    if 2 * size > SHORTEST:
        gaps = np.where(fresh, 0, order - np.concatenate([[0], order[:-1]]))
        changed = gaps != np.concatenate([[0], gaps[:-1]])
        # The first of the occurrences that follow each other at the same distance.
        since = np.maximum.accumulate(np.where(changed | fresh, places, 0)) - 1
        high = np.where((gaps > 0) & (2 * gaps <= size), since, high)
        high = np.minimum(high, np.searchsorted(ranked, group + order - size, side="right"))
    rank = np.empty_like(order)
    rank[order] = places
    return order, low[rank], np.maximum(low, high)[rank]


def _matches(keys: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Matches that are as long as their lag: the lag, the first word, and the one after the last."""
    order, low, high = _pairs(keys, size)
    done = np.concatenate([[0], np.cumsum(high - low)])
    lags, firsts, at = order[:0], order[:0], 0
    while at < len(low):
        until = max(at + 1, int(np.searchsorted(done, done[at] + PAIRS, side="right")) - 1)
        counts = high[at:until] - low[at:until]
        place = np.repeat(np.arange(at, until), counts)
        lag = place - order[np.arange(done[at], done[until]) + np.repeat(low[at:until] - done[at:until], counts)]
        # Matches that are still going on count as starting right before these words.
        lag = np.concatenate([lags, lag])
        place = np.concatenate([np.full(len(lags), at - 1), place])
        begun = np.concatenate([firsts, place[len(lags) :]])
        by_lag = np.lexsort((place, lag))
        lag, place, begun = lag[by_lag], place[by_lag], begun[by_lag]
        start = np.ones(len(lag) + 1, bool)
        start[1:-1] = (lag[1:] != lag[:-1]) | (place[1:] != place[:-1] + 1)
        lag, begun, place = lag[start[:-1]], begun[start[:-1]], place[start[1:]]
        going = (place == until - 1) & (until < len(low))
        lags, firsts = lag[going], begun[going]
        ended = ~going & (place + size - begun >= lag)
        yield lag[ended], begun[ended], place[ended] + size
        at = until


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), by start and then period, of words given as numbers."""
    size = SHORTEST // 2
    if len(words) < SHORTEST:
        return []
    keys = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        keys = mixed(keys * _STEP + words[i : i + len(keys)].astype(np.uint64))
    found: dict[tuple[int, int], int] = {}
    while len(keys) > size:
        ranked = np.sort(keys)
        if (ranked[1:] != ranked[:-1]).all():
            break
        for lags, firsts, stops in _matches(keys, size):
            for lag, first, stop in zip(lags.tolist(), firsts.tolist(), stops.tolist(), strict=True):
                if stop - first + lag >= SHORTEST:
                    stretch = first - lag, stop
                    found[stretch] = min(lag, found.get(stretch, lag))
        keys = mixed(keys[:-size] * _STEP + keys[size:])
        size *= 2
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces; of each run only the first period stays."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept)])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slabs(batch.column(1)):
            rows, number = batch[part], defaultdict(count().__next__)
            runs, texts = [], []
            for text in rows.column(1):
                # Bytes are split at the space and 0x09 to 0x0D only.
                words = (text.as_py() or "").encode().split()
                own = find_runs(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
                runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in own])
                texts.append(collapse(words, own))
            columns = [rows.column(0), pa.array(runs, RUNS), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, all ``runs`` (``start``, ``length``, ``period`` in words) and the ``collapsed`` text of every row.

    Words are separated by the space and 0x09 to 0x0D, and equal only in the same case. Null
    and empty texts have no runs and collapse to an empty text. Repeated rows and keys
    are treated alike, one result each; other columns of ``docs`` aren't returned, so
    their names don't matter. An empty table gives an empty one.
    """
    kind = docs.schema[key].dataType.simpleString()
    runs = "runs array<struct<start: long, length: long, period: long>>"
    return docs.select(key, text).mapInArrow(_runs, f"key {kind}, {runs}, collapsed string").withColumnRenamed("key", key)
