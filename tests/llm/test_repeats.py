"""Periodic runs of words against a search of all periods."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from snapweave.llm import repeats


def every_run(words: list) -> list[tuple[int, int, int]]:
    found: dict = {}
    for period in range(1, len(words) // 2 + 1):
        at = period
        while at < len(words):
            first = at
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            if at - first + period >= max(12, 2 * period):
                found.setdefault((first - period, at - first + period), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def without_repeats(words: list, runs: list) -> list:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return [word for i, word in enumerate(words) if i not in gone]


PIECES = st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 6)), max_size=8)


@settings(max_examples=400, deadline=None)
@given(PIECES)
def test_runs_equal_a_search_of_all_periods(pieces):
    words = [word for piece, times in pieces for word in piece * times]
    assert repeats.find_runs(np.array(words, np.int64)) == every_run(words)


def test_matches_go_on_from_one_share_of_the_pairs_to_the_next(monkeypatch):
    monkeypatch.setattr(repeats, "PAIRS", 7)
    words = ([0] * 9 + [1]) * 4 + list(range(30)) * 3 + [0, 0, 1] * 20
    assert repeats.find_runs(np.array(words)) == every_run(words)


def test_very_long_texts_of_few_words():
    blocks = ([0] * 80 + [1]) * 3_000
    found = repeats.find_runs(np.array(blocks))
    assert (0, len(blocks), 81) in found and len(found) == 3_001


def test_texts_collapse_to_one_period(spark):
    # Made-up texts: null, empty, a no-break space inside a word, repeated rows and keys.
    texts = [None, "", " \n", "Ha ha " * 9, "a b c\t" * 6 + "end", "x " * 11, "x " * 12, "x " * 12, "one two three"]
    rows = [(min(i, 6), text, "clash", i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed long")
    found = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in repeats.periodic_runs(docs).collect())
    want = []
    for key, text, *_ in rows:
        words = (text or "").encode().split()
        runs = every_run(words)
        want.append((key, runs, b" ".join(without_repeats(words, runs)).decode()))
    assert found == sorted(want)
    assert repeats.periodic_runs(docs.where("false")).collect() == []
