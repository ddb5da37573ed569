"""A quality classifier trained without labels.

Simple labellers each vote on whether a text is prose or junk, or abstain. An
expectation-maximisation fit over the counts of all vote patterns estimates how
reliable each labeller is, and so how likely each pattern is to be good. These
likelihoods train a linear scorer on hashed character patterns, which then scores
every text, also those on which the labellers abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.llm.words import slabs, text_bytes, word_hashes

BUCKETS = 512
#: Texts that the scorer is fitted on at most; votes are counted over all texts.
TRAINING_ROWS = 5_000
#: A text is kept from this likelihood of being good on.
KEEP_FROM = 0.5

#: Bytes by kind: letters of either case, digits, and marks by themselves; continuation bytes go with letters.
_KINDS = np.arange(256, dtype=np.uint32)
_KINDS[97:123] = _KINDS[128:] = 97
_KINDS[65:91] = 65
_KINDS[48:58] = 48
_MARKS = np.zeros(256, bool)
_MARKS[[*b"!#$%&*+/<=>?@[\\]^_`{|}~"]] = True

#: Labellers by name: the measure, good up to the first value, junk from the second on.
LABELLERS = {
    "capitals": ("capital letters among all letters", 0.12, 0.4),
    "marks": ("unusual marks per character", 0.01, 0.03),
    "repeats": ("words that repeat the word before them", 0.03, 0.2),
    "loose_marks": ("words that are a mark only", 0.02, 0.15),
    "stops": ("words per full stop, in hundreds", 0.4, 2.0),
}

REPEATS = list(LABELLERS).index("repeats")


def _measures(texts: pa.Array) -> np.ndarray:
    """One row per text and one column per labeller."""
    data, bounds = text_bytes(texts)

    def count(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

    hashes, starts = word_hashes(texts)
    words = np.maximum(np.diff(starts), 1)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[starts[:-1][starts[:-1] < len(hashes)]] = False
    repeats = np.diff(np.concatenate([[0], np.cumsum(again)])[starts])
    blank = np.concatenate([data <= 32, [True]])
    marks, kinds = _MARKS[data], _KINDS[data]
    alone = marks & blank[1:] & np.concatenate([[True], blank[:-1]])[: len(data)]
    capitals, letters = count(kinds == 65), count((kinds == 65) | (kinds == 97))
    stops = count(data == 46)
    return np.stack([
        capitals / np.maximum(letters, 1), count(marks) / np.maximum(np.diff(bounds), 1),
        repeats / words, count(alone) / words, words / np.maximum(stops, 0.5) / 100,
    ], axis=1)


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of three byte kinds of all texts, and where each text's runs start."""
    data, bounds = text_bytes(texts)
    kinds = np.concatenate([_KINDS[data], np.zeros(2, np.uint32)])
    runs = (kinds[:-2] * np.uint32(0x9E3779B1) ^ kinds[1:-1] * np.uint32(0x85EBCA6B) ^ kinds[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(23)
    return runs, bounds


def _votes(batches: Iterator[pa.RecordBatch], training_share: float) -> Iterator[pa.RecordBatch]:
    """Vote patterns as base-three numbers, counted per batch; a share of the texts with their features."""
    good, junk = (np.array([x[i] for x in LABELLERS.values()]) for i in (1, 2))
    for batch in batches:
        for part in slabs(batch.column(0)):
            texts = batch.column(0)[part]
            measures = _measures(texts)
            votes = np.where(measures <= good, 1, np.where(measures >= junk, 0, 2))
            votes[np.diff(text_bytes(texts)[1]) == 0] = 2
            patterns = votes @ 3 ** np.arange(len(LABELLERS))
            runs, bounds = _buckets(texts)
            chosen = np.flatnonzero(np.asarray(batch.column(1)[part]) < training_share)
            features = [_histogram(runs[bounds[i] : bounds[i + 1]], measures[i]).tobytes() for i in chosen]
            kinds, counts = np.unique(patterns, return_counts=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([kinds, patterns[chosen]]), pa.int64()),
                pa.array(np.concatenate([counts, np.zeros(len(chosen), np.int64)]), pa.int64()),
                pa.array([None] * len(kinds) + features, pa.binary()),
            ], ["pattern", "n", "features"])


def _histogram(runs: np.ndarray, measures: np.ndarray) -> np.ndarray:
    """Shares of a text's runs by bucket, with the share of repeated words in the last place."""
    share = np.bincount(runs, minlength=BUCKETS) / max(len(runs), 1)
    return np.append(share, measures[REPEATS]).astype(np.float32)


def pattern_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Likelihood of each vote pattern to be good, by expectation-maximisation over all counts.

    Texts are prose or junk of one kind per labeller, since a text that is junk in one
    way is often faultless in all others. Each labeller has its own rates of voting
    good, junk or not at all for each kind. At the start, a text is of the kinds whose
    labellers call it junk, and prose if none does.
    """
    votes = patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    junk = (votes == 0).astype(float)
    kinds = np.column_stack([~junk.any(axis=1), junk / np.maximum(junk.sum(axis=1, keepdims=True), 1)])
    for _ in range(rounds):
        logs = np.empty_like(kinds)
        for k, weight in enumerate((counts[:, None] * kinds).T):
            rates = np.stack([((votes == v) * weight[:, None]).sum(axis=0) + 0.5 for v in range(3)])
            rates /= rates.sum(axis=0)
            logs[:, k] = np.log(rates[votes, np.arange(len(LABELLERS))]).sum(axis=1) + np.log(weight.sum() + 0.5)
        kinds = np.exp(logs - logs.max(axis=1, keepdims=True))
        kinds /= kinds.sum(axis=1, keepdims=True)
    return kinds[:, 0]


def fit_scorer(features: np.ndarray, good: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Weights of a logistic model for likelihoods ``good``; the last one is the constant."""
    spread = np.sqrt((features**2).mean(axis=0)) + 1e-4
    x = features / spread
    weights, constant = np.zeros(x.shape[1], np.float32), 0.0
    step = np.float32(4.0 / max((x**2).sum(axis=1).mean(), 1))
    for _ in range(rounds):
        error = (good - 1 / (1 + np.exp(-np.clip(x @ weights + constant, -30, 30)))).astype(np.float32)
        weights += step * (x.T @ error / np.float32(len(x)) - np.float32(1e-4) * weights)
        constant += step * error.mean()
    return np.append(weights / spread, constant).astype(np.float32)


def train(docs: DataFrame, text: str = "text", training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Fit the labellers on all texts and the scorer on about ``training_rows`` of them."""
    share = min(1.0, training_rows / max(docs.count(), 1))
    rows = docs.select(F.coalesce(text, F.lit("")).alias("text"), F.rand(7).alias("draw"))
    found = rows.mapInArrow(partial(_votes, training_share=share), "pattern long, n long, features binary")
    some = found.where("features IS NOT NULL").limit(2 * training_rows).toArrow()
    every = found.where("features IS NULL").groupBy("pattern").agg(F.sum("n").alias("n")).toArrow()
    if not every.num_rows:
        return np.zeros(BUCKETS + 2, np.float32)
    patterns = np.asarray(every["pattern"])
    likely = dict(zip(patterns.tolist(), pattern_posteriors(patterns, np.asarray(every["n"])), strict=True))
    features = np.stack([np.frombuffer(x.as_buffer(), np.float32) for x in some["features"]])
    return fit_scorer(features, np.array([likely[p] for p in some["pattern"].to_pylist()], np.float32))


def _scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    runs, bounds = _buckets(texts)
    sums = np.concatenate([[0], np.cumsum(weights[:BUCKETS][runs], dtype=np.float64)])
    raw = np.diff(sums[bounds]) / np.maximum(np.diff(bounds), 1)
    return 1 / (1 + np.exp(-np.clip(raw + weights[BUCKETS] * _measures(texts)[:, REPEATS] + weights[-1], -30, 30)))


def score(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``quality_score`` (0 to 1) and ``kept``.

    Null and empty texts score 0 and aren't kept.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            scores = [_scores(batch[part], model.value) for part in slabs(batch)]
            scores = np.concatenate([np.empty(0), *scores])
            yield pa.array(np.where(np.diff(text_bytes(batch)[1]) == 0, 0.0, scores))

    scored = docs.withColumn("quality_score", quality(F.col(text)))
    return scored.withColumn("kept", F.col("quality_score") >= KEEP_FROM)


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document and whether it is kept."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return score(docs, train(docs)).drop("text")
