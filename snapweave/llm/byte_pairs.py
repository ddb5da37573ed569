"""Byte-pair encoding and decoding by recursive SQL in each task.

A vocabulary file lists byte strings with their ranks, which are also their ids. A
text is split by a pattern, and each word starts as its single bytes. Words are
tables of token positions: joined with the table of possible merges, the leftmost
pair of the lowest rank is contracted, again and again until no pair merges.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.llm.tokens import Lists, Numbers
from snapweave.llm.words import slabs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words encoded by one recursive query, and the longest in bytes; longer ones are contracted step by step.
WORDS, LONG = 20_000, 64
#: Bytes of long words that are contracted together, unless one word has more.
TOGETHER = 1 << 18
#: Distinct words a worker remembers at most; then its memory starts anew, which costs time only.
REMEMBERED = 400_000

ENCODE = """
WITH RECURSIVE tokens(word, place, token, step) AS (
  SELECT word, place, token, 0 FROM start
  UNION ALL
  (WITH pairs AS (
     SELECT word, place, token, step, lead(place) OVER o AS after, lead(token) OVER o AS next
     FROM tokens WINDOW o AS (PARTITION BY word ORDER BY place)),
   best AS (
     SELECT p.word, min(m.rank::BIGINT * 256 + p.place) AS found, arg_min(p.after, m.rank::BIGINT * 256 + p.place) AS gone
     FROM pairs p JOIN merges m ON p.token = m.a AND p.next = m.b GROUP BY p.word)
   SELECT t.word, t.place, CASE WHEN t.place = found % 256 THEN (found // 256)::INT ELSE t.token END, t.step + 1
   FROM tokens t JOIN best USING (word) WHERE t.place <> gone)
)
SELECT word, token FROM tokens
QUALIFY step = max(step) OVER (PARTITION BY word) ORDER BY word, place
"""
#: One step for long words: every pair of a word's lowest rank; of pairs that overlap, each second one.
CONTRACT = """
CREATE OR REPLACE TEMP TABLE tokens AS
WITH pairs AS (
  SELECT word, place, token, lead(token) OVER o AS next, row_number() OVER o AS n FROM tokens
  WINDOW o AS (PARTITION BY word ORDER BY place)),
ranked AS (
  SELECT p.*, m.rank, min(m.rank) OVER (PARTITION BY word) AS best FROM pairs p LEFT JOIN merges m ON token = a AND next = b),
runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY word, rank IS NOT DISTINCT FROM best ORDER BY place) AS run FROM ranked),
chosen AS (
  SELECT *, rank IS NOT NULL AND rank = best
    AND row_number() OVER (PARTITION BY word, rank IS NOT DISTINCT FROM best, run ORDER BY place) % 2 = 1 AS merged FROM runs),
marked AS (
  SELECT *, coalesce(lag(merged) OVER (PARTITION BY word ORDER BY place), false) AS gone FROM chosen)
SELECT word, place, CASE WHEN merged THEN rank ELSE token END AS token FROM marked WHERE NOT gone
"""
DECODE = """
SELECT string_agg(letters, '' ORDER BY place) AS text FROM ids JOIN vocabulary USING (token) GROUP BY doc ORDER BY doc
"""


class PairEncoder:
    """Encodes and decodes words by the merges that a vocabulary file implies."""

    def __init__(self, path: str) -> None:
        import duckdb

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self.single = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        merges = [
            (ranks[word[:i]], ranks[word[i:]], rank)
            for word, rank in ranks.items() for i in range(1, len(word)) if word[:i] in ranks and word[i:] in ranks
        ]
        self.sql = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        table = pa.table(dict(zip(("a", "b", "rank"), map(pa.array, zip(*merges, strict=True)), strict=True)))
        self.sql.register("merge_rows", table)
        self.sql.execute("CREATE TABLE merges AS SELECT a::INT AS a, b::INT AS b, rank::INT AS rank FROM merge_rows")
        letters = pa.table({"token": list(ranks.values()), "letters": [word.decode("latin-1") for word in ranks]})
        self.sql.register("letter_rows", letters)
        self.sql.execute("CREATE TABLE vocabulary AS SELECT token::INT AS token, letters FROM letter_rows")
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = Numbers(), Lists()

    def _start(self, words: list[bytes]) -> pa.Table:
        lengths = np.array([len(w) for w in words], np.int64)
        first = np.cumsum(lengths) - lengths
        return pa.table({
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "place": (np.arange(lengths.sum()) - np.repeat(first, lengths)).astype(np.int32),
            "token": self.single[np.frombuffer(b"".join(words), np.uint8)],
        })

    def _merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has."""
        if not words:
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        self.sql.register("start", self._start(words))
        if max(map(len, words)) <= LONG:
            found = self.sql.sql(ENCODE).to_arrow_table()
        else:
            self.sql.execute("CREATE OR REPLACE TEMP TABLE tokens AS SELECT * FROM start")
            before, now = None, self.sql.execute("SELECT count(*) FROM tokens").fetchall()
            while before != now:
                self.sql.execute(CONTRACT)
                before, now = now, self.sql.execute("SELECT count(*) FROM tokens").fetchall()
            found = self.sql.sql("SELECT word, token FROM tokens ORDER BY word, place").to_arrow_table()
        return np.asarray(found["token"]).astype(np.uint32), np.bincount(np.asarray(found["word"]), minlength=len(words))

    def _learn(self) -> None:
        new, self.words.new = [w.encode() for w in self.words.new], []
        short = [i for i, w in enumerate(new) if len(w) <= LONG]
        long = [i for i, w in enumerate(new) if len(w) > LONG]
        shares = np.cumsum([len(new[i]) for i in long]) // TOGETHER
        parts = [short[i : i + WORDS] for i in range(0, len(short), WORDS)]
        parts += [[long[i] for i in np.flatnonzero(shares == share)] for share in np.unique(shares)]
        found = [self._merge([new[i] for i in part]) for part in parts]
        self.ids.extend([ids for ids, _ in found], np.concatenate([n for _, n in found]), np.array(sum(parts, []), np.int64))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text starts (one more entry: the end)."""
        if len(self.words) > REMEMBERED:
            self._forget()
        numbers, counts = [], np.zeros(len(texts) + 1, np.int64)
        for i, text in enumerate(texts):
            numbers.extend(map(self.words.__getitem__, _pattern().findall(text)))
            counts[i + 1] = len(numbers)
        if self.words.new:
            self._learn()
        ids, done = self.ids.take(np.array(numbers, np.int64))
        return ids, done[counts]

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[bytes]:
        """The bytes of each text, from all ids in a row and where each text starts."""
        lengths = np.diff(starts)
        self.sql.register("ids", pa.table({"doc": np.repeat(np.arange(len(lengths), dtype=np.int32), lengths), "place": np.arange(len(ids), dtype=np.int32), "token": ids.astype(np.int32)}))
        found = iter(self.sql.sql(DECODE).to_arrow_table()["text"].to_pylist())
        return [next(found).encode("latin-1") if n else b"" for n in lengths]


@lru_cache(maxsize=1)
def _pattern():
    import regex

    return regex.compile(PATTERN)


@lru_cache(maxsize=1)
def pair_encoder(path: str) -> PairEncoder:
    """The worker's own encoder for a file, kept from task to task."""
    return PairEncoder(path)


def _encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encoder = pair_encoder(path)
    for batch in batches:
        for part in slabs(batch.column(1), 2 << 20):
            rows = batch[part]
            ids, starts = encoder.encode(rows.column(1).fill_null("").to_pylist())
            data = ids.astype("<u4").tobytes()
            own = [data[4 * a : 4 * b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(own, pa.binary())], ["key", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encoder = pair_encoder(path)
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = batch.slice(at, 500)
            own = [np.frombuffer(x.as_buffer(), "<u4") if x.is_valid else np.empty(0, "<u4") for x in rows.column(1)]
            texts = encoder.decode(np.concatenate(own), np.cumsum([0, *map(len, own)]))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.binary())], ["key", "ids", "bytes"])


def encode(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (little-endian unsigned 32-bit) of every row; null texts count as empty."""
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(partial(_encoded, path=path), f"key {kind}, ids binary").withColumnRenamed("key", key)


def decode(encoded: DataFrame, path: str, key: str = "doc_id") -> DataFrame:
    """``encoded`` with the ``bytes`` that its ``ids`` stand for; null ids count as none."""
    kind = encoded.schema[key].dataType.simpleString()
    rows = encoded.select(key, "ids").mapInArrow(partial(_decoded, path=path), f"key {kind}, ids binary, bytes binary")
    return rows.withColumnRenamed("key", key)


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's ids and, decoded from them again, its bytes, as counts and digests."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = decode(encode(spark.read.parquet(f"{tables}/documents.parquet"), path), path)
    return coded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
