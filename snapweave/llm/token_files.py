"""Compressed token files: range asymmetric numeral system blocks over one frequency table.

A file set lies in one folder. ``blocks`` holds, in ascending document order, blocks
of whole documents; ``frequencies`` has the share of each token id among all
documents, by which every block is coded. A block is independent of all others: its
tokens are dealt in turn to ``LANES`` coder states that share one stream of words.
Checkpoints hold all states and the place in the stream at every ``STEPS`` rounds, so
decoding can start there, and a checksum guards the decoded ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapweave.llm.tokens import word_tokenizer
from snapweave.llm.words import slabs
from snapweave.sources.shared import shared_folder, stored

LANES = 1024
STEPS = 128
#: Frequencies add up to 2 ** SCALE; states stay between 2 ** 31 and 2 ** 63.
SCALE = 20
LOW = np.uint64(1 << 31)
#: Tokens from which on a block is closed.
BLOCK = 1 << 19
#: Bytes of text that are tokenized at once, or one longer text.
SLAB = 12 << 20
BLOCKS = (
    "part int, block int, start long, tokens long, keys array<{key}>, lengths array<long>,"
    " crc32 long, stream binary, states binary, places array<long>"
)


def table_of(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Frequency of each id and the running total before it; every id that occurs has at least one."""
    frequencies = np.zeros(int(ids.max()) + 1 if len(ids) else 1, np.int64)
    room = (1 << SCALE) - len(ids)
    frequencies[ids] = 1 + counts.astype(np.float64) / max(counts.sum(), 1) * room
    if len(ids):
        frequencies[ids[np.argmax(counts)]] += (1 << SCALE) - frequencies.sum()
    return frequencies.astype(np.uint64), (np.cumsum(frequencies) - frequencies).astype(np.uint64)


def pack(ids: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stream of 32-bit words, the states at each checkpoint, and their places in the stream."""
    frequency, before = table
    states = np.full(LANES, LOW)
    words, saved, left = [], [], []
    rounds = -(-len(ids) // LANES)
    for i in range(rounds - 1, -1, -1):
        own = ids[i * LANES : (i + 1) * LANES]
        x, f = states[: len(own)], frequency[own]
        full = x >= f << np.uint64(63 - SCALE)
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> np.uint64(32), x)
        quotient = x // f
        states[: len(own)] = (quotient << np.uint64(SCALE)) + (x - quotient * f) + before[own]
        if i % STEPS == 0:
            saved.append(states.copy())
            left.append(len(words))
    words.reverse()
    ends = np.cumsum([0, *map(len, words)])
    places = ends[rounds - np.array(left, np.int64)] if rounds else np.empty(0, np.int64)
    stream = np.concatenate([np.empty(0, np.uint32), *words])
    return stream, np.array(saved[::-1], np.uint64).reshape(-1, LANES), places[::-1]


def unpack(
    stream: np.ndarray, states: np.ndarray, places: np.ndarray, tokens: int, table: tuple[np.ndarray, np.ndarray],
    symbols: np.ndarray, first: int = 0, last: int | None = None,
) -> np.ndarray:
    """The ids between the checkpoints ``first`` and ``last`` (default: all) of a block of ``tokens``."""
    frequency, before = table
    rounds = -(-tokens // LANES)
    end = rounds if last is None else min(rounds, last * STEPS)
    found = [np.empty(0, np.uint32)]
    if first * STEPS < end:
        x, at = states[first].copy(), int(places[first])
    for i in range(first * STEPS, end):
        own = min(LANES, tokens - i * LANES)
        slots = x[:own] & np.uint64((1 << SCALE) - 1)
        ids = symbols[slots]
        now = frequency[ids] * (x[:own] >> np.uint64(SCALE)) + slots - before[ids]
        short = np.flatnonzero(now < LOW)
        now[short] = (now[short] << np.uint64(32)) | stream[at : at + len(short)]
        at += len(short)
        x[:own] = now
        found.append(ids)
    return np.concatenate(found)


def id_type(path: str, end_id: int) -> str:
    """The smallest type that holds every id of a vocabulary file: two bytes each for up to 65,536 ids, or four."""
    return "<u2" if max(word_tokenizer(path).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"


def _tokenized(batches: Iterator[pa.RecordBatch], path: str, end_id: int, kind: str) -> Iterator[pa.RecordBatch]:
    tokenizer = word_tokenizer(path)
    for batch in batches:
        for part in slabs(batch.column(1), SLAB):
            rows = batch[part]
            ids, starts = tokenizer.encode(rows.column(1))
            data = np.insert(ids.astype(kind), starts[1:], end_id)
            ends = (starts + np.arange(len(starts))) * data.itemsize
            own = pa.Array.from_buffers(pa.large_binary(), rows.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([rows.column(0), own.cast(pa.binary())], ["key", "ids"])


def tokenize(docs: DataFrame, path: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (``id_type`` each) of every row, with ``end_id`` at the end; null texts count as empty."""
    kind = docs.schema[key].dataType.simpleString()
    tokenized = partial(_tokenized, path=path, end_id=end_id, kind=id_type(path, end_id))
    return docs.select(key, text).mapInArrow(tokenized, f"key {kind}, ids binary")


def _counted(batches: Iterator[pa.RecordBatch], ids_as: str) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for i in range(0, batch.num_rows, 256):
            own = np.bincount(np.frombuffer(b"".join(batch.column(0)[i : i + 256].to_pylist()), ids_as))
            total = np.pad(total, (0, max(0, len(own) - len(total))))
            total[: len(own)] += own
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids], pa.int64())], ["id", "n"])


def _blocks(batches: Iterator[pa.RecordBatch], table: tuple[np.ndarray, np.ndarray], schema: pa.Schema, ids_as: str) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    part, number, start = TaskContext.get().partitionId(), 0, 0
    keys, texts, size = [], [], 0

    def close() -> pa.RecordBatch:
        ids = np.concatenate(texts).astype("<u4")
        stream, states, places = pack(ids, table)
        row = {
            "part": part, "block": number, "start": start, "tokens": len(ids), "keys": keys, "lengths": [len(x) for x in texts],
            "crc32": zlib.crc32(ids.tobytes()), "stream": stream.tobytes(), "states": states.tobytes(), "places": places.tolist(),
        }
        return pa.RecordBatch.from_pylist([row], schema)

    for batch in batches:
        for key, ids in zip(batch.column(0), batch.column(1), strict=True):
            keys.append(key.as_py())
            texts.append(np.frombuffer(ids.as_py(), ids_as))
            size += len(texts[-1])
            if size >= BLOCK:
                yield close()
                start, number, size, keys, texts = start + size, number + 1, 0, [], []
    if keys:
        yield close()


def write_token_files(docs: DataFrame, folder: str, path: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Tokenize all rows of ``docs`` and write them to the new ``folder``, ascending by ``key``.

    ``path`` names a file of the tokenizers library. Null keys come first; rows that
    share a key are all written. An empty table gives a folder without blocks.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    tokens = stored(tokenize(docs, path, end_id, key, text), "token-ids")
    ids_as = id_type(path, end_id)
    counts = tokens.select("ids").mapInArrow(partial(_counted, ids_as=ids_as), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts = counts.orderBy("id").toArrow()  # one row per entry of the vocabulary at most
    table = table_of(np.asarray(counts["id"]), np.asarray(counts["n"]))
    spark = docs.sparkSession
    spark.createDataFrame(pa.table({"frequency": table[0].astype(np.int64)}).append_column("id", pa.array(np.arange(len(table[0]))))).write.parquet(f"{folder}/frequencies")
    kinds = BLOCKS.format(key=docs.schema[key].dataType.simpleString())
    ordered = tokens.repartitionByRange("key").sortWithinPartitions("key")
    schema = to_arrow_schema(StructType.fromDDL(kinds))
    ordered.mapInArrow(partial(_blocks, table=table, schema=schema, ids_as=ids_as), kinds).write.parquet(f"{folder}/blocks")


def _unpacked(batches: Iterator[pa.RecordBatch], table: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    symbols = np.repeat(np.arange(len(table[0]), dtype=np.uint32), table[0].astype(np.int64))
    for batch in batches:
        for row in range(batch.num_rows):
            start, tokens, keys, lengths, crc, stream, states, places = (batch.column(i)[row] for i in range(8))
            ids = unpack(
                np.frombuffer(stream.as_buffer(), np.uint32), np.frombuffer(states.as_buffer(), np.uint64).reshape(-1, LANES),
                np.asarray(places.values), tokens.as_py(), table, symbols,
            ).astype("<u4")
            if zlib.crc32(ids.tobytes()) != crc.as_py():
                raise ValueError("a block of token ids is damaged")
            lengths = np.asarray(lengths.values)
            ends = np.cumsum(lengths)
            yield pa.RecordBatch.from_arrays([
                keys.values, pa.array(start.as_py() + ends - lengths), pa.array(lengths),
                pa.array([ids[a:b].tobytes() for a, b in zip(ends - lengths, ends, strict=True)], pa.binary()),
            ], ["key", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``key``, ``start`` (ids of all rows before it), ``n_tokens`` and ``ids`` of every row in ``folder``."""
    shares = spark.read.parquet(f"{folder}/frequencies").orderBy("id").toArrow()["frequency"]
    frequency = np.asarray(shares).astype(np.uint64)
    table = frequency, np.cumsum(frequency) - frequency
    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row per written part: small, whatever the parts hold.
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    rows = blocks.join(F.broadcast(before), "part").select(
        (F.col("start") + F.col("before")).alias("start"), "tokens", "keys", "lengths", "crc32", "stream", "states", "places")
    return rows.mapInArrow(partial(_unpacked, table=table), f"key {kind}, start long, n_tokens long, ids binary")


def write_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write every document's ids to token files; return what the files hold, as counts and checksums."""
    folder = shared_folder(spark, "token-files")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), folder, path, end_id=2)
    found = read_token_files(spark, folder)
    return found.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
