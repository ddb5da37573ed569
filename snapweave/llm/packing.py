"""Pack documents into training sequences together with lexically close ones.

Long documents fill whole sequences by themselves. What is left of each is packed by
retrieval: in each shard an inverted index ranks the other rests by BM25 for the one
that opens a sequence, and the best unused ones follow until it is full. The last
one is cut there, and its tail opens the next sequence, so hardly anything is padded.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.llm.token_files import id_type, tokenize
from snapweave.sources.shared import stored

LENGTH = 1024
#: Tokens that one index covers at most, or one longer document.
SHARD = 1 << 21
K1, B = 1.2, 0.75
#: A term is common if at least one in so many rests has it.
COMMON = 8


def _documents_with(batches: Iterator[pa.RecordBatch], ids_as: str) -> Iterator[pa.RecordBatch]:
    total, last = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column(0):
            own = np.frombuffer(ids.as_buffer(), ids_as)
            if (most := int(own.max())) >= len(total):
                total, last = (np.pad(x, (0, most + 1 - len(x))) for x in (total, last))
            # An id's last place in the document counts, so each id counts once.
            places = np.arange(len(own))
            last[own] = places
            total[own[last[own] == places]] += 1
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids], pa.int64())], ["id", "n"])


def term_weights(tokens: DataFrame, ids_as: str) -> np.ndarray:
    """Inverse document frequency by token id, over all documents."""
    found = tokens.select("ids").mapInArrow(lambda rows: _documents_with(rows, ids_as), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids, n = np.asarray(found["id"]), np.asarray(found["n"])
    weights = np.zeros(int(ids.max()) + 1 if len(ids) else 1)
    total = tokens.count()
    weights[ids] = np.log(1 + (total - n + 0.5) / (n + 0.5))
    return weights


class Index:
    """BM25 over the rests of one shard."""

    def __init__(self, rests: list[np.ndarray], weights: np.ndarray) -> None:
        size, lengths = len(rests), np.array([len(x) for x in rests])
        found = np.sort(np.concatenate(rests).astype(np.int64) * size + np.repeat(np.arange(size), lengths))
        first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
        counts = np.diff(first, append=len(found))
        terms, owners = np.divmod(found[first], size)
        scale = K1 * (1 - B + B * lengths / lengths.mean())
        scores = weights[terms] * counts * (K1 + 1) / (counts + scale[owners])
        # Terms of many rests have a row with a score for every rest; the others have lists.
        common = COMMON * np.bincount(terms, minlength=len(weights)) >= size
        self.rows = np.where(common, np.cumsum(common) - 1, -1)
        self.table, self.columns = np.zeros((np.count_nonzero(common), size)), np.arange(size)
        often = common[terms]
        self.table[self.rows[terms[often]], owners[often]] = scores[often]
        self.owners, self.scores = owners[~often], scores[~often]
        self.starts = np.searchsorted(terms[~often], np.arange(len(weights) + 1))
        self.size = size

    def keep(self, free: np.ndarray) -> None:
        """Leave out the rests that aren't ``free`` any more; the others' scores stay the same."""
        left = free[self.owners]
        self.starts = np.concatenate([[0], np.cumsum(left)])[self.starts]
        self.owners, self.scores = self.owners[left], self.scores[left]
        left = free[self.columns]
        self.table, self.columns = self.table[:, left], self.columns[left]

    def closest(self, rest: np.ndarray) -> np.ndarray:
        """Numbers of the rests that share a term with ``rest``, best first."""
        terms = np.sort(rest)
        terms = terms[np.concatenate([[True], terms[1:] != terms[:-1]])]
        rows = self.rows[terms]
        rare = terms[rows < 0].astype(np.int64)
        spans = [slice(a, b) for a, b in zip(self.starts[rare].tolist(), self.starts[rare + 1].tolist(), strict=True) if a < b]
        total = np.zeros(self.size)
        if spans:
            total = np.bincount(np.concatenate([self.owners[s] for s in spans]), np.concatenate([self.scores[s] for s in spans]), self.size)
        total[self.columns] += self.table[rows[rows >= 0]].sum(axis=0)
        found = np.flatnonzero(total)
        return found[np.argsort(-total[found], kind="stable")]


def pack(documents: list[np.ndarray], weights: np.ndarray, length: int = LENGTH) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, end); together they hold every id once."""
    sequences, rests = [], []
    for d, ids in enumerate(documents):
        whole = len(ids) - len(ids) % length
        sequences += [[(d, at, at + length)] for at in range(0, whole, length)]
        if whole < len(ids):
            rests.append((d, whole, len(ids)))
    if not rests:
        return sequences
    index = Index([documents[d][a:b] for d, a, b in rests], weights)
    free = np.ones(len(rests), bool)
    tail, first, indexed = None, 0, len(rests)
    while True:
        if tail is None:
            while first < len(rests) and not free[first]:
                first += 1
            if first == len(rests):
                return sequences
            free[first] = False
            tail = rests[first]
        opening, tail = tail, None
        pieces, room = [opening], length - (opening[2] - opening[1])
        if 4 * np.count_nonzero(free) < 3 * indexed:
            index.keep(free)
            indexed = np.count_nonzero(free)
        near = index.closest(documents[opening[0]][opening[1] : opening[2]]) if room else []
        for own in (near, range(first, len(rests))):
            for i in own:
                if not room:
                    break
                if free[i]:
                    free[i] = False
                    d, a, b = rests[i]
                    cut = min(b, a + room)
                    pieces.append((d, a, cut))
                    room -= cut - a
                    tail = (d, cut, b) if cut < b else None
        sequences.append(pieces)


def _placed(batches: Iterator[pa.RecordBatch], weights: np.ndarray, ids_as: str) -> Iterator[pa.RecordBatch]:
    """Rows with their rarest term: documents that share it are packed in one shard."""
    for batch in batches:
        rare = []
        for ids in batch.column(1):
            own = np.frombuffer(ids.as_buffer(), ids_as)
            weight = weights[own]
            rare.append(int(own[weight == weight.max()].min()))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rare, pa.int64())], ["key", "ids", "rare"])


def _packed(batches: Iterator[pa.RecordBatch], weights: np.ndarray, ids_as: str) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 40
    keys, documents, size = [], [], 0

    def shard() -> pa.RecordBatch:
        nonlocal number
        rows = []
        for pieces in pack(documents, weights):
            at = 0
            for d, a, b in pieces:
                rows.append((keys[d], a, documents[d][a:b].astype("<u4").tobytes(), len(documents[d]), number, at))
                at += b - a
            number += 1
        names = ["key", "start", "ids", "doc_tokens", "sequence_id", "offset"]
        own, *columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(own, kind), *map(pa.array, columns)], names)

    for batch in batches:
        kind = batch.column(0).type
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            keys.append(key)
            documents.append(np.frombuffer(ids.as_py(), ids_as))
            size += len(documents[-1])
            if size >= SHARD:
                yield shard()
                keys, documents, size = [], [], 0
    if documents:
        yield shard()


def pack_documents(docs: DataFrame, path: str, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: where it lies in its document and in its sequence.

    ``path`` names a file of the tokenizers library; ``end_id`` follows each document.
    Columns: ``key``, ``start``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset``. Null and empty texts are packed as ``end_id`` alone,
    and rows that repeat a key as documents of their own. An empty table gives no rows.
    """
    tokens = stored(tokenize(docs, path, end_id, key, text), "packing-tokens")
    ids_as = id_type(path, end_id)
    weights = docs.sparkSession.sparkContext.broadcast(term_weights(tokens, ids_as))
    kind = docs.schema[key].dataType.simpleString()
    placed = tokens.mapInArrow(lambda rows: _placed(rows, weights.value, ids_as), f"key {kind}, ids binary, rare long")
    near = placed.repartitionByRange("rare", "key").sortWithinPartitions("rare", "key")
    pieces = "start long, ids binary, doc_tokens long, sequence_id long, offset long"
    return near.mapInArrow(lambda rows: _packed(rows, weights.value, ids_as), f"key {kind}, {pieces}").withColumnRenamed("key", key)


def pack_all_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's pieces and their places in sequences of at most 1,024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), path)
    length = F.expr("octet_length(ids) div 4").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
