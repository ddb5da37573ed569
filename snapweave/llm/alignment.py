"""Align the tokens of two tokenizers over the same text, and count which ids meet.

Both tokenizers cover the same bytes, so the offsets at which a token of each ends cut a
text into groups that match as wholes. The shorter of the two lists of ends is looked up
in the longer one by galloping: steps that double, then a binary search. Tokens of one
group whose bytes overlap are linked, and the links of all texts tell which ids of one
vocabulary stand for which of the other.

Neither tokenizer merges across a single space between two words, so texts are aligned
word by word, and a worker aligns a word once and then looks it up.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapweave.llm.tokens import Lists, Numbers
from snapweave.llm.words import slabs
from snapweave.sources.shared import stored

#: The spaces that separate words, and a sign that some other spaces exist.
BORDER = re.compile(r"(?<=\S) (?=\S)")
LOOSE = re.compile(r"^ | $|\s | \s")
#: Distinct words a worker remembers at most; then its memory starts anew, which costs time only.
REMEMBERED = 400_000


def common_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Where the values that two ascending lists share stand in each of them."""
    short, long = (a, b) if len(a) <= len(b) else (b, a)
    own, other, at, n = [], [], 0, len(long)
    for i, end in enumerate(short):
        step = 1
        while at + step < n and long[at + step] < end:
            step *= 2
        at = bisect_left(long, end, at + step // 2, min(at + step + 1, n))
        if at == n:
            break
        if long[at] == end:
            own.append(i)
            other.append(at)
    return (own, other) if short is a else (other, own)


def links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens with overlapping bytes, given both lists of ends over the same bytes."""
    starts = np.concatenate([[0], b[:-1]])
    # The number of ends before a token's start and before its end tell which tokens it overlaps.
    first, last = np.searchsorted(a, starts, side="right"), np.searchsorted(a, b)
    counts = last - first + 1
    done = np.cumsum(counts) - counts
    return np.repeat(first - done, counts) + np.arange(counts.sum()), np.repeat(np.arange(len(b)), counts)


@lru_cache(maxsize=1)
def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it is visible, else the next from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [i for i in range(256) if i not in visible]
    return {chr(i): i for i in visible} | {chr(256 + n): i for n, i in enumerate(hidden)}


class Aligner:
    """Aligns words, each with the space before it, as tokens of a byte-level and of a piece vocabulary."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.byte_level = Tokenizer.from_file(byte_path)
        self.byte_level.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_file=piece_path)
        letters = _byte_letters()
        with open(byte_path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        self.bytes_a = {i: bytes(letters.get(c, 63) for c in token) for token, i in vocabulary.items()}
        self.size_b = self.pieces.get_piece_size()
        self.bytes_b = {i: self._piece(i) for i in range(self.size_b)}
        self._forget()

    def _piece(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def _forget(self) -> None:
        self.words, self.pairs = Numbers(), Lists()
        self.texts: list[str | None] = []
        self.counts = np.zeros((0, 3), np.int64)

    def _tokens(self, words: list[str]) -> tuple[list[int], list[int]] | None:
        """The ids of all words in a row by each vocabulary, unless some bytes aren't the words' own."""
        text = " ".join(words)
        whole = (" " + text).encode()
        a = self.byte_level.encode(" " + text, add_special_tokens=False).ids
        b = self.pieces.encode(text) if text else []
        same = b"".join(map(self.bytes_a.__getitem__, a)) == whole == b"".join(map(self.bytes_b.__getitem__, b))
        return (a, b) if same else None

    def _align(self, words: list[str]) -> None:
        """Note the groups, links and counts of new words; those with other bytes than their own have none."""
        found = self._tokens(words)
        if found is None:
            if len(words) > 1:
                half = len(words) // 2
                self._align(words[:half])
                self._align(words[half:])
            else:
                self.texts.append(None)
                self.counts = np.concatenate([self.counts, np.zeros((1, 3), np.int64)])
                self.pairs.extend([np.empty(0, np.int64)], np.zeros(1, np.int64))
            return
        a, b = found
        ends_a, ends_b = (np.cumsum([len(table[i]) for i in ids]) for table, ids in ((self.bytes_a, a), (self.bytes_b, b)))
        at_a, at_b = common_ends(ends_a.tolist(), ends_b.tolist())
        ends = np.cumsum([len(word.encode()) + 1 for word in words])
        groups, last_a, last_b = [], 0, 0
        names_a, names_b = list(map(str, a)), list(map(str, b))
        for i, j in zip(at_a, at_b, strict=True):
            groups.append(f"{','.join(names_a[last_a : i + 1])}|{','.join(names_b[last_b : j + 1])}")
            last_a, last_b = i + 1, j + 1
        parts = np.concatenate([[0], np.searchsorted(ends_a[at_a], ends, side="right")])
        self.texts += [";".join(groups[x:y]) for x, y in zip(parts[:-1].tolist(), parts[1:].tolist(), strict=True)]
        counts = [np.searchsorted(x, ends, side="right") for x in (ends_a, ends_b)]
        self.counts = np.concatenate([self.counts, np.diff(np.stack([*counts, parts[1:]], axis=1), axis=0, prepend=0)])
        own, other = links(ends_a, ends_b)
        codes = np.array(a, np.int64)[own] * self.size_b + np.array(b, np.int64)[other]
        until = np.searchsorted(other, counts[1])
        self.pairs.extend([codes], np.diff(until, prepend=0))

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """For each text the numbers of tokens by both vocabularies and of groups, and its groups; then all links.

        Links are given by text and by pair of ids.
        """
        if len(self.words) > REMEMBERED:
            self._forget()
        numbers = []
        for text in texts:
            words = [] if not text else BORDER.split(text) if LOOSE.search(text) else text.split(" ")
            numbers.append(list(map(self.words.__getitem__, words)))
        new, self.words.new = self.words.new, []
        # White space at the edge of a text may merge with the space before the next word, so such words go alone.
        for loose, some in groupby(new, lambda word: word[:1].isspace() or word[-1:].isspace()):
            words = list(some)
            size = 1 if loose else 5_000
            for at in range(0, len(words), size):
                self._align(words[at : at + size])
        groups = []
        for i, own in enumerate(numbers):
            parts = [self.texts[n] for n in own]
            if None in parts:
                numbers[i] = parts = []
            groups.append(";".join(parts))
        lengths = np.array([len(own) for own in numbers])
        flat = np.fromiter((n for own in numbers for n in own), np.int64, lengths.sum())
        owners = np.repeat(np.arange(len(texts)), lengths)
        counts = np.stack([np.bincount(owners, self.counts[flat, i], len(texts)) for i in range(3)], axis=1).astype(np.int64)
        codes, done = self.pairs.take(flat)
        return counts, groups, np.repeat(owners, np.diff(done)), codes.astype(np.int64)


@lru_cache(maxsize=1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """The worker's own aligner for two files, kept from task to task."""
    return Aligner(byte_path, piece_path)


def _aligned(batches: Iterator[pa.RecordBatch], byte_path: str, piece_path: str) -> Iterator[pa.RecordBatch]:
    own = aligner(byte_path, piece_path)
    for batch in batches:
        for part in slabs(batch.column(1), 2 << 20):
            rows = batch[part]
            counts, groups, owners, codes = own.align(rows.column(1).to_pylist())
            # Ids are below 2**31 together, so text and pair fit into one number.
            kinds, times = np.unique(owners * own.size_b * (len(own.bytes_a) + 1) + codes, return_counts=True)
            owners, codes = np.divmod(kinds, own.size_b * (len(own.bytes_a) + 1))
            met = pa.StructArray.from_arrays([*(pa.array(x.astype(np.int32)) for x in np.divmod(codes, own.size_b)), pa.array(times)], ["a", "b", "n"])
            met = pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(rows.num_rows + 1)), pa.int32()), met)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *(pa.array(x) for x in counts.T), pa.array(groups, pa.string()), met],
                ["key", "n_a", "n_b", "n_groups", "groups", "links"])


def align(docs: DataFrame, byte_path: str, piece_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The aligned tokens of every row, with a space before its text.

    ``byte_path`` names a byte-level file of the tokenizers library (A), ``piece_path`` one of
    sentencepiece (B). Columns: ``key``; ``n_a``, ``n_b`` and ``n_groups``; ``groups``, ids as in
    ``a1,a2|b1;a3|b2``; and ``links``, how often (``n``) each pair of ids ``a`` and ``b``
    overlaps. Null and empty texts have no tokens, nor do texts that a vocabulary gives
    other bytes. Repeated rows are aligned alike. Other columns of ``docs`` aren't
    returned, whatever their names. An empty table gives an empty one.
    """
    kind = docs.schema[key].dataType.simpleString()
    shape = f"key {kind}, n_a long, n_b long, n_groups long, groups string, links array<struct<a: int, b: int, n: long>>"
    rows = docs.select(key, text).mapInArrow(partial(_aligned, byte_path=byte_path, piece_path=piece_path), shape)
    return rows.withColumnRenamed("key", key)


def rate_links(aligned: DataFrame) -> DataFrame:
    """Rows of ``aligned`` without ``links``, but how well all texts support them.

    A pair's count is its number of links in all rows. ``n_links`` counts a row's links,
    ``n_best`` those whose count is the highest of their id ``b``, and ``count_sum`` adds up
    the counts over the row's links. Pairs are few next to texts: they are bounded by
    both vocabularies. Spark broadcasts their counts if they are small, and otherwise
    joins by pair.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-texts")
    each = rows.select("_row", F.inline("links"))
    counts = each.groupBy("a", "b").agg(F.sum("n").alias("count"))
    best = F.col("count") == F.max("count").over(Window.partitionBy("b"))
    counts = stored(counts.withColumn("best", best), "pair-counts")
    rated = each.join(counts, ["a", "b"]).groupBy("_row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    totals = ["n_links", "n_best", "count_sum"]
    kept = [c for c in aligned.columns if c != "links"]
    return rows.join(rated, "_row", "left").select(*kept, *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in totals])


def align_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's tokens by two public vocabularies: counts, how well their links are supported, and a digest."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    aligned = align(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    rated = rate_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
