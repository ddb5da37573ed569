"""Documents that share at least 80 % of their five-word runs, found exactly.

Two sets that alike share their smallest common run in a short prefix, under any
order. The order puts runs that many documents have last. A rare run of the prefix is
an index key by itself. Documents without a rare run in common need almost equal
frequent ones, so some two of these are neighbours in both; such pairs from a longer
prefix are the other keys. Documents with a key in common are compared run by run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.llm.components import components
from snapweave.llm.words import distinct_sets, mixed, slabs
from snapweave.sources.shared import stored

#: Counters for how many documents have a run; several runs may share one.
COUNTERS = 1 << 20
STRIPES = 64
#: Members of a key that one task compares with each other; more are compared in blocks.
BLOCK = 4096


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows (key, text) with their sets of runs."""
    for batch in batches:
        for part in slabs(batch.column(1)):
            rows = batch[part]
            yield rows, list(distinct_sets(rows.column(1)))


def _name(own: np.ndarray) -> int:
    """A number for a set: equal sets have equal numbers, different ones different, but for one in 2**63 pairs."""
    place = np.arange(1, len(own) + 1, dtype=np.uint64)
    return int(mixed(np.array([mixed(own + place * np.uint64(0x9E3779B97F4A7C15)).sum()], np.uint64))[0] >> np.uint64(1))


def _bits(own: np.ndarray, n: int = 512) -> bytes:
    """``n`` parities, a power of two; two sets differ in at least as many runs as in parities."""
    return np.packbits(np.bincount((own & np.uint64(n - 1)).astype(np.int64), minlength=n) & 1).tobytes()


def _sketch(own: np.ndarray) -> bytes:
    """One to two parities per run, enough to rule out nearly every pair that isn't alike."""
    return _bits(own, max(512, 1 << len(own).bit_length()))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNTERS, np.int64)
    for _, sets in _sets(batches):
        total += np.bincount((np.concatenate(sets) >> np.uint64(44)).astype(np.int64), minlength=COUNTERS)
    yield pa.RecordBatch.from_arrays(
        [pa.array(range(STRIPES), pa.int32()), pa.array([x.tobytes() for x in total.reshape(STRIPES, -1)], pa.binary())], ["stripe", "counts"])


def _summed(stripe: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_buffer(), np.int64) for x in stripe["counts"])
    return pa.table({"stripe": stripe["stripe"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def frequent_runs(texts: DataFrame) -> np.ndarray:
    """A flag per counter: whether far more documents than usual have its runs."""
    parts = texts.mapInArrow(_counted, "stripe int, counts binary")
    sums = parts.groupBy("stripe").applyInArrow(_summed, "stripe int, counts binary").orderBy("stripe").toArrow()
    total = np.concatenate([np.zeros(0, np.int64), *[np.frombuffer(x.as_buffer(), np.int64) for x in sums["counts"]]])
    return total > 2 * total.mean() + 32 if len(total) else np.zeros(COUNTERS, bool)


def index_keys(own: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The index keys of a set of runs; two sets that are at least 80 % alike share one."""
    n, often = len(own), frequent[(own >> np.uint64(44)).astype(np.int64)]
    rare, common = own[~often], own[often]
    first = n - -(-80 * n // 100) + 1
    differ = n // 4 - len(rare)  # runs in which an alike set without a common rare run may differ, rare ones aside
    if len(rare) >= first or differ < 0:
        return rare[:first]
    pairs = common[: 2 * differ + 2]
    return np.concatenate([rare[:first], mixed(pairs[:-1] * np.uint64(3) + mixed(pairs[1:]))])


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, sets in _sets(batches):
        yield pa.RecordBatch.from_arrays([
            rows.column(0), pa.array([len(x) for x in sets], pa.int64()),
            pa.array([_name(x) if len(x) else None for x in sets], pa.int64()), pa.array([_bits(x) for x in sets], pa.binary()),
            pa.array([_sketch(x) for x in sets], pa.binary()),
        ], ["key", "size", "node", "bits", "sketch"])


def _indexed(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for _, sets in _sets(batches):
        keys, nodes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for own in sets:
            if len(own) and (node := _name(own)) not in seen:
                seen.add(node)
                keys.append(index_keys(own, frequent))
                nodes.append(np.full(len(keys[-1]), node))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(nodes))], ["run", "node"])


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, sets in _sets(batches):
        sets = [x for x in sets if len(x)]
        yield pa.RecordBatch.from_arrays([pa.array(map(_name, sets), pa.int64()), pa.array(map(_packed, sets), pa.binary())], ["node", "runs"])


def _packed(own: np.ndarray) -> bytes:
    """The upper six bytes of each hash, by place: those of sorted hashes compress well."""
    return own.byteswap().view(np.uint8).reshape(-1, 8)[:, :6].T.tobytes()


def _unpacked(runs: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(runs.as_buffer(), np.uint8).reshape(6, -1)
    own = np.zeros((planes.shape[1], 8), np.uint8)
    own[:, :6] = planes.T
    return own.view(">u8").ravel().astype(np.uint64)


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = np.zeros(batch.num_rows, bool)
        for i, (x, y) in enumerate(zip(batch.column(2), batch.column(3), strict=True)):
            x, y = _unpacked(x), _unpacked(y)
            if 9 * abs(len(x) - len(y)) <= len(x) + len(y):
                common = np.count_nonzero(x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y)
                keep[i] = 100 * common >= 80 * (len(x) + len(y) - common)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _may_be_alike(size: np.ndarray, bits: np.ndarray, other_size: np.ndarray, other_bits: np.ndarray) -> np.ndarray:
    """False where sizes or parities prove that two sets are less than 80 % alike."""
    most = size + other_size
    differ = np.bitwise_count(bits ^ other_bits).sum(axis=1, dtype=np.int64)
    return (9 * np.abs(size - other_size) <= most) & (9 * differ <= most)


def _parities(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 8)


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = _may_be_alike(np.asarray(batch.column(2)), _parities(batch.column(3)), np.asarray(batch.column(4)), _parities(batch.column(5)))
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) whose sketches, the longer one folded to the length of the other, differ little enough."""
    for batch in batches:
        most = np.asarray(batch.column(2)) + np.asarray(batch.column(4))
        differ = np.zeros(batch.num_rows, np.int64)
        for i, (x, y) in enumerate(zip(batch.column(3), batch.column(5), strict=True)):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            least = min(len(x), len(y))
            x, y = (np.bitwise_xor.reduce(z.reshape(-1, least), axis=0) for z in (x, y))
            differ[i] = np.bitwise_count(x ^ y).sum(dtype=np.int64)
        yield batch.select(["a", "b"]).filter(pa.array(9 * differ <= most))


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of members of one key, in one block or two, that lie in different components and may be alike.

    Rows are sorted by group. Each is compared with the next one, the one after that,
    and so on, for all groups at once and as far as the longest group goes.
    """
    rest = None
    for batch in _closed(batches):
        parts = [t for t in (rest, batch) if t is not None and t.num_rows]
        if not parts:
            continue
        table = pa.concat_tables(parts)
        run, i, j = (np.asarray(table[c]) for c in ("run", "i", "j"))
        new = np.concatenate([[True], (run[1:] != run[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])])
        end = table.num_rows if batch is None else int(np.flatnonzero(new)[-1])
        rest = table.slice(end)
        if not end:
            continue
        group = np.cumsum(new)[:end]
        node, label, size, side = (np.asarray(table[c])[:end] for c in ("node", "label", "size", "side"))
        bits, across = _parities(table["bits"].slice(0, end)), (i != j)[:end]
        a, step = np.arange(end), 1
        while True:
            a = a[a + step < end]
            a = a[group[a] == group[a + step]]
            if not len(a):
                break
            x = a[(label[a] != label[a + step]) & (~across[a] | (side[a] != side[a + step]))]
            y = x + step
            some = _may_be_alike(size[x], bits[x], size[y], bits[y])
            x, y, step = node[x[some]], node[y[some]], step + 1
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["a", "b"])


def _closed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table | None]:
    """The batches as tables, then None for the end."""
    for batch in batches:
        yield pa.Table.from_batches([batch])
    yield None


def link_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``.

    Documents whose sets of five-word runs are at least 80 % alike are linked, and
    ``component_id`` is the smallest ``key`` that links lead to. Shorter texts have one
    run, all their words; null, empty and blank texts have none and no links. Equal
    sets are compared once, however many documents have them. Rows that repeat a key
    are documents of their own; an empty table gives no rows.
    """
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_runs(texts))
    members = stored(texts.mapInArrow(_members, f"key {kind}, size long, node long, bits binary, sketch binary"), "members")
    nodes = stored(members.where("node IS NOT NULL").groupBy("node").agg(
        F.min("key").alias("key"), *[F.first(c).alias(c) for c in ("size", "bits", "sketch")]), "nodes")

    keys = texts.mapInArrow(lambda rows: _indexed(rows, frequent.value), "run long, node long")
    # One of 16 orders decides which member of a key comes first, so that a group with many keys has several first ones.
    turn = F.shiftleft(F.pmod("run", F.lit(16)), 59)
    turned = keys.select("run", F.col("node").bitwiseXOR(turn).alias("turned")).groupBy("run")
    shared = turned.agg(F.min("turned").alias("first"), F.max("turned").alias("last")).where("first < last")
    shared = shared.withColumn("first", F.col("first").bitwiseXOR(turn))
    postings = stored(keys.join(stored(shared.select("run", "first"), "shared-runs"), "run").distinct(), "postings")

    info = nodes.select("node", "size", "bits")

    def both(pairs: DataFrame, column: str) -> DataFrame:
        x, y = (nodes.select("node", "size", column).toDF(*names) for names in (("a", "s", "x"), ("b", "t", "y")))
        return pairs.join(x, "a").join(y, "b").select("a", "b", "s", "x", "t", "y")

    def alike(pairs: DataFrame) -> DataFrame:
        pairs = stored(both(pairs, "sketch").mapInArrow(_close, "a long, b long"), "close-pairs")
        # Stored, so that Spark knows whether the keys are few enough to meet the texts where these lie.
        wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node").select("key").distinct(), "close-keys")
        rows = texts.join(wanted, texts["key"].eqNullSafe(wanted["key"]), "left_semi")
        runs = stored(rows.mapInArrow(_whole, "node long, runs binary"), "runs").dropDuplicates(["node"])
        x, y = runs.toDF("a", "x"), runs.toDF("b", "y")
        return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(_alike, "a long, b long")

    # First each key's members against its first one: that joins most copies of a text.
    stars = postings.where("first <> node").select(F.least("first", "node").alias("a"), F.greatest("first", "node").alias("b")).distinct()
    stars = stored(both(stars, "bits").mapInArrow(_possible, "a long, b long"), "first-pairs")
    links = stored(alike(stars), "first-links")
    labels = components(links)
    # Then all members of a key that are still apart.
    placed = postings.select("run", "node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    apart = placed.groupBy("run").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n")).where("low < high")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("node"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    spread = placed.join(apart, "run").join(info, "node").withColumn("mine", mine).withColumn("other", other)
    grouped = spread.select(
        "run", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"),
        (F.col("mine") > F.col("other")).cast("int").alias("side"), "node", "label", "size", "bits")
    grouped = grouped.repartition("run", "i", "j").sortWithinPartitions("run", "i", "j")
    pairs = grouped.mapInArrow(_near, "a long, b long").distinct().join(stars, ["a", "b"], "left_anti")
    labels = components(links.union(stored(alike(pairs), "other-links")))

    named = nodes.select("node", "key").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    least = named.groupBy("label").agg(F.min("key").alias("component_id"))
    classes = named.join(least, "label").select("node", "component_id")
    return members.join(classes, "node", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))


def link_all_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the class of documents that it is linked to."""
    return link_documents(spark.read.parquet(f"{tables}/documents.parquet"))
