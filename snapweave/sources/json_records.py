"""One large JSON array of objects, read by many tasks.

Where a record ends depends on all text before it: a brace may lie inside a string or a
nested object. Each part of a file is therefore first summed up for both cases, a start
outside and one inside a string. The sums add up over the parts, which tells every part how
it starts and which position its first record has. Then all parts are cut into records at
once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from snapweave.sources.json_export import read_json_array

#: Parts of files up to which their starts, some 100 bytes each, are broadcast.
MAX_BROADCAST_PARTS = 100_000
#: Names of compressed files, whose parts can't be read apart.
COMPRESSED = (".gz", ".bz2", ".deflate", ".lz4", ".snappy", ".zst")
ESCAPED = re.compile(r"\\.", re.DOTALL)
WAY = pa.struct([(name, pa.int64()) for name in ("depth", "lowest", "ends", "early_lowest", "early_ends")])
SUMS = pa.schema([("file", pa.string()), ("start", pa.int64()), ("quotes", pa.int64()), ("size", pa.int64()), ("file_size", pa.int64()), ("ways", pa.list_(WAY))])
SUMS_TYPE = (
    "file string, start long, quotes long, size long, file_size long, "
    "ways array<struct<depth:long,lowest:long,ends:long,early_lowest:long,early_ends:long>>")
PIECES = pa.schema([("position", pa.int64()), ("first", pa.bool_()), ("whole", pa.bool_()), ("start", pa.int64()), ("text", pa.string())])
PIECES_TYPE = "position long, first boolean, whole boolean, start long, text string"


def _walk(text: str, quoted: int) -> tuple[int, int]:
    """Objects that open in ``text``, and whether it ends inside a string (1) or not (0)."""
    parts = ESCAPED.sub("", text).split('"')
    return sum(part.count("{") for part in parts[quoted::2]), (quoted + len(parts) - 1) % 2


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per part: its quotes, and for both starts the change in depth, the lowest depth and how often an object ends there.

    The last two are also given without the last piece, which no brace ends at the end of a file.
    """
    parts: dict[tuple, dict] = {}
    for batch in batches:
        for row in batch.to_pylist():
            new = {"quotes": 0, "size": 0, "ways": [dict.fromkeys(WAY.names, 0) for _ in range(2)], "inside": [0, 1]}
            part = parts.setdefault((row["file"], row["start"], row["file_size"]), new)
            part["size"] += row["size"] + 1
            for i, way in enumerate(part["ways"]):
                opened, part["inside"][i] = _walk(row["text"], part["inside"][i])
                way["early_lowest"], way["early_ends"] = way["lowest"], way["ends"]
                way["depth"] += opened
                if not part["inside"][i]:
                    way["depth"] -= 1
                    if way["depth"] < way["lowest"]:
                        way["lowest"], way["ends"] = way["depth"], 0
                    way["ends"] += way["depth"] == way["lowest"]
    rows = [{"file": f, "start": s, "file_size": n, **part, "quotes": part["inside"][0]} for (f, s, n), part in parts.items()]
    yield pa.RecordBatch.from_pylist(rows, SUMS)


def _starts(sums: DataFrame) -> DataFrame:
    """How each part starts: inside a string or not, how deep, and after how many records."""
    order = Window.partitionBy("file").orderBy("start")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = F.sum("size").over(Window.partitionBy("file")) == F.col("file_size") + 1
    parts = sums.select("*", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2).cast("int").alias("quoted"), F.lead("start").over(order).isNull().alias("last"), whole.alias("closed"))
    parts = parts.withColumn("way", F.get("ways", F.col("quoted")))
    parts = parts.withColumn("depth", F.coalesce(F.sum("way.depth").over(before), F.lit(0)))
    lowest, ends = (F.when(F.col("last"), F.col(f"way.early_{name}")).otherwise(F.col(f"way.{name}")) for name in ("lowest", "ends"))
    parts = parts.withColumn("records", F.when(lowest == -F.col("depth"), ends).otherwise(0))
    everywhere = Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select(
        "file", "start", "quoted", "depth", "last", "closed", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("number"),
        F.coalesce(F.sum("records").over(everywhere), F.lit(0)).alias("position"))


def _cut(batches: Iterator[pa.RecordBatch], what: str) -> Iterator[pa.RecordBatch]:
    """Records, and the pieces of those that lie in several parts."""
    part, text = None, []

    def rest() -> list[dict]:
        if part and part["last"]:
            end = "".join(text)[:-1]
            if not part["closed"] or not re.fullmatch(r"\s*\]\s*" if part["number"] else r"\s*\[\s*\]\s*", end):
                raise ValueError(f"{what} is not a JSON array of objects")
            return []
        return [piece(False)] if text else []

    def piece(whole: bool) -> dict:
        return {"position": part["position"], "first": part["number"] == 0, "whole": whole, "start": part["start"], "text": "".join(text)}

    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if part is None or (row["file"], row["start"]) != (part["file"], part["start"]):
                out += rest()
                part, text = row, []
                whole = not row["quoted"] and row["depth"] == 0
            opened, part["quoted"] = _walk(row["text"], part["quoted"])
            part["depth"] += opened - (not part["quoted"])
            text.append(row["text"] + "}")
            if part["depth"] == 0 and not part["quoted"]:
                out.append(piece(whole))
                part["position"] += 1
                part["number"] += 1
                text, whole = [], True
        yield pa.RecordBatch.from_pylist(out, PIECES)
    yield pa.RecordBatch.from_pylist(rest(), PIECES)


def read_json_records(spark: SparkSession, path: str, fields: Sequence[str], what: str = "export") -> DataFrame:
    """``(position, *fields)`` of JSON arrays, each file split over many tasks unless it is compressed.

    The result is that of ``read_json_array``: text fields verbatim, NULL for a missing key
    or a JSON null, several files numbered as one array in name order. Text that is not an
    array of objects fails the job.
    """
    # Read up to each closing brace, so that long lines are no obstacle.
    lines = spark.read.option("lineSep", "}").text(path)
    files = lines.inputFiles()
    if any(file.endswith(COMPRESSED) for file in files):
        return read_json_array(spark, path, fields, what)
    source = lines.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("_metadata.file_size").alias("file_size"),
        F.octet_length("value").cast("long").alias("size"), F.col("value").alias("text"))
    starts = _starts(source.mapInArrow(_summed, SUMS_TYPE))
    pieces = source.drop("size", "file_size").withColumn("_id", F.monotonically_increasing_id())
    if lines.rdd.getNumPartitions() + len(files) <= MAX_BROADCAST_PARTS:
        pieces = pieces.join(F.broadcast(starts), ["file", "start"])
    else:
        pieces = pieces.join(starts, ["file", "start"]).repartition("file", "start").sortWithinPartitions("file", "start", "_id")
    pieces = pieces.drop("_id").mapInArrow(lambda batches: _cut(batches, what), PIECES_TYPE)
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("start", "text"))), lambda p: p["text"]), "")
    split = pieces.where("NOT whole").groupBy("position").agg(F.max("first").alias("first"), joined.alias("text"))
    records = pieces.where("whole").select("position", "first", "text").union(split.select("position", "first", "text"))
    element = StructType([StructField(name, StringType()) for name in fields])
    begins = F.when(F.col("first"), F.col("text").rlike(r"^\s*\[\s*\{")).otherwise(F.col("text").rlike(r"^\s*,\s*\{"))
    parsed = F.from_json(F.regexp_replace("text", r"^\s*[\[,]", ""), element, {"mode": "FAILFAST"})
    failed = F.raise_error(F.lit(f"{what} is not a JSON array of objects")).cast(element)
    return records.select("position", F.when(begins, parsed).otherwise(failed).alias("r")).select("position", *[F.col("r")[name].alias(name) for name in fields])
