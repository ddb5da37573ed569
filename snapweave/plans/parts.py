"""Documents of any size, written in parts by many tasks.

A shard's document need not fit in one task. It is written as lines: one that opens it,
one for each entry, one that closes it. Rows are dealt by key ranges and sorted, so each
task writes a stretch of a document to a file of its own. All files of a shard's folder
in name order, one after the other, are one valid JSON text; so are the gzipped ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.functions.geo import has_value
from snapweave.functions.json_text import encode_json, json_member
from snapweave.plans.demand import freshness, joined_measures
from snapweave.plans.documents import COLLECTION_CLOSE, COLLECTION_OPEN, all_shards, keyed_entries, shard_of
from snapweave.plans.publish import COPIES
from snapweave.plans.schools import feature_json, schools_with_contacts
from snapweave.plans.validation import require_valid, snapshot_validation


def document_lines(spark: SparkSession, entries: DataFrame, n: int, opening: str, closing: str, member: Column | None = None) -> DataFrame:
    """``(shard, place, k, line)``: the lines of ``n`` documents from ``entries`` (``shard``, ``k``, ``entry``).

    Entries are ordered by ``k``. ``member`` is a last entry that every document gets.
    Empty shards have documents too.
    """
    first = entries.groupBy("shard").agg(F.min("k").alias("first"))
    comma = F.when(F.col("k") == F.col("first"), "").otherwise(",")
    middle = entries.join(first, "shard").select("shard", F.lit(1).alias("place"), "k", F.concat(comma, "entry").alias("line"))
    edges = all_shards(spark, n).join(first, "shard", "left")
    last = F.lit(closing) if member is None else F.concat(F.when(F.col("first").isNull(), "").otherwise(","), member, F.lit(closing))
    none = F.lit(None).cast(entries.schema["k"].dataType).alias("k")
    opened = edges.select("shard", F.lit(0).alias("place"), none, F.lit(opening).alias("line"))
    closed = edges.select("shard", F.lit(2).alias("place"), none, last.alias("line"))
    return opened.union(middle).union(closed)


def demand_lines(spark: SparkSession, tables_dir: str, n: int) -> DataFrame:
    """The demand document as lines."""
    entries = keyed_entries(joined_measures(spark, tables_dir), "cod", encode_json(F.col("measures")), n)
    stamp = freshness(spark, tables_dir).select(json_member("updated_at", F.col("updated_at"))).scalar()
    return document_lines(spark, entries, n, "{", "}", stamp)


def map_lines(spark: SparkSession, tables_dir: str, n: int) -> DataFrame:
    """The school map as lines."""
    located = schools_with_contacts(spark, tables_dir).where(has_value("lat") & F.col("cod").isNotNull())
    entries = located.select(shard_of("cod", n).alias("shard"), F.col("seq").alias("k"), feature_json().alias("entry"))
    return document_lines(spark, entries, n, COLLECTION_OPEN, COLLECTION_CLOSE)


def publish_parts(spark: SparkSession, tables_dir: str, dest: str, n: int = 1) -> DataFrame:
    """Publish both documents in parts to the new folder ``dest`` and return ``(document, shard, parts, bytes)``.

    Files lie in ``<plain or gzip>/<demand or schools>/shard=<i>``. ``bytes`` is the size of the plain
    text. Input with any problem raises ``InvalidSnapshotError`` before anything is written.
    """
    require_valid(snapshot_validation(spark, tables_dir))
    sizes = []
    for name, lines in (("demand", demand_lines(spark, tables_dir, n)), ("schools", map_lines(spark, tables_dir, n))):
        order = ["shard", "place", "k"]
        ordered = lines.repartitionByRange(*order).sortWithinPartitions(*order).select("shard", "line")
        for copy in COPIES:
            ordered.write.partitionBy("shard").option("compression", "none" if copy == "plain" else copy).text(f"{dest.rstrip('/')}/{copy}/{name}")
        written = spark.read.text(f"{dest.rstrip('/')}/plain/{name}")
        sizes.append(written.groupBy("shard").agg(
            F.count_distinct("_metadata.file_path").alias("parts"), F.sum(F.octet_length("value") + 1).alias("bytes")
        ).select(F.lit(name).alias("document"), F.col("shard").cast("int").alias("shard"), "parts", "bytes"))
    return sizes[0].union(sizes[1])
