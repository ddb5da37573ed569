"""Sharded JSON documents built on the executors.

A published document is one JSON value. Holding a whole city in one string does
not scale, so documents are sharded: a row's shard is ``pmod(key, n)``, which a
reader can compute too, and each shard is a complete, valid document by itself.
``n = 1`` gives a single document. Every shard from 0 to n-1 is present, empty
ones included, so a reader never meets a missing file. Choose ``n`` so that one
shard's text fits comfortably in a task (well under the 2 GB limit of a string).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.functions.json_text import json_string


def shard_of(key: Column | str, n: int) -> Column:
    """The shard of a key: ``pmod(key, n)``, always in ``[0, n)``."""
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(key, F.lit(n).cast("bigint")).cast("int")


def all_shards(spark: SparkSession, n: int) -> DataFrame:
    """One row per shard number 0 to n-1."""
    if n < 1:
        raise ValueError(f"shard count must be at least 1, got {n}")
    return spark.range(n).select(F.col("id").cast("int").alias("shard"))


def _with_every_shard(spark: SparkSession, rows: DataFrame, n: int) -> DataFrame:
    """``rows`` plus one all-null placeholder row per shard.

    Aggregating by shard afterwards yields every shard, empty ones included,
    without joining the (possibly large) documents to the list of shards.
    """
    blanks = all_shards(spark, n).select(
        *[F.col("shard") if name == "shard" else F.lit(None).cast(dtype).alias(name) for name, dtype in rows.dtypes]
    )
    return rows.union(blanks)


# Text around the features of a GeoJSON FeatureCollection, keys in sorted order.
COLLECTION_OPEN = '{"features":['
COLLECTION_CLOSE = '],"type":"FeatureCollection"}'


def keyed_entries(df: DataFrame, key: str, value_json: Column, n: int) -> DataFrame:
    """``(shard, entry, k)``: each row's ``"<key>":<value>`` text and its shard.

    Rows without a key have no place in a keyed document and are left out.
    """
    return df.where(F.col(key).isNotNull()).select(
        shard_of(key, n).alias("shard"),
        F.concat(json_string(F.col(key).cast("string")), F.lit(":"), value_json).alias("entry"),
        F.col(key).alias("k"),
    )


def feature_rows(df: DataFrame, key: str, order: str, feature_json: Column, include: Column, n: int) -> DataFrame:
    """``(shard, k, feat)``: each row's shard and key, and its feature where included.

    Rows without a key are left out.
    """
    return df.where(F.col(key).isNotNull()).select(
        shard_of(key, n).alias("shard"),
        F.col(key).alias("k"),
        F.when(include, F.struct(F.col(order).alias("o"), feature_json.alias("f"))).alias("feat"),
    )


def keyed_document_sizes(
    spark: SparkSession, df: DataFrame, key: str, value_json: Column, n: int = 1, members: Sequence[Column] = ()
) -> DataFrame:
    """``(shard, entries, bytes)``: what ``keyed_documents`` would write per shard.

    Counted with partial sums per shard; no document is assembled. ``bytes`` is
    the UTF-8 size of the document text.
    """
    sized = keyed_entries(df, key, value_json, n).select(
        "shard", "k", F.octet_length("entry").cast("bigint").alias("b")
    )
    per_shard = _with_every_shard(spark, sized, n).groupBy("shard").agg(
        F.count("k").alias("entries"), F.coalesce(F.sum("b"), F.lit(0).cast("bigint")).alias("b")
    )
    extra = F.lit(0).cast("bigint")
    for m in members:
        extra = extra + F.octet_length(m)
    items = F.col("entries") + F.lit(len(members))
    commas = F.when(items > 0, items - 1).otherwise(F.lit(0))
    return per_shard.select("shard", "entries", (F.lit(2) + F.col("b") + extra + commas).cast("bigint").alias("bytes"))


def feature_collection_sizes(
    spark: SparkSession, df: DataFrame, key: str, order: str, feature_json: Column, include: Column, n: int = 1
) -> DataFrame:
    """``(shard, entries, bytes)``: what ``feature_collections`` would write per shard."""
    sized = feature_rows(df, key, order, feature_json, include, n).select(
        "shard", F.col("feat.o").alias("o"), F.octet_length("feat.f").cast("bigint").alias("b")
    )
    per_shard = _with_every_shard(spark, sized, n).groupBy("shard").agg(
        F.count("o").alias("entries"), F.coalesce(F.sum("b"), F.lit(0).cast("bigint")).alias("b")
    )
    commas = F.when(F.col("entries") > 0, F.col("entries") - 1).otherwise(F.lit(0))
    envelope = len((COLLECTION_OPEN + COLLECTION_CLOSE).encode("utf-8"))
    return per_shard.select("shard", "entries", (F.lit(envelope) + F.col("b") + commas).cast("bigint").alias("bytes"))


def keyed_documents(
    spark: SparkSession,
    df: DataFrame,
    key: str,
    value_json: Column,
    n: int = 1,
    members: Sequence[Column] = (),
    what: str = "document",
) -> DataFrame:
    """Fold rows into ``(shard, document)``: ``{"<key>": <value>, ..., <members>}``.

    Entries are written in ascending key order, so the same input always gives
    the same text, whichever task attempt builds it.

    ``value_json`` is each row's value as JSON text and ``members`` are extra
    ``"name":value`` texts added to every shard (such as a freshness stamp). A key
    that repeats within the input fails the job: a JSON object cannot hold it twice.
    """
    entries = keyed_entries(df, key, value_json, n)
    filled = _with_every_shard(spark, entries, n).groupBy("shard").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("k", "entry"))), lambda x: x["entry"]).alias("entries"),
        F.count(F.col("k")).alias("n_rows"),
        F.size(F.array_distinct(F.collect_list("k"))).alias("n_keys"),
    )
    texts = F.col("entries")
    if members:
        texts = F.concat(texts, F.array(*members))
    body = F.concat(F.lit("{"), F.array_join(texts, ","), F.lit("}"))
    checked = F.when(F.col("n_rows") == F.col("n_keys"), body).otherwise(
        F.raise_error(F.concat(F.lit(f"repeated key in {what}, shard "), F.col("shard").cast("string")))
        .cast("string")
    )
    return filled.select("shard", checked.alias("document"))


def feature_collections(
    spark: SparkSession,
    df: DataFrame,
    key: str,
    order: str,
    feature_json: Column,
    include: Column,
    n: int = 1,
    what: str = "map",
) -> DataFrame:
    """Fold features into ``(shard, document)`` GeoJSON FeatureCollections.

    Every input row is checked for a unique ``key`` (a repeated key fails the
    job, whether or not its row is included); rows where ``include`` holds become
    features, ordered by ``order`` within each shard. An empty shard has
    ``"features": []``. Keys are written in ascending order.
    """
    rows = feature_rows(df, key, order, feature_json, include, n)
    filled = _with_every_shard(spark, rows, n).groupBy("shard").agg(
        F.sort_array(F.collect_list("feat")).alias("feats"),
        F.count(F.col("k")).alias("n_rows"),
        F.size(F.array_distinct(F.collect_list("k"))).alias("n_keys"),
    )
    features = F.coalesce(F.array_join(F.transform(F.col("feats"), lambda x: x["f"]), ","), F.lit(""))
    body = F.concat(F.lit(COLLECTION_OPEN), features, F.lit(COLLECTION_CLOSE))
    checked = F.when(F.col("n_rows") == F.col("n_keys"), body).otherwise(
        F.raise_error(F.concat(F.lit(f"repeated key in {what}, shard "), F.col("shard").cast("string")))
        .cast("string")
    )
    return filled.select("shard", checked.alias("document"))
