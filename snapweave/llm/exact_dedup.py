"""Exact deduplication of a growing folder of documents, as a stream with keyed state.

The state holds, for every digest ever seen, how many texts had it and which row
stays: its identifier and where its content lies. It never expires, so it is kept in
RocksDB on the executors' disks, not in their memory. Texts whose digest occurs more
than once are then compared byte by byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.sources.shared import shared_folder

#: State on disk, without the megabytes that each partition's files would otherwise reserve ahead.
STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: A group is hot from one row in this many on, so there are at most as many hot groups.
HOT = 1000


def _rows(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Digest and locator of each row; the largest locator of a group is that of the row that stays."""
    place = F.struct(F.col(key).alias("id"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return docs.select(F.sha2(F.coalesce(text, F.lit("")), 256).alias("digest"), place.alias("place"), F.coalesce(text, F.lit("")).alias("text"))


def update_groups(spark: SparkSession, path: str, state: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Take in the Parquet files under ``path`` that ``state`` hasn't seen; return all groups.

    ``state`` is a folder of the shared store that belongs to this stream. A group has
    ``digest``, ``place`` of the row that stays and ``group_size``. Each batch adds the
    groups that it changed; sizes and places only grow, so the largest are the latest,
    also after a batch was repeated.
    """
    session = spark.newSession()
    for name, value in STATE.items():
        session.conf.set(name, value)
    # Streams take a single file only by a pattern; this one matches the path alone.
    stream = session.readStream.schema(spark.read.parquet(path).schema).parquet(f"{path[:-1]}[{path[-1]}]")
    groups = _rows(stream, key, text).groupBy("digest").agg(F.max("place").alias("place"), F.count("*").alias("group_size"))

    def keep(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state}/groups/batch={number}")

    (groups.writeStream.outputMode("update").option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True).foreachBatch(keep).start().awaitTermination())
    changed = spark.read.schema(groups.schema).parquet(f"{state}/groups")
    return changed.groupBy("digest").agg(F.max("place").alias("place"), F.max("group_size").alias("group_size"))


def deduplicate(spark: SparkSession, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document under ``path``: its group of equal texts, and whether it stays.

    Of equal texts, the row with the largest ``key`` stays, and of rows that repeat it
    too, exactly one. Null texts count as empty and null keys as smallest. The job
    fails if different texts share a digest. An empty table gives no rows.
    """
    state = shared_folder(spark, "seen-texts")
    groups = update_groups(spark, path, state, key, text)
    groups.write.parquet(f"{state}/latest")
    groups = spark.read.schema(groups.schema).parquet(f"{state}/latest")
    rows = _rows(spark.read.parquet(path), key, text)
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    large = F.col("group_size") * HOT >= total
    # Rows of large groups meet their group in place; the others are few per group and are shuffled.
    hot, cold = F.broadcast(groups.where(large & (F.col("group_size") > 1))), groups.where(~large | (F.col("group_size") == 1))
    hits = rows.join(hot.select("digest"), "digest", "left_semi").union(
        rows.join(cold.where("group_size > 1").select("digest"), "digest", "left_semi"))
    mixed = (hits.groupBy("digest", "text").agg(F.lit(1).alias("one")).groupBy("digest").count()
             .where("count > 1").limit(1).count())
    if mixed:
        raise ValueError("different texts have the same digest")
    slim = rows.drop("text")
    found = slim.join(hot, "digest").select("digest", slim["place"], hot["place"].alias("stays"), "group_size").union(
        slim.join(cold, "digest").select("digest", slim["place"], cold["place"].alias("stays"), "group_size"))
    return found.select(
        F.col("place.id").alias(key),
        F.col("stays.id").alias("keep_id"),
        "group_size",
        (F.col("place") == F.col("stays")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def deduplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return deduplicate(spark, f"{tables}/documents.parquet")
