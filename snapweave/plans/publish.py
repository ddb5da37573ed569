"""Publishing: write documents as plain and gzip text, and the scheduled run.

A published document is a folder of text files, one per shard, in two copies:
``plain/`` (UTF-8) and ``gzip/`` (the same text gzip-compressed, what a static
server hands out with ``Content-Encoding: gzip``). Each write overwrites the
previous run's output. The gzip copy is made from the written plain copy, so both
hold the same text and the documents are not recomputed.

Run from the command line::

    python -m snapweave.plans.publish --tables DIR --dest URI [--shards N]
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.plans import demand as demand_plan
from snapweave.plans import schools as school_plan
from snapweave.plans.validation import (
    bad_numbers,
    empty_freshness,
    repeated_schools,
    require_valid,
    snapshot_validation,
)
from snapweave.sources.tables import FRESHNESS, PLACES, SCHOOLS, read_table

log = logging.getLogger("snapweave.publish")

COPIES = ("plain", "gzip")


def _copy_path(dest: str, copy: str) -> str:
    return f"{dest.rstrip('/')}/{copy}"


def write_documents(docs: DataFrame, dest: str, text: str = "document", keys: Sequence[str] = ("shard",)) -> None:
    """Write ``docs`` under ``dest`` as plain and gzip text, one file per key value.

    Both copies are overwritten. The gzip copy is written from the plain files
    just written, which also cuts the lineage of the documents.
    """
    keys = list(keys)
    plain = _copy_path(dest, "plain")
    (docs.select(*keys, F.col(text).alias("value"))
        .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*keys).option("compression", "none").text(plain))
    written = read_copy(docs.sparkSession, plain, keys, "value")
    (written.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*keys).option("compression", "gzip")
        .text(_copy_path(dest, "gzip")))


def read_copy(spark: SparkSession, path: str, keys: Sequence[str], text: str = "text") -> DataFrame:
    """Read one copy back: one row per file, key values from the folder names.

    The line break the text writer ends each document with is removed; gzip
    files are decompressed by their extension.
    """
    df = spark.read.text(path, wholetext=True)
    cols = [F.col(k) for k in keys]
    return df.select(*cols, F.regexp_replace(F.col("value"), r"\n$", "").alias(text))


def read_documents(spark: SparkSession, dest: str, keys: Sequence[str] = ("shard",)) -> DataFrame:
    """``(*keys, copy, text)`` for both copies under ``dest``."""
    parts = [read_copy(spark, _copy_path(dest, c), keys).select(*keys, F.lit(c).alias("copy"), "text") for c in COPIES]
    return parts[0].unionByName(parts[1])


def publish_demand_document(spark: SparkSession, tables_dir: str, dest: str, n: int = 1) -> DataFrame:
    """Validate, write and read back the demand document: ``(shard, document)``.

    An empty freshness export or a places field that is not an integer stops
    the run before anything is written.
    """
    problems = empty_freshness(read_table(spark, tables_dir, FRESHNESS)).unionByName(
        bad_numbers(read_table(spark, tables_dir, PLACES))
    )
    require_valid(problems)
    write_documents(demand_plan.demand_document(spark, tables_dir, n), dest)
    out = read_copy(spark, _copy_path(dest, "plain"), ("shard",), "document")
    return out.select(F.col("shard").cast("int").alias("shard"), "document")


def publish_school_map(spark: SparkSession, tables_dir: str, dest: str, n: int = 1) -> DataFrame:
    """Validate, write and read back the school map: ``(shard, document)``.

    A school code repeated in the directory stops the run before anything is
    written.
    """
    require_valid(repeated_schools(read_table(spark, tables_dir, SCHOOLS)))
    write_documents(school_plan.school_map(spark, tables_dir, n), dest)
    out = read_copy(spark, _copy_path(dest, "plain"), ("shard",), "document")
    return out.select(F.col("shard").cast("int").alias("shard"), "document")


def shard_sizes(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """``(document, shard, schools, bytes)`` for both documents in ``n`` shards.

    ``schools`` is the number of schools in the shard's document and ``bytes``
    the UTF-8 size of its text, as ``publish_snapshots`` would write it (the
    plain file adds one line break). Only counts and sums are computed, so the
    shard count can be chosen before any document is built.
    """
    demand = demand_plan.demand_document_sizes(spark, tables_dir, n).select(
        F.lit("demand").alias("document"), "shard", F.col("entries").alias("schools"), "bytes"
    )
    schools = school_plan.school_map_sizes(spark, tables_dir, n).select(
        F.lit("schools").alias("document"), "shard", F.col("entries").alias("schools"), "bytes"
    )
    return demand.unionByName(schools)


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept for the following jobs.

    With a checkpoint directory (``spark.checkpoint.dir``, a shared folder on a
    cluster) the rows are written there and the lineage is cut, so a lost
    executor does not recompute them. Without one, they are cached in memory and
    on disk.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist()


def snapshot_documents(spark: SparkSession, tables_dir: str, cells: DataFrame, n: int) -> DataFrame:
    """``(doc, shard, document)`` of both documents; the demand document is built from ``measure_cells``."""
    measures = demand_plan.measures_from_cells(cells)
    demand = demand_plan.demand_documents(spark, measures, demand_plan.freshness(spark, tables_dir), n)
    schools = school_plan.school_maps(spark, school_plan.schools_with_contacts(spark, tables_dir), n)
    return demand.select(F.lit("demand").alias("doc"), "shard", "document").unionByName(
        schools.select(F.lit("schools").alias("doc"), "shard", "document")
    )


def publish_snapshots(
    spark: SparkSession, tables_dir: str, dest: str, n: int = 1
) -> DataFrame:
    """Build, validate and publish the demand document and the school map.

    Both documents are validated before either is written: any problem from
    ``snapshot_validation`` raises ``InvalidSnapshotError`` and nothing is
    written. The totals report and the freshness stamp go to the log. Output
    lands under ``dest`` as ``plain/doc=<demand|schools>/shard=<i>/`` and the same
    under ``gzip/``; a rerun replaces it, including a stopped run's partial
    output. Returns ``(document, shard, body)`` read back from the plain copy.

    A school's shard depends on ``n`` alone, so readers can keep addresses while ``n``
    stays; ``shard_sizes`` helps to choose it.
    """
    require_valid(snapshot_validation(spark, tables_dir))

    # The fact exports are summed per cell once; totals and the demand document
    # both read the saved cells.
    cells = saved(demand_plan.measure_cells(spark, tables_dir))
    try:
        totals = demand_plan.totals_from_cells(cells).first()
        stamp = demand_plan.freshness(spark, tables_dir).first()
        log.info(totals["report"])
        log.info("Waiting list as of %s (%d freshness records).", stamp["updated_at"], stamp["records"])

        write_documents(snapshot_documents(spark, tables_dir, cells, n), dest, text="document", keys=("doc", "shard"))
        log.info("-->Published %d shard(s) of each document to %s.", n, dest)
    finally:
        cells.unpersist()
    out = read_copy(spark, _copy_path(dest, "plain"), ("doc", "shard"), "body")
    return out.select(F.col("doc").alias("document"), F.col("shard").cast("int").alias("shard"), "body")


#: Seconds that readers may keep each document.
MAX_AGE = {"demand": 86_400, "schools": 604_800}


def publish_manifest(spark: SparkSession, tables_dir: str, dest: str, n: int = 4) -> DataFrame:
    """Publish both documents, then a manifest of their gzip copies, and return it as read back.

    One row per document and shard tells where the file is, how many schools it
    holds, and how to serve it. A school lies in shard ``pmod(code, shards)``. The
    manifest is written last, as JSON lines under ``dest``, and replaces an earlier one.
    """
    publish_snapshots(spark, tables_dir, dest, n)
    files = spark.read.text(_copy_path(dest, "gzip"), wholetext=True).select(
        F.col("doc").alias("document"), F.col("shard").cast("int").alias("shard"), F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias("path"))
    sizes = shard_sizes(spark, tables_dir, n).select("document", "shard", F.col("schools").cast("long").alias("schools"))
    age = F.when(F.col("document") == "demand", MAX_AGE["demand"]).otherwise(MAX_AGE["schools"])
    rows = files.join(sizes, ["document", "shard"]).select(
        "document", "shard", F.lit(n).alias("shards"), "path", "schools", F.lit("application/json").alias("content_type"),
        F.lit("gzip").alias("content_encoding"), age.cast("long").alias("max_age_seconds"))
    target = _copy_path(dest, "manifest")
    rows.orderBy("document", "shard").coalesce(1).write.mode("overwrite").json(target)
    return spark.read.schema(rows.schema).json(target)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Publish the demand document and the school map.")
    parser.add_argument("--tables", required=True, help="folder holding the landed exports as <name>.parquet")
    parser.add_argument("--dest", required=True, help="destination folder or URI for the published documents")
    parser.add_argument("--shards", type=int, default=1, help="shards per document (default 1)")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(message)s")
    spark = SparkSession.builder.appName("snapweave-publish").config("spark.ui.enabled", "false").getOrCreate()
    publish_manifest(spark, args.tables, args.dest, args.shards).show(truncate=False)


if __name__ == "__main__":
    main()
