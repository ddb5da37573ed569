"""Publish run after run without ever showing readers a half-replaced state.

Files are never replaced. Each run writes the documents whose content changed to a new
folder, plain and gzipped, and then one manifest file that names the current file of every
document and shard, also of those an earlier run wrote. That file appears at once, and
readers follow the newest manifest. A run that stops before leaves the earlier state as
it was, and its files unused.

Run from the command line::

    python -m snapweave.plans.versions --tables DIR --dest URI [--shards N]
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.plans.demand import measure_cells
from snapweave.plans.publish import snapshot_documents, write_documents
from snapweave.plans.validation import require_valid, snapshot_validation
from snapweave.sources.shared import stored

#: What a manifest says of a document's shard: its content's digest, the folder of its files and the run that wrote them.
ENTRY = "document STRING, shard INT, shards INT, digest STRING, folder STRING, written_by INT"


def _manifests(dest: str) -> str:
    return f"{dest.rstrip('/')}/manifests"


def current_manifest(spark: SparkSession, dest: str) -> DataFrame:
    """The entries of the newest complete run, and its number as ``run``; none before the first."""
    try:
        entries = spark.read.schema(f"{ENTRY}, run INT").json(_manifests(dest))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{ENTRY}, run INT")
    return entries.where(F.col("run") == entries.agg(F.max("run")).scalar())


def write_changes(spark: SparkSession, tables_dir: str, dest: str, n: int, run: int) -> DataFrame:
    """Write the files of this run and return the entries of its manifest; readers don't see them yet.

    Input with any problem raises ``InvalidSnapshotError`` before anything is written.
    """
    require_valid(snapshot_validation(spark, tables_dir))
    cells = stored(measure_cells(spark, tables_dir), "measure-cells")
    docs = stored(snapshot_documents(spark, tables_dir, cells, n).withColumn("digest", F.sha2("document", 256)), "documents")
    earlier = current_manifest(spark, dest).where(F.col("shards") == n).select(
        F.col("document").alias("doc"), "shard", F.col("digest").alias("old"), "folder", "written_by")
    compared = docs.join(earlier, ["doc", "shard"], "left")
    same = F.coalesce(F.col("digest") == F.col("old"), F.lit(False))
    version = f"{dest.rstrip('/')}/files/{run}-{uuid.uuid4().hex}"
    changed = compared.where(~same).select("doc", "shard", "document")
    if not changed.isEmpty():
        write_documents(changed, version, keys=("doc", "shard"))
    own = F.concat(F.lit(f"{version}/{{copy}}/doc="), "doc", F.lit("/shard="), "shard")
    return compared.select(
        F.col("doc").alias("document"), "shard", F.lit(n).alias("shards"), "digest",
        F.when(same, F.col("folder")).otherwise(own).alias("folder"), F.when(same, F.col("written_by")).otherwise(run).alias("written_by"))


def publish_update(spark: SparkSession, tables_dir: str, dest: str, n: int = 64, run: int | None = None) -> DataFrame:
    """Publish both documents in ``n`` shards as run number ``run`` and return its manifest.

    Only files whose content changed are written. Runs are numbered upwards, from 1
    unless told otherwise. A run with a number that isn't higher than the newest one's fails.
    """
    newest = current_manifest(spark, dest).agg(F.max("run")).first()[0] or 0
    run = newest + 1 if run is None else run
    if run <= newest:
        raise ValueError(f"run {run} is not after run {newest}, which is published already")
    entries = write_changes(spark, tables_dir, dest, n, run)
    # One file, so that it is either there as a whole or not at all.
    entries.repartition(1).sortWithinPartitions("document", "shard").write.json(f"{_manifests(dest)}/run={run}")
    return current_manifest(spark, dest)


def read_published(spark: SparkSession, dest: str, copy: str = "plain") -> DataFrame:
    """``(document, shard, body, written_by)`` as a reader finds them now, from the ``plain`` or the ``gzip`` copy.

    Only the files that the manifest names are listed and read, one for each document
    and shard. Runs that finish later don't change the result.
    """
    entries = current_manifest(spark, dest).select("document", "shard", "folder", "written_by").collect()
    known = spark.createDataFrame(entries, "document STRING, shard INT, folder STRING, written_by INT")
    if not entries:
        return known.select("document", "shard", F.lit("").alias("body"), "written_by")
    folders = [e.folder.format(copy=copy) for e in entries]
    files = spark.read.option("recursiveFileLookup", "true").text(folders, wholetext=True)
    place = r"/doc=([^/]+)/shard=([0-9]+)/[^/]*$"
    path = F.col("_metadata.file_path")
    texts = files.select(
        F.regexp_extract(path, place, 1).alias("document"), F.regexp_extract(path, place, 2).cast("int").alias("shard"),
        F.regexp_replace("value", r"\n$", "").alias("body"))
    return texts.join(known, ["document", "shard"]).select("document", "shard", "body", "written_by")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Publish what changed since the last run.")
    parser.add_argument("--tables", required=True, help="folder holding the landed exports as <name>.parquet")
    parser.add_argument("--dest", required=True, help="destination folder or URI, the same for every run")
    parser.add_argument("--shards", type=int, default=64, help="shards per document (default 64)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("snapweave-publish").config("spark.ui.enabled", "false").getOrCreate()
    publish_update(spark, args.tables, args.dest, args.shards).groupBy("document", "written_by").count().show()


if __name__ == "__main__":
    main()
