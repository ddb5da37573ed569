"""Folders of headed CSV exports, read by column name.

Exports are comma-separated UTF-8 with a header line and double-quote quoting
(inner quotes doubled). Columns are found by their header name, so extra
columns and a different column order per file are fine; a file lacking a
required column fails the read with an error naming it. Every field is read as
text, exactly as written; typing is a separate, explicit step (see
``snapweave.functions.coerce``).

Spark's CSV reader binds columns by position after taking the header of one
file, so files with different headers are grouped by header first. The probe
reads only the first line of each file: one tiny ``limit(1)`` job per file, run
a few at a time, which reads a single buffer of each file however large it is.
Each group of files sharing a header is then read with a schema taken from that
header. Only the headers reach the driver. A caller that knows all files share
one header passes ``uniform_header=True`` and saves the probe.

``multiline=True`` allows line breaks inside quoted fields; Spark then reads
each file whole in one task, so large exports should be split into many files.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from snapweave.operators.reshape import MissingColumnError, select_required

# Header jobs in flight at once.
PROBE_THREADS = 16

# Largest number of file splits whose offsets table (file path and three longs per
# split) is broadcast when numbering rows in export order; above it, the rows join
# the offsets through a shuffle.
MAX_BROADCAST_SPLITS = 100_000

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "inferSchema": "false", "mode": "FAILFAST"}


def _parse_header(line: str) -> list[str]:
    line = line.lstrip("\ufeff")  # a UTF-8 byte order mark before the first name
    return next(csv.reader([line]))


def _first_line(spark: SparkSession, file: str) -> str | None:
    rows = spark.read.text(file).limit(1).collect()
    return rows[0]["value"] if rows else None


def file_headers(spark: SparkSession, path: str | Sequence[str]) -> dict[str, list[str]]:
    """The header of every non-empty file under ``path``, keyed by file."""
    files = [unquote(f) for f in spark.read.text(path).inputFiles()]  # listed as URLs, read as plain paths
    with ThreadPoolExecutor(PROBE_THREADS) as pool:
        lines = dict(zip(files, pool.map(lambda f: _first_line(spark, f), files)))
    return {f: _parse_header(line) for f, line in lines.items() if line is not None}


def _read_group(spark: SparkSession, files: list[str], header: list[str], multiline: bool) -> DataFrame:
    schema = StructType([StructField(name, StringType()) for name in header])
    return spark.read.options(**CSV_OPTIONS).option("multiLine", str(multiline).lower()).schema(schema).csv(files)


_SPLIT = ("_file", "_start")


def _with_split_ids(df: DataFrame, columns: list[str]) -> DataFrame:
    """The columns plus the row's file, split start and a per-partition row id.

    Must be applied straight to a file scan: rows of one split are contiguous in
    their partition, so their ids are consecutive and in file order.
    """
    return df.select(
        *columns,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
    )


def add_positions(rows: DataFrame, name: str = "seq") -> DataFrame:
    """Number rows 0, 1, ... in file order (files by name, then by offset).

    ``rows`` carries ``_file``, ``_start`` and ``_id`` from ``_with_split_ids``.
    Each split's first id and row count are aggregated (one small row per split);
    a running sum over the splits gives each split's first position, and a row's
    position is that plus its offset within the split. Only the per-split table
    is ordered in one task, never the rows themselves. Ids are recomputed
    identically if a task is retried, since the split layout does not change.

    The per-split table is broadcast when the number of splits is provably at
    most ``MAX_BROADCAST_SPLITS``, so the rows are not shuffled. The bound needs
    no data: a file yields whole splits of the largest split size, each alone in
    its scan partition, plus at most one shorter tail split, so there are at
    most as many splits as scan partitions plus files.
    """
    splits = rows.groupBy(*_SPLIT).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    running = Window.orderBy(*_SPLIT).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bases = splits.select(*_SPLIT, "_first", (F.sum("_rows").over(running) - F.col("_rows")).alias("_base"))
    if rows.rdd.getNumPartitions() + len(rows.inputFiles()) <= MAX_BROADCAST_SPLITS:
        bases = F.broadcast(bases)
    positioned = rows.join(bases, on=list(_SPLIT), how="inner")
    keep = [c for c in rows.columns if c not in ("_file", "_start", "_id")]
    return positioned.select(
        (F.col("_base") + F.col("_id") - F.col("_first")).cast("bigint").alias(name), *keep
    )


def read_csv_export(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: Sequence[str],
    multiline: bool = False,
    uniform_header: bool = False,
    what: str = "export",
    position: str | None = None,
) -> DataFrame:
    """The required ``columns`` of every data row under ``path``, as text.

    Unquoted empty fields are NULL; everything else is verbatim, white space
    included. With ``position``, a first column of that name numbers the rows
    0, 1, ... in export order (files by name, rows in file order), for exports
    whose row order matters and which carry no position of their own.
    """
    columns = list(columns)
    if uniform_header:
        # Spark then fails on a file whose header differs from the first one's.
        reader = spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false")
        df = reader.option("multiLine", str(multiline).lower()).csv(path)
        select_required(df, columns, what=what)
        if position:
            return add_positions(_with_split_ids(df, columns), position)
        return df.select(*columns)

    groups: dict[tuple[str, ...], list[str]] = {}
    for file, header in sorted(file_headers(spark, path).items()):
        missing = [c for c in columns if c not in header]
        if missing:
            raise MissingColumnError(f"{what} file {file} lacks required column(s): {', '.join(missing)}", missing)
        repeated = [c for c in columns if header.count(c) > 1]
        if repeated:
            raise MissingColumnError(f"{what} file {file} repeats column(s): {', '.join(repeated)}")
        groups.setdefault(tuple(header), []).append(file)
    if not groups:
        fields = [StructField(c, StringType()) for c in columns]
        if position:
            fields = [StructField(position, LongType())] + fields
        return spark.createDataFrame([], StructType(fields))
    if position:
        parts = [_with_split_ids(_read_group(spark, files, list(h), multiline), columns) for h, files in groups.items()]
    else:
        parts = [_read_group(spark, files, list(h), multiline).select(*columns) for h, files in groups.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return add_positions(out, position) if position else out
