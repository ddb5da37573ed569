"""JSON array exports: one document holding an array of records.

A saved query exported as JSON is one array whose order matters (the first
record is the newest status, for example). The reader keeps each record's
position in the array. A JSON document cannot be split, so each file is parsed
by one task; a folder of several documents is parsed in parallel, one task per
file, and numbered as if the files (in name order) were one array.

The per-file offsets are one row per file, so up to ``MAX_BROADCAST_FILES``
files they are broadcast to the tasks holding the documents and the document
text is never shuffled; above that the offsets join by file name through a
shuffle instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from snapweave.functions.json_text import is_json_array

# Largest file count whose offsets table (file path and one long per file) is
# broadcast; at a few hundred bytes per row this stays in the tens of megabytes.
MAX_BROADCAST_FILES = 100_000


def read_json_array(spark: SparkSession, path: str, fields: Sequence[str], what: str = "export") -> DataFrame:
    """``(position, *fields)``: one row per array element, text fields verbatim.

    A missing key or JSON null gives NULL. Text that is not a JSON array of
    objects fails the job. With several files, each file's positions start after
    the elements of the files before it; the offsets come from a one-row-per-file
    table of array lengths, so documents never leave their own task.
    """
    element = StructType([StructField(f, StringType()) for f in fields])
    docs = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("_file"), F.col("value")
    )
    text = F.col("value")
    records = F.from_json(text, ArrayType(element), {"mode": "FAILFAST"})
    checked = F.when(is_json_array(text) & records.isNotNull(), records).otherwise(
        F.raise_error(F.lit(f"{what} is not a JSON array of objects")).cast(ArrayType(element))
    )
    lengths = docs.select("_file", F.coalesce(F.json_array_length(text), F.lit(0)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = lengths.select("_file", (F.sum("_n").over(before) - F.col("_n")).alias("_offset"))
    if len(docs.inputFiles()) <= MAX_BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    exploded = docs.join(offsets, on="_file").select(
        "_offset", F.posexplode(checked).alias("position", "r")
    )
    return exploded.select(
        (F.col("_offset") + F.col("position")).cast("bigint").alias("position"),
        *[
            F.when(F.col("r").isNotNull(), F.col("r")[f]).otherwise(
                F.raise_error(F.lit(f"{what} holds an element that is not an object")).cast("string")
            ).alias(f)
            for f in fields
        ],
    )
