"""Remove lines that many sites share, such as notices, menus and licence lines.

A line is shared if many distinct sites hold it, and in as many distinct texts: copies
of one page don't make its lines shared. HyperLogLog sketches, merged by aggregation,
estimate both numbers for every line; only those near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.sources.shared import stored

#: Distinct sites, and distinct texts, from which on a line is boilerplate.
SITES = 10
#: log2 of a sketch's buckets: its estimates have a standard error of about 3 %.
SKETCH = 10
#: Estimates within this share of the threshold are counted exactly; over six standard errors.
NEAR = 0.25
#: White space that doesn't tell lines apart.
BLANK = " \t\r\f\v"


def _line_key(line: Column) -> Column:
    """Trimmed lines are equal when their keys are; blank ones have no key."""
    return F.when(line != "", F.struct(F.xxhash64(line).alias("a"), F.hash(line).alias("b")))


def _lines(docs: DataFrame, text: str, site: str) -> DataFrame:
    """The lines that aren't blank; ``page`` is the same for texts that have the same ones in the same order."""
    trimmed = F.transform(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(BLANK)))
    texts = docs.select("_row", F.col(site).cast("string").alias("site"), trimmed.alias("trimmed"))
    # Hashed before the lines are dealt out, so that no line carries its whole text along.
    texts = texts.withColumn("page", F.xxhash64(F.filter("trimmed", lambda line: line != "")))
    lines = texts.select("_row", "site", "page", F.posexplode("trimmed").alias("place", "line"))
    return lines.select("_row", "site", "page", "place", _line_key(F.col("line")).alias("key")).where("key IS NOT NULL")


def shared_lines(lines: DataFrame, sites: int = SITES) -> DataFrame:
    """Keys of the lines (``site``, ``page``, ``key``) that at least ``sites`` distinct sites hold, in as many distinct pages."""
    seen = lines.select("site", "page", "key").where("site IS NOT NULL")
    counted = ("site", "page")
    guesses = seen.groupBy("key").agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(SKETCH))).alias(c) for c in counted])
    # The decisions below read the estimates, so they are made once.
    guesses = stored(guesses.where(F.least(*counted) >= sites * (1 - NEAR)), "line-spread")
    shared = guesses.select("key")
    for column in counted:
        near = guesses.where(F.col(column) <= sites * (1 + NEAR)).select("key")
        exact = seen.select("key", column).join(near, "key", "left_semi").distinct().groupBy("key").count().where(F.col("count") >= sites)
        enough = guesses.where(F.col(column) > sites * (1 + NEAR)).select("key").union(exact.select("key"))
        shared = shared.join(enough, "key", "left_semi")
    return shared


def remove_boilerplate(docs: DataFrame, sites: int = SITES, site: str = "source", text: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, shared lines taken out of ``text``, and ``lines_removed``.

    A text without lines of its own is left as it is. Null texts stay null; rows
    without a site don't count towards any line's spread, but lose shared lines too.
    Repeated rows are treated alike, and an empty table gives an empty one. A column
    of ``docs`` that is called ``lines_removed`` stays, and the count is left out.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    lines = _lines(rows, text, site)
    gone = lines.join(shared_lines(lines, sites), "key", "left_semi").groupBy("_row").agg(F.collect_list("place").alias("_gone"))
    places = F.sequence(F.lit(0), F.size("_lines") - 1)
    kept = F.array_join(F.transform(F.array_except(places, F.col("_gone")), lambda i: F.get("_lines", i)), "\n")
    found = rows.join(gone, "_row", "left").withColumn("_lines", F.when(F.col("_gone").isNotNull(), F.split(text, "\n", -1)))
    found = found.withColumn("_kept", F.when(F.col("_gone").isNotNull(), kept))
    cut = F.btrim("_kept", F.lit(BLANK + "\n")) != ""
    columns = [F.when(cut, F.col("_kept")).otherwise(F.col(text)).alias(text) if c == text else F.col(c) for c in docs.columns]
    if "lines_removed" not in docs.columns:
        columns.append(F.when(cut, F.size("_gone")).otherwise(0).cast("long").alias("lines_removed"))
    return found.select(*columns)


def remove_document_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    return remove_boilerplate(spark.read.parquet(f"{tables}/documents.parquet"))
