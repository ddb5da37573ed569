"""From raw documents to packed training sequences, in stages that are stored in between.

Each stage takes the session, the documents that the one before it kept, and the
folder of tables; all but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.llm import boilerplate, near_join, packing, privacy, quality
from snapweave.sources.shared import stored


def _apart(docs: DataFrame) -> DataFrame:
    """``text``, ``source``, and all other columns as one, so that none clashes with those that an operator adds."""
    return docs.select("text", "source", F.struct(*[c for c in docs.columns if c not in ("text", "source")]).alias("_rest"))


def _together(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` as they were before ``_apart``, the number of characters brought up to date."""
    def column(name: str) -> Column:
        if name in ("text", "source"):
            return F.col(name)
        return (F.length("text").cast("long") if name == "n_chars" else F.col("_rest").getField(name)).alias(name)

    return rows.select(*map(column, columns))


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return _together(quality.score(_apart(docs), quality.train(docs)).where("kept"), docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the lines that many sites share."""
    return _together(boilerplate.remove_boilerplate(_apart(docs)), docs.columns)


def keep_one_of_alike(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id; one without an id only if none has one."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    linked = near_join.link_documents(rows, "_row").select("_row", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = rows.select("_row", "doc_id").join(linked, "_row").groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def redact(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with personal data, and words that disclose it, replaced."""
    found = privacy.find_personal_data(_apart(docs))
    spans = F.sort_array(F.concat("base", "terms"))
    return _together(found.withColumn("text", privacy.redacted(F.col("text"), spans)), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of all documents and their places in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("near copies", keep_one_of_alike),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
