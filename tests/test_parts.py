"""Documents in parts: their files joined in name order hold what the whole document does."""

from __future__ import annotations

import gzip
import json
from pathlib import Path

from snapweave.plans import demand, parts, schools


def test_joined_parts_equal_the_whole_document(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    # Small partitions, so that every document has several parts.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = {(r.document, r.shard): (r.parts, r.bytes) for r in parts.publish_parts(spark, tables, f"{scratch}/site", 3).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for name, plan in (("demand", demand.demand_document), ("schools", schools.school_map)):
        for row in plan(spark, tables, 3).collect():
            for copy, plain in (("plain", bytes), ("gzip", gzip.decompress)):
                files = sorted(Path(scratch, "site", copy, name, f"shard={row.shard}").glob("part-*"))
                text = plain(b"".join(f.read_bytes() for f in files))
                assert json.loads(text) == json.loads(row.document)
                assert sizes[name, row.shard] == (len(files), len(text))
    assert max(n for n, _ in sizes.values()) > 1


def test_empty_documents(spark):
    nothing = spark.createDataFrame([], "shard int, k long, entry string")
    rows = parts.document_lines(spark, nothing, 2, "{", "}").orderBy("shard", "place").collect()
    assert [(r.shard, r.line) for r in rows] == [(0, "{"), (0, "}"), (1, "{"), (1, "}")]
