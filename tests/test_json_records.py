"""JSON arrays cut into parts at any byte, against Python's own parser."""

from __future__ import annotations

import json
import os
import random

import pytest

from snapweave.sources.json_records import read_json_records


def _write(folder: str, **files: str) -> str:
    os.makedirs(folder)
    for name, text in files.items():
        with open(f"{folder}/{name}.json", "w", encoding="utf-8", newline="") as out:
            out.write(text)
    return folder


@pytest.fixture()
def small_parts(spark):
    """Lets a scan read as few as 61 bytes a task."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "61")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_records_in_many_parts_keep_their_positions(spark, scratch, small_parts):
    # Made-up records: braces, brackets, quotes and backslashes in strings, nested objects, some longer than several parts.
    draw = random.Random(5)
    bits = ['}', '{', '"', "\\", "]", ",", "é", "\n", "a", '"},{"', "x" * 90]
    records = [{"a": "".join(draw.choices(bits, k=draw.randrange(6))), "n": {"m": [{"k": "}"}, {}]}} for _ in range(60)]
    records += [{}, {"a": None}]
    folder = _write(f"{scratch}/j", a=json.dumps(records[:40]), b="[ ]\n", c=json.dumps(records[40:], indent=1, ensure_ascii=False))
    found = read_json_records(spark, folder, ["a"])
    assert sorted(map(tuple, found.collect())) == [(i, r.get("a")) for i, r in enumerate(records)]


@pytest.mark.parametrize("text", ['[{"a": "1"}]}', '[{"a": "1"}', '[{"a": "1"', '[{"a": "1"} {"a": "2"}]', '[{"a": "1"}, 2]', '{"a": "1"}', '[{"a": "1"}] []'])
def test_other_texts_fail(spark, scratch, text):
    with pytest.raises(Exception, match="not a JSON array"):
        read_json_records(spark, _write(f"{scratch}/j", a=text), ["a"]).collect()
