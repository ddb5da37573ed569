"""Publishing run after run: what readers find, also when a run stops midway."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from snapweave.plans import demand, schools, versions
from snapweave.plans.validation import InvalidSnapshotError
from tests.tables import GOLDEN, write_tables

# Made-up demand: one more child at one school.
LATER = {"waitlist": [*GOLDEN["waitlist"], (102, 4, 1, None)]}


def published(spark, dest: str, copy: str = "plain") -> dict:
    return {(r.document, r.shard): (json.loads(r.body), r.written_by) for r in versions.read_published(spark, dest, copy).collect()}


def expected(spark, tables: str, n: int) -> dict:
    plans = {"demand": demand.demand_document, "schools": schools.school_map}
    return {(name, r.shard): json.loads(r.document) for name, plan in plans.items() for r in plan(spark, tables, n).collect()}


def files(dest: str) -> dict:
    return {str(p): p.stat().st_mtime_ns for p in Path(dest, "files").rglob("part-*")}


def test_only_changed_shards_are_written_again(spark, scratch):
    tables, later, dest = write_tables(spark, f"{scratch}/a"), write_tables(spark, f"{scratch}/b", LATER), f"{scratch}/site"
    assert published(spark, dest) == {}
    versions.publish_update(spark, tables, dest, 5)
    first, before = published(spark, dest), files(dest)
    assert {k: body for k, (body, _) in first.items()} == expected(spark, tables, 5)
    seen = versions.read_published(spark, dest)
    versions.publish_update(spark, later, dest, 5)
    second = published(spark, dest)
    assert {k: body for k, (body, _) in second.items()} == expected(spark, later, 5)
    assert {k for k, (_, run) in second.items() if run == 2} == {("demand", 102 % 5)}
    assert published(spark, dest, "gzip") == second
    assert before.items() <= files(dest).items() and len(files(dest)) == len(before) + 2
    assert {(r.document, r.shard): (json.loads(r.body), r.written_by) for r in seen.collect()} == first
    versions.publish_update(spark, later, dest, 5)
    assert published(spark, dest) == second and len(files(dest)) == len(before) + 2


def test_stopped_and_rejected_runs_change_nothing_for_readers(spark, scratch, monkeypatch):
    tables, later, dest = write_tables(spark, f"{scratch}/a"), write_tables(spark, f"{scratch}/b", LATER), f"{scratch}/site"
    versions.publish_update(spark, tables, dest, 3)
    first = published(spark, dest)

    def stop(docs, folder, keys):
        docs.where(F.col("shard") == 0).select("document").write.text(f"{folder}/plain")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(versions, "write_documents", stop)
        versions.publish_update(spark, later, dest, 3)
    versions.write_changes(spark, later, dest, 3, 2)
    assert published(spark, dest) == first
    repeated = write_tables(spark, f"{scratch}/c", {"school_units": GOLDEN["school_units"][:1] * 2})
    written = files(dest)
    with pytest.raises(InvalidSnapshotError):
        versions.publish_update(spark, repeated, dest, 3)
    with pytest.raises(ValueError, match="run 1 is not after run 1"):
        versions.publish_update(spark, later, dest, 3, run=1)
    assert published(spark, dest) == first and files(dest) == written


def test_another_number_of_shards_replaces_all(spark, scratch):
    tables, dest = write_tables(spark, f"{scratch}/a"), f"{scratch}/site"
    versions.publish_update(spark, tables, dest, 4)
    versions.publish_update(spark, tables, dest, 2)
    assert {k: body for k, (body, _) in published(spark, dest).items()} == expected(spark, tables, 2)
    assert {run for _, run in published(spark, dest).values()} == {2}
