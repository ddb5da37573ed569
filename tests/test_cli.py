"""The command-line jobs, run as a user runs them, on the raw worked example."""

from __future__ import annotations

import gzip
import json
import os
import subprocess
import sys
from pathlib import Path

from tests.test_golden import DEMAND_DOC, SCHOOL_MAP
from tests.test_landing import RAW, _write_raw

REPO = str(Path(__file__).resolve().parent.parent)


def _run(*args: str) -> str:
    env = dict(os.environ, PYTHONPATH=REPO)
    done = subprocess.run([sys.executable, "-m", *args], env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    return done.stdout + done.stderr


def _read_gzip(folder: Path) -> dict:
    parts = [p for p in folder.iterdir() if p.name.endswith(".gz")]
    assert len(parts) == 1
    with gzip.open(parts[0], "rt", encoding="utf-8") as f:
        return json.loads(f.read())


def test_ingest_then_publish(scratch):
    raw = _write_raw(f"{scratch}/raw", RAW)
    out = _run("snapweave.plans.ingest", "--raw", raw, "--tables", f"{scratch}/tables")
    assert "school_contacts:" in out
    log = _run("snapweave.plans.publish", "--tables", f"{scratch}/tables", "--dest", f"{scratch}/site", "--shards", "2")
    assert "-dem_total: 36" in log and "2024-03-02T00:00:00-03:00" in log
    site = Path(scratch) / "site" / "gzip"
    demand = {}
    for shard in (0, 1):
        demand.update(_read_gzip(site / "doc=demand" / f"shard={shard}"))
    assert demand == DEMAND_DOC
    features = [f for shard in (0, 1) for f in _read_gzip(site / "doc=schools" / f"shard={shard}")["features"]]
    assert sorted(features, key=lambda f: f["properties"]["cod"]) == SCHOOL_MAP["features"]


def test_publish_writes_one_shard_by_default(scratch):
    raw = _write_raw(f"{scratch}/raw", RAW)
    _run("snapweave.plans.ingest", "--raw", raw, "--tables", f"{scratch}/tables")
    log = _run("snapweave.plans.publish", "--tables", f"{scratch}/tables", "--dest", f"{scratch}/site")
    assert "Published 1 shard(s)" in log
    site = Path(scratch) / "site" / "gzip"
    assert _read_gzip(site / "doc=demand" / "shard=0") == DEMAND_DOC
    assert _read_gzip(site / "doc=schools" / "shard=0") == SCHOOL_MAP
