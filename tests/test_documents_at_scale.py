"""Documents over the test tables, against values rebuilt from reference SQL."""

from __future__ import annotations

import json
import math

import pytest

from snapweave.plans import demand, demand_sql, publish, schools, schools_sql
from tests.oracle import duck

SCALES = ["sf0.01", "odd"]


def _demand_expected(tables):
    con = duck(tables)
    doc = {str(cod): dict(m) for cod, m in con.execute(demand_sql.JOIN_MEASURES_SQL).fetchall()}
    doc["updated_at"] = con.execute(demand_sql.FIRST_RECORD_SQL).fetchall()[0][0]
    return doc


def _map_expected(tables):
    rows = duck(tables).execute(schools_sql.POINT_FEATURES_SQL).fetchall()
    return [json.loads(f) for _, _, f in sorted(rows)]


def _merge_demand(rows):
    out = {}
    for r in rows:
        out.update(json.loads(r))
    return out


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("n", [1, 3])
def test_demand_document(spark, data_root, scale, n):
    tables = f"{data_root}/{scale}"
    rows = demand.demand_document(spark, tables, n).collect()
    assert sorted(r.shard for r in rows) == list(range(n))
    assert _merge_demand(r.document for r in rows) == _demand_expected(tables)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("n", [1, 4])
def test_school_map(spark, data_root, scale, n):
    tables = f"{data_root}/{scale}"
    rows = sorted(schools.school_map(spark, tables, n).collect())
    expected = _map_expected(tables)
    for r in rows:
        doc = json.loads(r.document)
        assert doc["type"] == "FeatureCollection"
        want = [f for f in expected if int(f["properties"]["cod"]) % n == r.shard]
        assert doc["features"] == want


def _clean(v):
    return None if isinstance(v, float) and math.isnan(v) else v


@pytest.mark.parametrize("scale", SCALES)
def test_keyed_document(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    doc = json.loads(schools.keyed_document(spark, tables).collect()[0].document)
    rows = duck(tables).execute(schools_sql.JOIN_CONTACTS_SQL).fetchall()
    want = {
        str(cod): {"nome": nome, "tipo_cd": tipo_cd, "tipo": tipo, "lat": _clean(lat), "lon": _clean(lon),
                   "end": end, "ct": None if ct is None else json.dumps(ct)}
        for _, cod, nome, tipo_cd, tipo, lat, lon, end, ct in rows
    }
    assert {k: {**v, "ct": None if v["ct"] is None else json.loads(v["ct"])} for k, v in doc.items()} == {
        k: {**v, "ct": None if v["ct"] is None else json.loads(v["ct"])} for k, v in want.items()
    }


@pytest.mark.parametrize("scale", SCALES)
def test_write_documents_round_trip(spark, data_root, scale, scratch):
    tables = f"{data_root}/{scale}"
    docs = demand.demand_document(spark, tables, 4)
    dest = f"{scratch}/docs"
    publish.write_documents(docs, dest)
    publish.write_documents(docs, dest)
    back = publish.read_documents(spark, dest).collect()
    assert sorted((r.shard, r.copy) for r in back) == [(s, c) for s in range(4) for c in ("gzip", "plain")]
    original = {r.shard: json.loads(r.document) for r in docs.collect()}
    for r in back:
        assert json.loads(r.text) == original[r.shard]


@pytest.mark.parametrize("scale", SCALES)
def test_publish_snapshots(spark, data_root, scale, scratch):
    tables = f"{data_root}/{scale}"
    out = {(r.document, r.shard): json.loads(r.body) for r in publish.publish_snapshots(spark, tables, scratch, 2).collect()}
    assert sorted(out) == [("demand", 0), ("demand", 1), ("schools", 0), ("schools", 1)]
    assert _merge_demand(json.dumps(out[("demand", s)]) for s in (0, 1)) == _demand_expected(tables)
    feats = sorted(out[("schools", 0)]["features"] + out[("schools", 1)]["features"], key=lambda f: f["properties"]["cod"])
    assert feats == sorted(_map_expected(tables), key=lambda f: f["properties"]["cod"])


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("n", [1, 3])
def test_shard_sizes_match_the_documents(spark, data_root, scale, n):
    tables = f"{data_root}/{scale}"
    sizes = {(r.document, r.shard): (r.schools, r.bytes) for r in publish.shard_sizes(spark, tables, n).collect()}
    built = {("demand", r.shard): r.document for r in demand.demand_document(spark, tables, n).collect()}
    built.update({("schools", r.shard): r.document for r in schools.school_map(spark, tables, n).collect()})
    assert sorted(sizes) == sorted(built)
    for k, text in built.items():
        doc = json.loads(text)
        count = len(doc["features"]) if k[0] == "schools" else len(doc) - 1
        assert sizes[k] == (count, len(text.encode("utf-8"))), k
