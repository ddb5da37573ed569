"""The three published results on a small worked example (made-up schools)."""

from __future__ import annotations

import json

from snapweave.plans import demand, schools
from tests.tables import write_tables

DEMAND_DOC = {
    "101": {"dem_1": 5, "dem_4": 7, "dem_27": None, "dem_28": None, "dem_99": None,
            "mat_1": 20, "mat_27": None, "vag_1": 25},
    "102": {"dem_1": None, "dem_4": 0, "dem_27": 11, "dem_28": None, "dem_99": None,
            "mat_1": None, "mat_27": 30, "vag_1": None},
    "103": {"dem_1": None, "dem_4": None, "dem_27": None, "dem_28": 13, "dem_99": 17,
            "mat_1": None, "mat_27": None, "vag_1": 0},
    "updated_at": "2024-03-02T00:00:00-03:00",
}

SCHOOL_MAP = {
    "features": [
        {"geometry": {"coordinates": [-46.63, -23.55], "type": "Point"},
         "properties": {"cod": "101", "ct": ["5550-0002", "5550-0001", None, "5550-0002"],
                        "end": 'Praça "Central", 1', "nome": "Ipê Amarelo", "tipo": "CEI", "tipo_cd": 10},
         "type": "Feature"},
        {"geometry": {"coordinates": [-46.7, -23.6], "type": "Point"},
         "properties": {"cod": "102", "ct": "", "end": "Rua Dois, 2", "nome": "Girassol", "tipo": "CRP",
                        "tipo_cd": 11},
         "type": "Feature"},
        {"geometry": {"coordinates": [-46.55, -23.45], "type": "Point"},
         "properties": {"cod": "104", "ct": ["5550-0004"], "end": "Rua Quatro, 4", "nome": "Sem Espera",
                        "tipo": "CEI", "tipo_cd": 10},
         "type": "Feature"},
    ],
    "type": "FeatureCollection",
}


def merged(docs, key="features"):
    """Merge sharded documents back into one value."""
    if key == "features":
        feats = [f for d in docs for f in json.loads(d)["features"]]
        return {"features": sorted(feats, key=lambda f: f["properties"]["cod"]), "type": "FeatureCollection"}
    out = {}
    for d in docs:
        out.update(json.loads(d))
    return out


def test_demand_document(spark, scratch):
    tables = write_tables(spark, scratch)
    rows = demand.demand_document(spark, tables).collect()
    assert [r.shard for r in rows] == [0]
    assert json.loads(rows[0].document) == DEMAND_DOC


def test_demand_document_shards_hold_the_same_entries(spark, scratch):
    tables = write_tables(spark, scratch)
    rows = demand.demand_document(spark, tables, n=2).collect()
    assert sorted(r.shard for r in rows) == [0, 1]
    for r in rows:
        doc = json.loads(r.document)
        assert doc["updated_at"] == DEMAND_DOC["updated_at"]
        assert all(int(k) % 2 == r.shard for k in doc if k != "updated_at")
    assert merged([r.document for r in rows], key=None) == DEMAND_DOC


def test_school_map(spark, scratch):
    tables = write_tables(spark, scratch)
    rows = schools.school_map(spark, tables).collect()
    assert len(rows) == 1
    assert json.loads(rows[0].document) == SCHOOL_MAP


def test_school_map_keeps_seq_order_and_sorted_keys(spark, scratch):
    tables = write_tables(spark, scratch)
    text = schools.school_map(spark, tables).collect()[0].document
    assert text.index('"cod":"101"') < text.index('"cod":"102"') < text.index('"cod":"104"')
    assert text.startswith('{"features":[{"geometry":{"coordinates":')


def test_school_map_in_more_shards_than_schools(spark, scratch):
    tables = write_tables(spark, scratch)
    rows = schools.school_map(spark, tables, n=7).collect()
    assert sorted(r.shard for r in rows) == list(range(7))
    assert merged([r.document for r in rows]) == SCHOOL_MAP


def test_totals_report(spark, scratch):
    tables = write_tables(spark, scratch)
    row = demand.totals_report(spark, tables).collect()[0]
    assert (row.dem_1, row.dem_4, row.dem_27, row.dem_28, row.dem_total) == (5, 7, 11, 13, 36)
    assert row.report == (
        "-->Waits are:\n    -dem_1: 5\n    -dem_4: 7\n    -dem_27: 11\n    -dem_28: 13\n    -dem_total: 36"
    )


def test_first_record_is_by_position(spark, scratch):
    tables = write_tables(spark, scratch)
    row = demand.first_record(spark, tables).collect()[0]
    assert (row.updated_at, row.records) == ("2024-03-02T00:00:00-03:00", 3)


def test_shard_sizes_include_empty_shards(spark, scratch):
    from snapweave.plans import publish

    tables = write_tables(spark, scratch)
    sizes = {(r.document, r.shard): (r.schools, r.bytes) for r in publish.shard_sizes(spark, tables, 7).collect()}
    docs = {("demand", r.shard): r.document for r in demand.demand_document(spark, tables, 7).collect()}
    docs.update({("schools", r.shard): r.document for r in schools.school_map(spark, tables, 7).collect()})
    for k, text in docs.items():
        assert sizes[k][1] == len(text.encode("utf-8")), k
    assert sizes[("schools", 0)] == (0, len('{"features":[],"type":"FeatureCollection"}'))
    assert sizes[("demand", 0)][0] == 0
