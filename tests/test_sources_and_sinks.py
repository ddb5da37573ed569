"""Export readers and the document sink, on small files the tests write."""

from __future__ import annotations

import gzip
import json
import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from snapweave.operators.reshape import MissingColumnError
from snapweave.plans import ingest, publish
from snapweave.plans.validation import InvalidSnapshotError
from snapweave.sources import json_export, json_records
from tests.tables import write_tables

FAILS = (PySparkException, Py4JJavaError)


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_folder_read_by_header_name(spark, scratch):
    folder = f"{scratch}/demand"
    _write(f"{folder}/a.csv", "cd_serie_ensino,extra,cd_unidade_educacao,count\n1,x,101,2\n1,x,101,2\n4,x,0102,\n")
    _write(f"{folder}/b.csv", "count,cd_unidade_educacao,cd_serie_ensino\n7,103,28\n3.0,,1\n")
    rows = sorted(ingest.scan_demand_export(spark, folder).collect(), key=lambda r: (r[0] or 0, r[1], r[2] or 0))
    assert [tuple(r) for r in rows] == [(None, 1, 3), (101, 1, 2), (101, 1, 2), (102, 4, None), (103, 28, 7)]


def test_csv_file_missing_a_column_names_it(spark, scratch):
    folder = f"{scratch}/demand"
    _write(f"{folder}/a.csv", "cd_serie_ensino,cd_unidade_educacao,count\n1,101,2\n")
    _write(f"{folder}/b.csv", "cd_unidade_educacao,count\n101,2\n")
    with pytest.raises(MissingColumnError, match="cd_serie_ensino"):
        ingest.scan_demand_export(spark, folder)


def test_directory_csv_keeps_quotes_line_breaks_and_spaces(spark, scratch):
    # made-up schools and addresses for the test
    folder = f"{scratch}/dir"
    header = "seq,endereco_completo,cd_unidade_educacao,nm_exibicao_unidade_educacao,tp_escola,sg_tp_escola,cd_latitude,cd_longitude,x\n"
    body = (
        '0,"Praça ""Central"", 1\nBloco B",007,"  Ipê  ",10,CEI,-23.55,-46.63,z\n'
        "1,NA,102,N/A,,cei ,NaN,,z\n"
    )
    _write(f"{folder}/part-0.csv", header + body)
    rows = sorted(ingest.ingest_school_directory(spark, folder).collect())
    assert tuple(rows[0]) == (0, 7, "  Ipê  ", 10, "CEI", -23.55, -46.63, 'Praça "Central", 1\nBloco B')
    assert tuple(rows[1]) == (1, 102, None, None, "cei ", None, None, None)


def test_contacts_csv_keeps_numbers_as_text(spark, scratch):
    # made-up phone numbers for the test
    folder = f"{scratch}/contacts"
    _write(f"{folder}/a.csv", "cd_ramal,dc_dispositivo,seq,cd_unidade_educacao,dc_tipo_dispositivo_comunicacao\n"
           '007,037936439,0,101,TELEFONE \n,"  (11) 3476-7418 ",1,101,fax\n,,2,,\n')
    rows = sorted(ingest.ingest_contacts_export(spark, folder).collect())
    assert [tuple(r) for r in rows] == [
        (0, 101, "TELEFONE ", "037936439", "007"),
        (1, 101, "fax", "  (11) 3476-7418 ", None),
        (2, None, None, None, None),
    ]


def test_json_array_keeps_positions(spark, scratch):
    path = f"{scratch}/fresh/export.json"
    _write(path, '[{"dt_status_solicitacao": "2024-03-02"},\n {"dt_status_solicitacao": null}, {}, {"dt_status_solicitacao": "b"}]')
    rows = ingest.scan_freshness_export(spark, path).orderBy("position").collect()
    assert [tuple(r) for r in rows] == [(0, "2024-03-02"), (1, None), (2, None), (3, "b")]


def test_empty_json_array_gives_no_rows(spark, scratch):
    path = f"{scratch}/fresh/export.json"
    _write(path, "[]")
    assert ingest.scan_freshness_export(spark, path).collect() == []


@pytest.mark.parametrize("text", ['{"dt_status_solicitacao": "x"}', "[1, 2]", "not json", "[null]"])
def test_json_that_is_not_an_array_of_objects_fails(spark, scratch, text):
    path = f"{scratch}/fresh/export.json"
    _write(path, text)
    with pytest.raises(FAILS):
        ingest.scan_freshness_export(spark, path).collect()


def test_documents_written_plain_and_gzip_and_overwritten(spark, scratch):
    docs = spark.createDataFrame([(0, '{"a":"é"}'), (1, '{"b":null}')], "shard INT, document STRING")
    dest = f"{scratch}/out"
    publish.write_documents(docs, dest)
    publish.write_documents(docs, dest)
    back = {(r.shard, r.copy): r.text for r in publish.read_documents(spark, dest).collect()}
    assert back == {(0, "plain"): '{"a":"é"}', (1, "plain"): '{"b":null}',
                    (0, "gzip"): '{"a":"é"}', (1, "gzip"): '{"b":null}'}
    gz = [os.path.join(d, f) for d, _, fs in os.walk(f"{dest}/gzip/shard=0") for f in fs if f.endswith(".gz")]
    assert len(gz) == 1
    with gzip.open(gz[0], "rt", encoding="utf-8") as f:
        assert json.loads(f.read()) == {"a": "é"}


def test_publish_writes_both_documents(spark, scratch):
    tables = write_tables(spark, f"{scratch}/tables")
    dest = f"{scratch}/site"
    out = {(r.document, r.shard): json.loads(r.body) for r in publish.publish_snapshots(spark, tables, dest, 2).collect()}
    assert sorted(out) == [("demand", 0), ("demand", 1), ("schools", 0), ("schools", 1)]
    assert out[("demand", 1)]["101"]["dem_1"] == 5
    assert os.path.isdir(f"{dest}/gzip/doc=schools/shard=1")


def test_publish_stops_before_writing_on_invalid_input(spark, scratch):
    tables = write_tables(spark, f"{scratch}/tables", {"status_updates": []})
    dest = f"{scratch}/site"
    with pytest.raises(InvalidSnapshotError, match="empty_freshness"):
        publish.publish_snapshots(spark, tables, dest)
    assert not os.path.exists(dest)


def test_publish_rerun_replaces_partial_output(spark, scratch):
    tables = write_tables(spark, f"{scratch}/tables")
    dest = f"{scratch}/site"
    _write(f"{dest}/plain/doc=demand/shard=0/part-stale.txt", "{stale")
    publish.publish_snapshots(spark, tables, dest)
    bodies = {(r.document, r.shard): r.body for r in publish.read_copy(spark, f"{dest}/plain", ("doc", "shard"), "body")
              .withColumnRenamed("doc", "document").collect()}
    assert all(not b.startswith("{stale") for b in bodies.values())
    assert sorted(bodies) == [("demand", 0), ("schools", 0)]


def test_publish_picks_a_shard_count_when_asked(spark, scratch):
    tables = write_tables(spark, f"{scratch}/tables")
    out = publish.publish_snapshots(spark, tables, f"{scratch}/site", 1).collect()
    assert sorted((r.document, r.shard) for r in out) == [("demand", 0), ("schools", 0)]


def test_document_text_does_not_depend_on_partitioning(spark, scratch):
    from snapweave.plans import demand

    tables = write_tables(spark, f"{scratch}/tables")
    first = demand.demand_document(spark, tables).collect()[0].document
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        second = demand.demand_document(spark, tables).collect()[0].document
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second
    assert first.index('"101"') < first.index('"102"') < first.index('"103"')


def test_demand_document_is_published_after_checks(spark, scratch):
    tables = write_tables(spark, f"{scratch}/tables")
    rows = publish.publish_demand_document(spark, tables, f"{scratch}/doc", 2).collect()
    assert sorted(r.shard for r in rows) == [0, 1]
    assert os.path.isdir(f"{scratch}/doc/gzip/shard=1")
    bad = write_tables(spark, f"{scratch}/bad", {"status_updates": []})
    with pytest.raises(InvalidSnapshotError, match="empty_freshness"):
        publish.publish_demand_document(spark, bad, f"{scratch}/doc2")
    assert not os.path.exists(f"{scratch}/doc2")


def test_school_map_is_published_after_checks(spark, scratch):
    from tests.tables import GOLDEN

    tables = write_tables(spark, f"{scratch}/tables")
    rows = publish.publish_school_map(spark, tables, f"{scratch}/map").collect()
    assert [r.shard for r in rows] == [0] and json.loads(rows[0].document)["type"] == "FeatureCollection"
    dup = GOLDEN["school_units"] + [(9, 101, "Outra", 10, "CEI", None, None, None)]
    bad = write_tables(spark, f"{scratch}/bad", {"school_units": dup})
    with pytest.raises(InvalidSnapshotError, match="repeated_school"):
        publish.publish_school_map(spark, bad, f"{scratch}/map2")
    assert not os.path.exists(f"{scratch}/map2")


def test_a_rerun_with_fewer_shards_leaves_no_old_ones(spark, scratch):
    tables = write_tables(spark, f"{scratch}/tables")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        publish.publish_snapshots(spark, tables, f"{scratch}/site", 4)
        out = publish.publish_manifest(spark, tables, f"{scratch}/site", 2).collect()
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert sorted((r.document, r.shard, r.shards) for r in out) == [(d, i, 2) for d in ("demand", "schools") for i in (0, 1)]
    for r in out:
        body = json.loads(gzip.open(r.path.removeprefix("file:"), "rt", encoding="utf-8").read())
        assert r.schools == (len(body) - 1 if r.document == "demand" else len(body["features"]))
    assert len(publish.read_documents(spark, f"{scratch}/site", ("doc", "shard")).collect()) == 8


def test_json_folder_numbers_files_in_name_order(spark, scratch):
    _write(f"{scratch}/fresh/b.json", '[{"dt_status_solicitacao": "b0"}, {"dt_status_solicitacao": "b1"}]')
    _write(f"{scratch}/fresh/a.json", '[{"dt_status_solicitacao": "a0"}]')
    _write(f"{scratch}/fresh/c.json", "[]")
    rows = ingest.scan_freshness_export(spark, f"{scratch}/fresh").collect()
    assert sorted(tuple(r) for r in rows) == [(0, "a0"), (1, "b0"), (2, "b1")]


def test_csv_header_with_byte_order_mark(spark, scratch):
    folder = f"{scratch}/demand"
    _write(f"{folder}/a.csv", "\ufeffcd_unidade_educacao,cd_serie_ensino,count\n101,1,2\n")
    assert [tuple(r) for r in ingest.scan_demand_export(spark, folder).collect()] == [(101, 1, 2)]


def _json_folder(scratch: str) -> str:
    _write(f"{scratch}/fresh/b.json", '[{"dt_status_solicitacao": "b0"}, {"dt_status_solicitacao": "b1"}]')
    _write(f"{scratch}/fresh/a.json", '[{"dt_status_solicitacao": "a0"}]')
    return f"{scratch}/fresh"


JSON_READERS = {"read_json_array": (json_export, "MAX_BROADCAST_FILES"), "read_json_records": (json_records, "MAX_BROADCAST_PARTS")}


@pytest.mark.parametrize("reader", JSON_READERS)
def test_json_documents_are_not_shuffled(spark, scratch, capsys, reader):
    module, _ = JSON_READERS[reader]
    getattr(module, reader)(spark, _json_folder(scratch), ["dt_status_solicitacao"]).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("reader", JSON_READERS)
def test_json_offsets_join_without_broadcast_above_the_file_bound(spark, scratch, monkeypatch, capsys, reader):
    module, bound = JSON_READERS[reader]
    monkeypatch.setattr(module, bound, 1)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = getattr(module, reader)(spark, _json_folder(scratch), ["dt_status_solicitacao"])
        df.explain(mode="formatted")
        assert "BroadcastHashJoin" not in capsys.readouterr().out
        assert sorted(tuple(r) for r in df.collect()) == [(0, "a0"), (1, "b0"), (2, "b1")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
