"""From raw CSV and JSON exports to published documents.

The exports are the worked example written as the source system writes them
(made-up schools and numbers): a zero-padded key, a blank count, quoting, an
``NA`` latitude, and directory and contact exports with no position column.
"""

from __future__ import annotations

import json
import os

from snapweave.plans import ingest, publish
from snapweave.sources.csv_export import read_csv_export
from tests.test_golden import DEMAND_DOC, SCHOOL_MAP

RAW = {
    "waitlist/export.csv": (
        "cd_serie_ensino,extra,cd_unidade_educacao,count\n"
        "1,x,101,2\n1,x,101,3\n4,x,101,7\n27,x,0102,11\n4,x,102,\n28,x,103,13\n99,x,103,17\n"
    ),
    "enrolments/export.csv": "cd_escola,cd_serie_ensino,sum\n101,1,20\n102,27,30\n104,1,40\n",
    "vacancies/export.csv": "cd_escola,cd_serie_ensino,sum\n101,1,25\n103,1,0\n",
    "status_updates/export.json": (
        '[{"dt_status_solicitacao": "2024-03-02T00:00:00-03:00"},\n'
        ' {"dt_status_solicitacao": "2024-03-09T00:00:00-03:00"},\n'
        ' {"dt_status_solicitacao": "2024-03-01T00:00:00-03:00"}]'
    ),
    "school_units/export.csv": (
        "cd_unidade_educacao,nm_exibicao_unidade_educacao,tp_escola,sg_tp_escola,cd_latitude,cd_longitude,"
        "endereco_completo\n"
        '101,Ipê Amarelo,10,CEI,-23.55,-46.63,"Praça ""Central"", 1"\n'
        '102,Girassol,11,CRP,-23.6,-46.7,"Rua Dois, 2"\n'
        '103,Sem Mapa,10,CEI,NA,-46.5,"Rua Três, 3"\n'
        '104,Sem Espera,10,CEI,-23.45,-46.55,"Rua Quatro, 4"\n'
    ),
    "school_contacts/export.csv": (
        "cd_unidade_educacao,dc_tipo_dispositivo_comunicacao,dc_dispositivo,cd_ramal\n"
        "101,phone,5550-0002,\n104,phone,5550-0004,\n101,fax,5550-0001,12\n101,phone,,\n"
        "101,phone,5550-0002,\n999,phone,5550-0009,\n"
    ),
}


def _write_raw(folder: str, files: dict) -> str:
    for name, text in files.items():
        path = f"{folder}/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
    return folder


def test_raw_exports_publish_the_worked_example(spark, scratch):
    raw = _write_raw(f"{scratch}/raw", RAW)
    written = ingest.land_exports(spark, raw, f"{scratch}/tables")
    assert sorted(written) == sorted(
        ["waitlist", "enrolments", "vacancies", "status_updates", "school_units", "school_contacts"]
    )
    out = {r.document: json.loads(r.body) for r in publish.publish_snapshots(spark, f"{scratch}/tables", f"{scratch}/site").collect()}
    assert out["demand"] == DEMAND_DOC
    assert out["schools"] == SCHOOL_MAP


def test_positions_follow_file_then_row_order(spark, scratch):
    raw = _write_raw(f"{scratch}/raw", {
        "c/part-b.csv": "num\nb0\nb1\n",
        "c/part-a.csv": "num\na0\na1\na2\n",
        "c/part-c.csv": "x,num\n1,c0\n",
    })
    rows = read_csv_export(spark, f"{raw}/c", ["num"], position="seq").collect()
    assert sorted((r.seq, r.num) for r in rows) == [(0, "a0"), (1, "a1"), (2, "a2"), (3, "b0"), (4, "b1"), (5, "c0")]


def test_positions_hold_across_splits_of_a_large_file(spark, scratch):
    lines = "".join(f"{i},{'x' * 40}\n" for i in range(60_000))
    raw = _write_raw(f"{scratch}/raw", {"big/export.csv": "n,pad\n" + lines})
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024))
    try:
        df = read_csv_export(spark, f"{raw}/big", ["n"], position="seq")
        assert df.rdd.getNumPartitions() > 4
        bad = df.where("CAST(n AS BIGINT) <> seq").count()
        total = df.count()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (bad, total) == (0, 60_000)


def test_split_count_stays_within_the_broadcast_bound(spark, scratch):
    from snapweave.sources.csv_export import _with_split_ids

    lines = "".join(f"{i},{'x' * 40}\n" for i in range(20_000))
    raw = _write_raw(f"{scratch}/raw", {"big/a.csv": "n,pad\n" + lines, "big/b.csv": "n,pad\n1,x\n", "big/c.csv": "n,pad\n" + lines})
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(128 * 1024))
    try:
        scan = spark.read.options(header="true").csv(f"{raw}/big")
        rows = _with_split_ids(scan, ["n"])
        splits = rows.select("_file", "_start").distinct().count()
        bound = rows.rdd.getNumPartitions() + len(rows.inputFiles())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert 3 < splits <= bound


def test_export_positions_do_not_shuffle_the_rows(spark, scratch, capsys):
    raw = _write_raw(f"{scratch}/raw", {"c/part-a.csv": "num\na0\na1\n", "c/part-b.csv": "num\nb0\n"})
    read_csv_export(spark, f"{raw}/c", ["num"], position="seq").explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_positions_join_through_a_shuffle_above_the_split_bound(spark, scratch, monkeypatch):
    from snapweave.sources import csv_export

    monkeypatch.setattr(csv_export, "MAX_BROADCAST_SPLITS", 1)
    lines = "".join(f"{i},{'x' * 40}\n" for i in range(30_000))
    raw = _write_raw(f"{scratch}/raw", {"big/export.csv": "n,pad\n" + lines})
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = read_csv_export(spark, f"{raw}/big", ["n"], position="seq")
        bad = df.where("CAST(n AS BIGINT) <> seq").count()
        total = df.count()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert (bad, total) == (0, 30_000)
