"""Physical plans: built-in expressions only, and pruning reaches the scans."""

from __future__ import annotations

import pytest

from snapweave.plans import demand, schools, validation

QUERIES = [
    demand.measure_cells, schools.contact_records, schools.pack_properties, schools.point_geometries,
    demand.pivot_demand, demand.pivot_enrolment, demand.pivot_places, demand.joined_measures,
    demand.attach_freshness, demand.demand_document, demand.totals_report, demand.measure_labels,
    demand.first_record, demand.run_log, schools.collect_ordered, schools.join_contacts,
    schools.point_features, schools.school_map, schools.keyed_document, schools.default_contacts,
    schools.decode_json_array, validation.snapshot_validation,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
ALL_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_and_no_all_pairs_join_in_the_plan(spark, data_root, capsys, query):
    plan = _plan(query(spark, f"{data_root}/sf0.001"), capsys)
    assert not [n for n in PYTHON_NODES + ALL_PAIRS if n in plan]


@pytest.mark.parametrize("query", [schools.school_map, schools.decode_json_array], ids=lambda q: q.__name__)
def test_json_texts_are_not_parsed_into_variants(spark, data_root, capsys, query):
    plan = _plan(query(spark, f"{data_root}/sf0.001"), capsys).lower()
    assert "parse_json" not in plan and "variant" not in plan


def test_demand_pivot_reads_only_needed_columns(spark, data_root, capsys):
    plan = _plan(demand.pivot_demand(spark, f"{data_root}/sf0.001"), capsys)
    assert "ReadSchema: struct<cd_unidade_educacao:bigint,cd_serie_ensino:int,count:bigint>" in plan
    assert "dt_status_solicitacao" not in plan
    assert "PushedFilters: [IsNotNull(cd_unidade_educacao), IsNotNull(cd_serie_ensino)]" in plan


def test_demand_document_does_not_broadcast_documents(spark, data_root, capsys):
    plan = _plan(demand.demand_document(spark, f"{data_root}/sf0.001", 3), capsys)
    assert "BroadcastExchange" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_contact_lists_read_three_columns(spark, data_root, capsys):
    plan = _plan(schools.collect_ordered(spark, f"{data_root}/sf0.001"), capsys)
    assert "ReadSchema: struct<seq:bigint,cd_unidade_educacao:bigint,dc_dispositivo:string>" in plan
