"""Edge cases: each changes the worked example in one way.

All schools, names, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from snapweave.operators.reshape import MissingColumnError, select_required
from snapweave.plans import demand, schools, validation
from tests.tables import GOLDEN, STAMP, write_tables

FAILS = (PySparkException, Py4JJavaError)


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def _features(spark, tables, n=1):
    return [f for r in schools.school_map(spark, tables, n).collect() for f in json.loads(r.document)["features"]]


def test_missing_required_column_names_it(spark):
    df = spark.createDataFrame([(1, 2)], "cd_unidade_educacao BIGINT, count BIGINT")
    with pytest.raises(MissingColumnError, match="cd_serie_ensino"):
        select_required(df, ["cd_unidade_educacao", "cd_serie_ensino", "count"])


def test_places_written_with_point_zero_read_as_integers(spark, scratch):
    tables = write_tables(spark, scratch, {"vacancies": [("00101", "1", "25.0"), ("103", "1.", "NA")]})
    rows = sorted(demand.coerce_places(spark, tables).collect())
    assert [tuple(r) for r in rows] == [(101, 1, 25), (103, 1, None)]


@pytest.mark.parametrize("bad", ["3.5", "abc", " 3", "3 "])
def test_places_with_a_fraction_or_text_fail(spark, scratch, bad):
    tables = write_tables(spark, scratch, {"vacancies": [("101", "1", bad)]})
    with pytest.raises(FAILS):
        demand.coerce_places(spark, tables).collect()
    with pytest.raises(FAILS):
        demand.demand_document(spark, tables).collect()
    problems = validation.snapshot_validation(spark, tables).collect()
    assert [(r.check, r.value, r.rows) for r in problems] == [("bad_number", bad, 1)]


def test_blank_key_or_grade_drops_the_row(spark, scratch):
    rows = GOLDEN["waitlist"] + [(None, 1, 100, STAMP), (101, None, 100, STAMP)]
    tables = write_tables(spark, scratch, {"waitlist": rows})
    pivot = {r.cod: r.measures for r in demand.pivot_demand(spark, tables).collect()}
    assert sorted(pivot) == [101, 102, 103]
    assert pivot[101]["dem_1"] == 5
    assert sorted(pivot[101]) == ["dem_1", "dem_27", "dem_28", "dem_4", "dem_99"]


def test_all_null_measures_give_zero_and_no_rows_give_null(spark, scratch):
    tables = write_tables(spark, scratch)
    pivot = {r.cod: r.measures for r in demand.pivot_demand(spark, tables).collect()}
    assert pivot[102]["dem_4"] == 0
    assert pivot[102]["dem_1"] is None


def test_grade_without_rows_totals_zero_and_is_not_in_the_document(spark, scratch):
    rows = [r for r in GOLDEN["waitlist"] if r[1] != 28]
    tables = write_tables(spark, scratch, {"waitlist": rows})
    row = _one(demand.totals_report(spark, tables))
    assert row.dem_28 == 0 and row.dem_total == 23
    doc = json.loads(_one(demand.demand_document(spark, tables)).document)
    assert all("dem_28" not in v for k, v in doc.items() if k != "updated_at")


def test_repartitioned_inputs_give_the_same_document(spark, scratch):
    tables = write_tables(spark, scratch)
    before = json.loads(_one(demand.demand_document(spark, tables)).document)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = json.loads(_one(demand.demand_document(spark, tables)).document)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_repeated_school_fails_the_map_and_is_reported(spark, scratch):
    dup = GOLDEN["school_units"] + [(9, 103, "Sem Mapa", 10, "CEI", None, -46.5, "Rua Três, 3")]
    tables = write_tables(spark, scratch, {"school_units": dup})
    with pytest.raises(FAILS, match="repeated key"):
        schools.school_map(spark, tables, 3).collect()
    with pytest.raises(FAILS, match="repeated key"):
        schools.keyed_document(spark, tables).collect()
    problems = validation.snapshot_validation(spark, tables).collect()
    assert [(r.check, r.value, r.rows) for r in problems] == [("repeated_school", "103", 2)]


def test_empty_freshness_fails(spark, scratch):
    tables = write_tables(spark, scratch, {"status_updates": []})
    with pytest.raises(FAILS, match="empty"):
        demand.first_record(spark, tables).collect()
    with pytest.raises(FAILS, match="empty"):
        demand.demand_document(spark, tables).collect()
    problems = validation.snapshot_validation(spark, tables).collect()
    assert [(r.check, r.value, r.rows) for r in problems] == [("empty_freshness", None, 0)]


def test_null_first_freshness_value_is_published_as_null(spark, scratch):
    tables = write_tables(spark, scratch, {"status_updates": [(5, None), (7, "2024-03-09")]})
    doc = json.loads(_one(demand.demand_document(spark, tables)).document)
    assert "updated_at" in doc and doc["updated_at"] is None


def test_latitude_without_longitude_gives_null_geometry(spark, scratch):
    units = [(0, 101, "Ipê Amarelo", 10, "CEI", -23.55, None, "x"), (1, 102, "B", 11, "CRP", -23.6, float("nan"), "y")]
    tables = write_tables(spark, scratch, {"school_units": units})
    feats = _features(spark, tables)
    assert [f["geometry"] for f in feats] == [None, None]


def test_nan_latitude_is_not_located(spark, scratch):
    units = GOLDEN["school_units"] + [(4, 105, "NaN lat", 10, "CEI", float("nan"), -46.5, "z")]
    tables = write_tables(spark, scratch, {"school_units": units})
    assert sorted(f["properties"]["cod"] for f in _features(spark, tables)) == ["101", "102", "104"]


def test_only_null_contact_gives_a_list_with_null(spark, scratch):
    tables = write_tables(spark, scratch, {"school_contacts": [(0, 102, "phone", None, None)]})
    ct = {f["properties"]["cod"]: f["properties"]["ct"] for f in _features(spark, tables)}
    assert ct == {"101": "", "102": [None], "104": ""}


def test_school_without_name_has_null_name(spark, scratch):
    units = [(0, 101, None, None, None, -23.55, -46.63, None)]
    tables = write_tables(spark, scratch, {"school_units": units})
    props = _features(spark, tables)[0]["properties"]
    assert props["nome"] is None and props["tipo"] is None and props["tipo_cd"] is None and props["end"] is None


def test_no_located_school_gives_empty_features(spark, scratch):
    units = [(0, 101, "A", 10, "CEI", None, -46.63, "x")]
    tables = write_tables(spark, scratch, {"school_units": units})
    docs = schools.school_map(spark, tables, 2).collect()
    assert [json.loads(r.document) for r in docs] == [{"features": [], "type": "FeatureCollection"}] * 2


def test_more_demand_shards_than_schools_are_all_valid(spark, scratch):
    tables = write_tables(spark, scratch)
    rows = demand.demand_document(spark, tables, n=5).collect()
    assert sorted(r.shard for r in rows) == [0, 1, 2, 3, 4]
    for r in rows:
        assert json.loads(r.document)["updated_at"] == "2024-03-02T00:00:00-03:00"


def test_contact_lists_keep_order_repeats_and_nulls(spark, scratch):
    tables = write_tables(spark, scratch)
    lists = {r.cod: r.ct for r in schools.collect_ordered(spark, tables).collect()}
    assert lists == {101: ["5550-0002", "5550-0001", None, "5550-0002"], 104: ["5550-0004"], 999: ["5550-0009"]}
    joined = {r.cod: r.ct for r in schools.join_contacts(spark, tables).collect()}
    assert joined == {101: lists[101], 102: None, 103: None, 104: lists[104]}


def test_decode_rejects_text_that_is_not_a_list_of_strings(spark):
    from snapweave.plans.schools import decode_json_arrays

    ok = spark.createDataFrame([(1, '["a", null, " 0b "]'), (2, "[]")], "cod BIGINT, ct_json STRING")
    assert {r.cod: r.ct for r in decode_json_arrays(ok).collect()} == {1: ["a", None, " 0b "], 2: []}
    for bad in ["[1, 2]", '{"a": 1}', "not json", '[["a"]]']:
        df = spark.createDataFrame([(1, bad)], "cod BIGINT, ct_json STRING")
        with pytest.raises(FAILS):
            decode_json_arrays(df).collect()


def test_measures_keep_every_label_of_every_table(spark, scratch):
    tables = write_tables(spark, scratch)
    rows = {r.cod: r.measures for r in demand.joined_measures(spark, tables).collect()}
    assert sorted(rows) == [101, 102, 103]
    assert rows[103] == {"dem_1": None, "dem_4": None, "dem_27": None, "dem_28": 13, "dem_99": 17,
                         "mat_1": None, "mat_27": None, "vag_1": 0}


def test_school_without_code_is_left_out_of_the_documents(spark, scratch):
    units = GOLDEN["school_units"] + [(9, None, "Sem Código", 10, "CEI", -23.5, -46.5, "z")]
    tables = write_tables(spark, scratch, {"school_units": units})
    rows = schools.school_map(spark, tables, 2).collect()
    assert sorted(r.shard for r in rows) == [0, 1]
    assert sorted(f["properties"]["cod"] for f in _features(spark, tables, 2)) == ["101", "102", "104"]
    keyed = schools.keyed_document(spark, tables, 2).collect()
    assert sorted(r.shard for r in keyed) == [0, 1]
    assert sorted(k for r in keyed for k in json.loads(r.document)) == ["101", "102", "103", "104"]
