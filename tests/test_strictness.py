"""Inputs that must fail, and unusual ones that must read back exactly."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from snapweave.functions.coerce import integral_or_fail, is_bad_number
from snapweave.functions.json_text import decode_json_string_array
from snapweave.operators.aggregate import first_record, pivot_sum
from snapweave.plans import ingest
from snapweave.plans.demand import type_places
from snapweave.sources.csv_export import read_csv_export
from snapweave.sources.json_export import read_json_array


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)
    return os.path.dirname(path)


def test_a_pivot_returns_every_category(spark):
    facts = spark.range(10_001).select(F.lit(7).cast("long").alias("k"), F.col("id").cast("int").alias("g"), F.lit(1).cast("long").alias("v"))
    measures = pivot_sum(facts, "k", "g", "v", "x_").first()["measures"]
    assert measures == {f"x_{i}": 1 for i in range(10_001)}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("text", ["18\n", "3000000000", "-5", "1" * 50])
def test_other_text_and_large_numbers_fail_under_any_setting(spark, ansi, text):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="not an integer"):
            spark.createDataFrame([(text,)], "t string").select(integral_or_fail("t", "int", "t")).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_a_final_line_break_is_reported(spark):
    assert spark.createDataFrame([("18\n",)], "t string").select(is_bad_number("t")).first()[0]


def test_negative_numbers_and_paths_with_spaces_read_back(spark, scratch):
    folder = _write(f"{scratch}/sp ace/a.csv", "cd_unidade_educacao,cd_serie_ensino,count\n-3,1,-2\n")
    assert [tuple(r) for r in ingest.scan_demand_export(spark, folder).collect()] == [(-3, 1, -2)]


def test_quoted_line_breaks_in_contacts_read_back(spark, scratch):
    head = "seq,cd_unidade_educacao,dc_tipo_dispositivo_comunicacao,dc_dispositivo,cd_ramal\n"
    folder = _write(f"{scratch}/contacts/a.csv", head + '0,5,phone,"12\n34",\n')
    assert ingest.ingest_contacts_export(spark, folder).first()["num"] == "12\n34"


def test_a_uniform_header_is_checked(spark, scratch):
    _write(f"{scratch}/two/a.csv", "a,b\n1,2\n")
    folder = _write(f"{scratch}/two/b.csv", "b,a\n2,1\n")
    with pytest.raises(Exception):
        read_csv_export(spark, folder, ["a", "b"], uniform_header=True).collect()


@pytest.mark.parametrize("after", [' [{"a": "2"}]', " junk ]", "} junk ]", ' , [{"a": "2"}]', " ]"])
def test_text_after_a_json_array_fails(spark, scratch, after):
    folder = _write(f"{scratch}/{abs(hash(after))}/a.json", '[{"a": "1"}]' + after)
    with pytest.raises(Exception, match="not a JSON array"):
        read_json_array(spark, folder, ["a"]).collect()
    text = spark.createDataFrame([('["1"]' + after.replace('{"a": "2"}', '"2"'),)], "t string")
    with pytest.raises(Exception, match="not a JSON array"):
        text.select(decode_json_string_array("t")).collect()


def test_counting_the_first_record_of_nothing_fails(spark):
    empty = spark.createDataFrame([], "seq long, v string")
    with pytest.raises(Exception, match="no first record"):
        first_record(empty, "seq", "v").count()


def test_numbers_too_large_fail_also_in_rows_without_a_school(spark):
    types = "cd_escola string, cd_serie_ensino string, sum string"
    good = spark.createDataFrame([("0012", "4.", "18.000"), ("NaN", "-1.#IND", "1.#QNAN"), (None, "", "NA")], types)
    assert [tuple(r) for r in type_places(good).collect()] == [(12, 4, 18), (None, None, None), (None, None, None)]
    for bad in [("1", "3000000000", "1"), (None, "1", "1" * 20), ("NA", "1", "-1"), ("1", "1", "1\n"), ("1", "1", "1.05")]:
        with pytest.raises(Exception, match="not an integer"):
            type_places(spark.createDataFrame([bad], types)).where("cd_escola IS NOT NULL").select("cd_escola").collect()


def test_string_arrays_of_any_length_read_back(spark):
    # Made-up texts: escapes, spaces, brackets inside strings, one very long string and very many of them.
    lists = [[], [None], ['a"],["b', None, "\\", "é\n"], ["x" * 5_000_000], ["\\\""] * 500_000]
    texts = [(i, json.dumps(v, separators=(" , ", ": "))) for i, v in enumerate(lists)]
    parsed = spark.createDataFrame(texts, "i int, t string").select("i", decode_json_string_array("t").alias("v")).collect()
    assert {r.i: r.v for r in parsed} == dict(enumerate(lists))
    for bad in ("[1]", '["a",]', '[["a"]]', '{"a": "b"}', "null", "", '["a" "b"]', '["\\x"]', '["a"'):
        with pytest.raises(Exception, match="not a JSON array"):
            spark.createDataFrame([(bad,)], "t string").select(decode_json_string_array("t")).collect()
