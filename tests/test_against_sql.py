"""Each query against its reference SQL, at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from snapweave.plans import changes, demand, demand_sql, places, places_sql, schools, schools_sql, validation, validation_sql, waiting
from tests.oracle import assert_same, duck

CASES = {
    "pivot_demand": (demand.pivot_demand, demand_sql.PIVOT_DEMAND_SQL, ()),
    "pivot_enrolment": (demand.pivot_enrolment, demand_sql.PIVOT_ENROLMENT_SQL, ()),
    "pivot_places": (demand.pivot_places, demand_sql.PIVOT_PLACES_SQL, ()),
    "join_measures": (demand.joined_measures, demand_sql.JOIN_MEASURES_SQL, ()),
    "attach_freshness": (demand.attach_freshness, demand_sql.ATTACH_FRESHNESS_SQL, ()),
    "column_totals": (demand.column_totals, demand_sql.COLUMN_TOTALS_SQL, ()),
    "grand_total": (demand.grand_total, demand_sql.GRAND_TOTAL_SQL, ()),
    "totals_report": (demand.totals_report, demand_sql.TOTALS_REPORT_SQL, ()),
    "first_record": (demand.first_record, demand_sql.FIRST_RECORD_SQL, ()),
    "measure_labels": (demand.measure_labels, demand_sql.MEASURE_LABELS_SQL, ()),
    "coerce_types": (demand.coerce_places, demand_sql.COERCE_TYPES_SQL, ()),
    "select_required": (demand.select_required_demand, demand_sql.SELECT_REQUIRED_SQL, ()),
    "key_by": (demand.key_enrolment, demand_sql.KEY_BY_SQL, ()),
    "collect_ordered": (schools.collect_ordered, schools_sql.COLLECT_ORDERED_SQL, ()),
    "contact_records": (schools.contact_records, schools_sql.CONTACT_RECORDS_SQL, ()),
    "decode_json_array": (schools.decode_json_array, schools_sql.DECODE_JSON_ARRAY_SQL, ()),
    "encode_json_array": (schools.encode_json_arrays, schools_sql.ENCODE_JSON_ARRAY_SQL, ("ct_json",)),
    "duplicate_keys": (schools.duplicate_keys, schools_sql.DUPLICATE_KEYS_SQL, ()),
    "join_contacts": (schools.join_contacts, schools_sql.JOIN_CONTACTS_SQL, ()),
    "default_contacts": (schools.default_contacts, schools_sql.DEFAULT_CONTACTS_SQL, ("ct",)),
    "filter_located": (schools.filter_located, schools_sql.FILTER_LOCATED_SQL, ()),
    "key_to_string": (schools.key_to_string, schools_sql.KEY_TO_STRING_SQL, ()),
    "rename_columns": (schools.rename_contacts, schools_sql.RENAME_COLUMNS_SQL, ()),
    "point_geometry": (schools.point_geometries, schools_sql.POINT_GEOMETRY_SQL, ()),
    "pack_properties": (schools.pack_properties, schools_sql.PACK_PROPERTIES_SQL, ()),
    "point_features": (schools.point_features, schools_sql.POINT_FEATURES_SQL, ("feature",)),
    "encode_sorted_json": (schools.encode_sorted_json, schools_sql.ENCODE_SORTED_JSON_SQL, ("feature_json",)),
    "snapshot_validation": (validation.snapshot_validation, validation_sql.SNAPSHOT_VALIDATION_SQL, ()),
    "run_log": (demand.run_log, demand_sql.RUN_LOG_SQL, ()),
    "waiting_since": (waiting.waiting_since, waiting.WAITING_SINCE_SQL, ()),
    "coverage_audit": (changes.coverage_audit, changes.COVERAGE_AUDIT_SQL, ()),
    "map_tiles": (places.map_tiles, places_sql.MAP_TILES_SQL, ()),
    # Both engines' trigonometric functions may differ in the last digits.
    "nearest_free_place": (
        lambda spark, t: places.nearest_free_place(spark, t).withColumn("distance_m", F.round("distance_m", 5)),
        f"SELECT * REPLACE (round(distance_m, 5) AS distance_m) FROM ({places_sql.NEAREST_FREE_PLACE_SQL})", ()
    ),
    "measures_from_cells": (
        lambda spark, t: demand.measures_from_cells(demand.measure_cells(spark, t)), demand_sql.JOIN_MEASURES_SQL, ()
    ),
    "totals_from_cells": (
        lambda spark, t: demand.totals_from_cells(demand.measure_cells(spark, t)), demand_sql.TOTALS_REPORT_SQL, ()
    ),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, scale, name):
    query, sql, json_cols = CASES[name]
    tables = f"{data_root}/{scale}"
    assert_same(query(spark, tables), duck(tables), sql, json_cols)
