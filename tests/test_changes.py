"""Changes between two demand exports, and the audit of fact rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapweave.operators.aggregate import cell_sums, tagged_facts
from snapweave.plans import changes
from snapweave.sources.tables import DEMAND, REQUIRED
from tests.tables import SCHEMAS, write_tables

ROWS = st.lists(st.tuples(st.sampled_from([None, 1, 2]), st.sampled_from([None, 4, 5]), st.sampled_from([None, 0, 1, 2]), st.none()), max_size=8)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS, ROWS)
def test_changes_lead_from_the_earlier_demand_to_the_later(spark, before, after):
    exports = [spark.createDataFrame(rows, SCHEMAS["waitlist"]) for rows in (before, after)]

    def demand(export):
        return cell_sums(tagged_facts([(export, *REQUIRED[DEMAND])])).select("cod", "grade", F.col("s").alias("demand"))

    found = changes.demand_changes(*exports)
    assert all(r.before != r.after for r in found.collect())
    got = changes.apply_changes(demand(exports[0]), found).collect()
    assert sorted(got) == sorted(demand(exports[1]).collect())


def test_no_rows_differ_from_no_demand(spark):
    # Made-up exports.
    before = spark.createDataFrame([(1, 4, None, None), (2, 4, 3, None), (3, 4, 1, None), (3, 4, 1, None)], SCHEMAS["waitlist"])
    after = spark.createDataFrame([(2, 4, 3, None), (3, 4, 2, None), (5, 1, 0, None)], SCHEMAS["waitlist"])
    assert sorted(map(tuple, changes.demand_changes(before, after).collect())) == [(1, 4, 0, None), (5, 1, None, 0)]


def test_each_row_gets_its_first_outcome(spark, scratch):
    # Made-up rows, one for each outcome, and a school listed twice.
    tables = write_tables(spark, scratch, {
        "waitlist": [(None, None, 1, None), (1, None, 2, None), (1, 4, None, None), (1, 4, 3, None), (2, 4, 4, None), (3, 4, 5, None)],
        "enrolments": [(4, 4, 6), (4, None, 7)],
        "vacancies": [("1", "4", "8"), ("NA", "4", "9")],
        "school_units": [(0, 1, None, None, None, None, 1.0, None), (1, 1, None, None, None, 1.0, 1.0, None), (2, 3, None, None, None, float("nan"), 1.0, None)],
    })
    assert sorted(map(tuple, changes.coverage_audit(spark, tables).collect())) == [
        ("enrolments", "no_demand", 1, 1, 6), ("enrolments", "no_grade", 1, 1, 7),
        ("vacancies", "no_code", 1, 0, 9), ("vacancies", "shown", 1, 1, 8),
        ("waitlist", "no_code", 1, 0, 1), ("waitlist", "no_grade", 1, 1, 2), ("waitlist", "not_located", 1, 1, 5),
        ("waitlist", "shown", 2, 1, 3), ("waitlist", "unknown_school", 1, 1, 4)]
