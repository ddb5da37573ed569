"""Periods of equal demand against day-by-day sums, in bulk and one day at a time."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snapweave.plans import history

DAYS = [dt.date(2024, 2, 26) + dt.timedelta(days=i) for i in range(7)]
PERIODS = "cod long, grade int, first_day date, last_day date, demand long"
ROWS = st.lists(
    st.tuples(st.sampled_from([None, 1, 2]), st.sampled_from([None, 4]), st.sampled_from([None, 0, 1, 2]),
              st.sampled_from([None, *DAYS]), st.sampled_from(DAYS)),
    max_size=9)


def exports(rows: list[tuple]) -> dict:
    """The demand of each day, summed row by row."""
    days = {day: Counter() for day in DAYS}
    for cod, grade, n, first, last in rows:
        if None not in (cod, grade, first):
            for day in DAYS:
                if first <= day <= last:
                    days[day][cod, grade] += n or 0
    return days


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS)
def test_every_day_reads_back_and_periods_are_as_long_as_can_be(spark, rows):
    table = spark.createDataFrame(rows, "cod long, grade int, count long, first_day date, last_day date")
    found = [tuple(r) for r in history.demand_periods(table).collect()]
    back = {day: Counter() for day in DAYS}
    for cod, grade, first, last, demand in found:
        assert first <= last
        for day in DAYS:
            if first <= day <= last:
                assert (cod, grade) not in back[day]
                back[day][cod, grade] = demand
    want = exports(rows)
    assert {day: dict(sums) for day, sums in back.items()} == {day: dict(sums) for day, sums in want.items()}
    starts = {(cod, grade, first): demand for cod, grade, first, _, demand in found}
    assert all(starts.get((cod, grade, last + dt.timedelta(days=1))) != demand for cod, grade, _, last, demand in found)


def test_adding_days_one_by_one_gives_the_same_history(spark):
    # Made-up rows: a demand that stays, one that pauses, one that drops to 0 and one whose rows change but not their sum.
    rows = [(1, 4, 3, DAYS[0], DAYS[6]), (2, 4, 2, DAYS[0], DAYS[1]), (2, 4, 2, DAYS[3], DAYS[4]), (3, 1, 5, DAYS[1], DAYS[2]),
            (3, 1, None, DAYS[1], DAYS[5]), (4, 1, 7, DAYS[0], DAYS[2]), (4, 1, 7, DAYS[3], DAYS[5])]
    grown = spark.createDataFrame([], PERIODS)
    for day, sums in exports(rows).items():
        today = spark.createDataFrame([(*cell, n) for cell, n in sums.items()], "cod long, grade int, demand long")
        grown = spark.createDataFrame(history.add_day(grown, today, day).collect(), PERIODS)
    bulk = history.demand_periods(spark.createDataFrame(rows, "cod long, grade int, count long, first_day date, last_day date"))
    assert sorted(grown.collect()) == sorted(bulk.collect())
    assert sorted(map(tuple, history.demand_on(grown, DAYS[5]).collect())) == [(1, 4, 3), (3, 1, 0), (4, 1, 7)]
