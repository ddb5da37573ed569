"""Demand over time: one row per period in which a school and grade's demand stayed the same.

A history takes the place of the documents that each daily run would overwrite. The
demand of any past day can be read back from it, and it grows with what changes, not
with the number of runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COLUMNS = ("cod", "grade", "first_day", "last_day", "demand")


def demand_periods(rows: DataFrame) -> DataFrame:
    """``(cod, grade, first_day, last_day, demand)`` from rows that stay in the exports for a while.

    ``rows`` has ``cod``, ``grade``, ``count`` and the first and last day (``first_day``,
    ``last_day``) whose exports hold the row. Rows with a null among code, grade and days
    are left out; a null count is 0. Days without any row of a school and grade lie in no
    period, unlike days with a demand of 0.

    Each row is counted where it comes and where it goes rather than on every day between.
    These are summed per day first, so a school and grade has one row per day at most,
    however many rows its exports hold.
    """
    rows = rows.where("cod IS NOT NULL AND grade IS NOT NULL AND first_day <= last_day")
    n = F.coalesce("count", F.lit(0)).cast("bigint")
    one = F.lit(1).cast("bigint")
    comes = F.struct(F.col("first_day").alias("day"), n.alias("n"), one.alias("rows"))
    goes = F.struct(F.date_add("last_day", 1).alias("day"), (-n).alias("n"), (-one).alias("rows"))
    steps = rows.select("cod", "grade", F.inline(F.array(comes, goes))).groupBy("cod", "grade", "day").agg(F.sum("n").alias("n"), F.sum("rows").alias("rows"))
    cell = Window.partitionBy("cod", "grade").orderBy("day")
    until = cell.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = steps.select("cod", "grade", "day", F.when(F.sum("rows").over(until) > 0, F.sum("n").over(until)).alias("demand"))
    changes = days.withColumn("before", F.lag("demand").over(cell)).where(~F.col("demand").eqNullSafe(F.col("before")))
    periods = changes.select("cod", "grade", F.col("day").alias("first_day"), F.date_sub(F.lead("day").over(cell), 1).alias("last_day"), "demand")
    return periods.where("demand IS NOT NULL")


def add_day(history: DataFrame, demand: DataFrame, day: dt.date) -> DataFrame:
    """``history`` with one more day: ``demand`` holds that day's ``(cod, grade, demand)``.

    ``day`` must come after all days of the history. Only periods that lasted until the
    day before can go on, so only these are compared with the new demand.
    """
    lasting = F.col("last_day") == F.lit(day - dt.timedelta(days=1))
    today = demand.select("cod", "grade", F.lit(day).alias("first_day"), F.lit(day).alias("last_day"), "demand")
    recent = history.where(lasting).select(*COLUMNS).union(today)
    recent = recent.groupBy("cod", "grade", "demand").agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    return history.where(~lasting).select(*COLUMNS).union(recent.select(*COLUMNS))


def demand_on(history: DataFrame, day: dt.date) -> DataFrame:
    """``(cod, grade, demand)`` as it was on one day."""
    return history.where(F.lit(day).between(F.col("first_day"), F.col("last_day"))).select("cod", "grade", "demand")
