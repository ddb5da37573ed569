"""Since when children have been waiting, per school and grade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapweave.operators.reshape import select_required

DAY = 86_400_000_000

WAITING_SINCE_SQL = """
WITH dated AS (
  SELECT cd_unidade_educacao AS cod, cd_serie_ensino AS grade, dt_status_solicitacao AS date, sum("count") AS n
  FROM waitlist
  WHERE cd_unidade_educacao IS NOT NULL AND cd_serie_ensino IS NOT NULL AND dt_status_solicitacao IS NOT NULL AND "count" > 0
  GROUP BY ALL),
ranked AS (
  SELECT *, sum(n) OVER (PARTITION BY cod, grade ORDER BY date) AS until, sum(n) OVER (PARTITION BY cod, grade) AS total
  FROM dated)
SELECT cod, grade, sum(n)::BIGINT AS children, min(date) AS oldest, min(date) FILTER (2 * until >= total) AS median
FROM ranked GROUP BY cod, grade
"""


def waiting_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Children waiting, and the oldest and median status date over them, per school and grade.

    The median is the earliest date by which at least half of the children had been
    waiting. Sums per day tell on which day it lies, and only that day's dates are
    ranked, so a school with a large share of all rows is never sorted as a whole.
    """
    table = spark.read.parquet(f"{tables_dir}/waitlist.parquet")
    rows = select_required(table, ["cd_unidade_educacao", "cd_serie_ensino", "count", "dt_status_solicitacao"]).toDF("cod", "grade", "n", "date")
    rows = rows.where("cod IS NOT NULL AND grade IS NOT NULL AND date IS NOT NULL AND n > 0")
    rows = rows.withColumn("day", F.floor(F.unix_micros("date") / DAY))
    cell = Window.partitionBy("cod", "grade")
    days = rows.groupBy("cod", "grade", "day").agg(F.sum("n").alias("n"), F.min("date").alias("oldest"))
    days = days.select(
        "cod", "grade", "day", F.sum("n").over(cell).alias("children"), F.min("oldest").over(cell).alias("oldest"),
        F.sum("n").over(cell.orderBy("day")).alias("until"), (F.sum("n").over(cell.orderBy("day")) - F.col("n")).alias("before"))
    middle = days.where("2 * until >= children AND 2 * before < children").drop("until")
    dates = rows.groupBy("cod", "grade", "day", "date").agg(F.sum("n").alias("n")).join(middle, ["cod", "grade", "day"])
    ranked = dates.withColumn("until", F.col("before") + F.sum("n").over(cell.orderBy("date")))
    return ranked.where("2 * until >= children").groupBy("cod", "grade", "children", "oldest").agg(F.min("date").alias("median"))
