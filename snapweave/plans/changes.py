"""What changed between two demand exports, and how much of all exports the documents show."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapweave.functions.geo import has_value
from snapweave.operators.aggregate import cell_sum, tagged_facts
from snapweave.operators.reshape import select_required
from snapweave.plans.demand import fact_sources
from snapweave.plans.demand_sql import TYPED_PLACES_SQL
from snapweave.sources.tables import DEMAND, ENROLMENT, PLACES, REQUIRED, SCHOOLS, read_table

#: Outcomes of a fact row, in the order in which they are tried; rows with none of them are shown.
OUTCOMES = ("no_code", "no_grade", "no_demand", "unknown_school", "not_located", "shown")

COVERAGE_AUDIT_SQL = f"""
WITH facts AS (
  SELECT 'waitlist' AS source, cd_unidade_educacao AS cod, cd_serie_ensino AS grade, "count" AS v FROM waitlist
  UNION ALL SELECT 'enrolments', cd_escola, cd_serie_ensino, "sum" FROM enrolments
  UNION ALL SELECT 'vacancies', * FROM ({TYPED_PLACES_SQL})),
decided AS (
  SELECT *, CASE
    WHEN cod IS NULL THEN 'no_code' WHEN grade IS NULL THEN 'no_grade'
    WHEN cod NOT IN (SELECT cod FROM facts WHERE source = 'waitlist' AND cod IS NOT NULL AND grade IS NOT NULL) THEN 'no_demand'
    WHEN cod NOT IN (SELECT cd_unidade_educacao FROM school_units WHERE cd_unidade_educacao IS NOT NULL) THEN 'unknown_school'
    WHEN cod NOT IN (SELECT cd_unidade_educacao FROM school_units WHERE cd_unidade_educacao IS NOT NULL AND cd_latitude IS NOT NULL AND NOT isnan(cd_latitude))
      THEN 'not_located'
    ELSE 'shown' END AS outcome
  FROM facts)
SELECT source, outcome, count(*) AS rows, count(DISTINCT cod) AS schools, coalesce(sum(v), 0)::BIGINT AS total
FROM decided GROUP BY source, outcome
"""


def demand_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(cod, grade, before, after)`` for every school and grade whose demand differs between two exports.

    Both exports have the demand export's columns. A side is null where its export has
    no row of that school and grade, which differs from a demand of 0. Both are summed
    together, so a school with very many rows costs one partial row per task.
    """
    names = REQUIRED[DEMAND]
    facts = tagged_facts([(select_required(df, names, DEMAND), *names) for df in (before, after)])
    sums = facts.groupBy("cod", "grade").agg(*[cell_sum("v", F.col("src") == i).alias(name) for i, name in enumerate(("before", "after"))])
    return sums.where(~F.col("before").eqNullSafe(F.col("after")))


def apply_changes(demand: DataFrame, changes: DataFrame) -> DataFrame:
    """The later ``(cod, grade, demand)`` from the earlier one and the changes between them."""
    both = demand.join(changes, ["cod", "grade"], "full")
    changed = F.col("before").isNotNull() | F.col("after").isNotNull()
    return both.select("cod", "grade", F.when(changed, F.col("after")).otherwise(F.col("demand")).alias("demand")).where("demand IS NOT NULL")


def coverage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(source, outcome, rows, schools, total)``: whether the map shows each fact row's school, or why not.

    Facts are first summed per source and school, apart for rows with and without a
    grade. All rows of one such sum have the same outcome, so the rest of the work is
    on schools, however many rows one of them has.
    """
    sources = zip((DEMAND, ENROLMENT, PLACES), fact_sources(spark, tables_dir), strict=True)
    facts = None
    for name, s in sources:
        own = s.df.select(F.lit(name).alias("source"), F.col(s.key).alias("cod"), F.col(s.category).isNull().alias("gradeless"), F.col(s.value).alias("v"))
        facts = own if facts is None else facts.union(own)
    sums = facts.groupBy("source", "cod", "gradeless").agg(F.count("*").alias("rows"), F.coalesce(F.sum("v"), F.lit(0)).alias("total"))
    demanded = F.max((F.col("source") == DEMAND) & ~F.col("gradeless")).over(Window.partitionBy("cod"))
    # Codes are null in three sums at most, so no task gets many of them.
    sums = sums.withColumn("demanded", demanded)
    directory = read_table(spark, tables_dir, SCHOOLS).where("cd_unidade_educacao IS NOT NULL")
    known = directory.groupBy(F.col("cd_unidade_educacao").alias("cod")).agg(F.max(has_value("cd_latitude")).alias("located"))
    tests = (F.col("cod").isNull(), F.col("gradeless"), ~F.col("demanded"), F.col("located").isNull(), ~F.col("located"))
    outcome = F.coalesce(*[F.when(test, name) for test, name in zip(tests, OUTCOMES, strict=False)], F.lit(OUTCOMES[-1]))
    decided = sums.join(known, "cod", "left").withColumn("outcome", outcome)
    return decided.groupBy("source", "outcome").agg(F.sum("rows").alias("rows"), F.count("cod").alias("schools"), F.sum("total").alias("total"))
