"""One school holding a third of the rows: results stay exact.

The rows are generated by Spark (made-up codes and numbers); DuckDB computes the
expected result over the same files.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from snapweave.operators import aggregate as agg
from snapweave.plans import demand, demand_sql, schools, schools_sql
from tests.oracle import assert_same, duck
from tests.tables import write_tables

N = 300_000


def _skewed_tables(spark, folder: str) -> str:
    write_tables(spark, folder)
    ids = spark.range(N)
    hot = F.col("id") % 3 == 0
    code = F.when(hot, F.lit(100)).otherwise(F.col("id") % 997 + 200)
    waitlist = ids.select(
        code.alias("cd_unidade_educacao"),
        F.element_at(F.array(*[F.lit(g) for g in (1, 4, 27, 28, 5)]), (F.col("id") % 5 + 1).cast("int")).alias(
            "cd_serie_ensino"
        ),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.col("id") % 9 + 1).cast("bigint").alias("count"),
        F.lit(None).cast("timestamp").alias("dt_status_solicitacao"),
    )
    contacts = ids.select(
        ((F.col("id") * 7) % (N + 1)).alias("seq"),
        code.alias("cd_unidade_educacao"),
        F.lit("TELEFONE").alias("dc_tipo_dispositivo_comunicacao"),
        F.when(F.col("id") % 13 == 0, F.lit(None)).otherwise(F.format_string("5550-%04d", F.col("id") % 10000))
        .alias("dc_dispositivo"),
        F.lit(None).cast("string").alias("cd_ramal"),
    )
    waitlist.repartition(8).write.mode("overwrite").parquet(f"{folder}/waitlist.parquet")
    contacts.repartition(8).write.mode("overwrite").parquet(f"{folder}/school_contacts.parquet")
    return folder


def test_hot_school_pivot_and_lists_are_exact(spark, scratch):
    tables = _skewed_tables(spark, scratch)
    con = duck(tables)
    assert_same(demand.pivot_demand(spark, tables), con, demand_sql.PIVOT_DEMAND_SQL)
    assert_same(demand.totals_report(spark, tables), con, demand_sql.TOTALS_REPORT_SQL)
    assert_same(schools.collect_ordered(spark, tables), con, schools_sql.COLLECT_ORDERED_SQL)


def test_hot_school_list_over_many_chunks(spark, scratch):
    tables = _skewed_tables(spark, scratch)
    contacts = spark.read.parquet(f"{tables}/school_contacts.parquet")
    got = agg.collect_ordered(contacts, "cd_unidade_educacao", "seq", "dc_dispositivo", chunk=1_000)
    assert_same(got, duck(tables), schools_sql.COLLECT_ORDERED_SQL)
