"""Landed export tables, one Parquet dataset per export.

A run reads the six exports of one snapshot from a folder holding
``<name>.parquet`` datasets. Only the columns a query selects are read: Spark
prunes the rest at the Parquet scan and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapweave.operators.reshape import select_required

# Export names and the columns each job needs from them.
DEMAND = "waitlist"
ENROLMENT = "enrolments"
PLACES = "vacancies"
FRESHNESS = "status_updates"
SCHOOLS = "school_units"
CONTACTS = "school_contacts"

REQUIRED = {
    DEMAND: ("cd_unidade_educacao", "cd_serie_ensino", "count"),
    ENROLMENT: ("cd_escola", "cd_serie_ensino", "sum"),
    PLACES: ("cd_escola", "cd_serie_ensino", "sum"),
    FRESHNESS: ("seq", "dt_status_solicitacao"),
    SCHOOLS: (
        "seq",
        "cd_unidade_educacao",
        "nm_exibicao_unidade_educacao",
        "tp_escola",
        "sg_tp_escola",
        "cd_latitude",
        "cd_longitude",
        "endereco_completo",
    ),
    CONTACTS: ("seq", "cd_unidade_educacao", "dc_tipo_dispositivo_comunicacao", "dc_dispositivo", "cd_ramal"),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed export with exactly its required columns, in a fixed order."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return select_required(df, REQUIRED[name], what=name)
