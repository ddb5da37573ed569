"""Build small export tables for tests, written as Parquet under a scratch folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

SCHEMAS = {
    "waitlist": "cd_unidade_educacao BIGINT, cd_serie_ensino INT, count BIGINT, dt_status_solicitacao TIMESTAMP",
    "enrolments": "cd_escola BIGINT, cd_serie_ensino INT, sum BIGINT",
    "vacancies": "cd_escola STRING, cd_serie_ensino STRING, sum STRING",
    "status_updates": "seq BIGINT, dt_status_solicitacao STRING",
    "school_units": (
        "seq BIGINT, cd_unidade_educacao BIGINT, nm_exibicao_unidade_educacao STRING, tp_escola BIGINT, "
        "sg_tp_escola STRING, cd_latitude DOUBLE, cd_longitude DOUBLE, endereco_completo STRING"
    ),
    "school_contacts": (
        "seq BIGINT, cd_unidade_educacao BIGINT, dc_tipo_dispositivo_comunicacao STRING, dc_dispositivo STRING, "
        "cd_ramal STRING"
    ),
}

STAMP = dt.datetime(2024, 3, 1, 12, 0, 0)

# Made-up schools, numbers and addresses for the tests; the same rows as the
# worked example in the project notes: a repeated cell, a null measure, a grade
# outside the totals, a school without latitude, unsorted and null contacts.
GOLDEN = {
    "waitlist": [
        (101, 1, 2, STAMP), (101, 1, 3, STAMP), (101, 4, 7, STAMP), (102, 27, 11, STAMP),
        (102, 4, None, STAMP), (103, 28, 13, STAMP), (103, 99, 17, STAMP),
    ],
    "enrolments": [(101, 1, 20), (102, 27, 30), (104, 1, 40)],
    "vacancies": [("101", "1", "25"), ("103", "1", "0")],
    "status_updates": [
        (0, "2024-03-02T00:00:00-03:00"), (1, "2024-03-09T00:00:00-03:00"), (2, "2024-03-01T00:00:00-03:00"),
    ],
    "school_units": [
        (0, 101, "Ipê Amarelo", 10, "CEI", -23.55, -46.63, 'Praça "Central", 1'),
        (1, 102, "Girassol", 11, "CRP", -23.6, -46.7, "Rua Dois, 2"),
        (2, 103, "Sem Mapa", 10, "CEI", None, -46.5, "Rua Três, 3"),
        (3, 104, "Sem Espera", 10, "CEI", -23.45, -46.55, "Rua Quatro, 4"),
    ],
    "school_contacts": [
        (0, 101, "phone", "5550-0002", None), (1, 104, "phone", "5550-0004", None),
        (2, 101, "fax", "5550-0001", "12"), (3, 101, "phone", None, None),
        (4, 101, "phone", "5550-0002", None), (5, 999, "phone", "5550-0009", None),
    ],
}


def write_tables(spark: SparkSession, folder: str, overrides: dict | None = None) -> str:
    """Write the golden tables, with some replaced, as ``<folder>/<name>.parquet``."""
    tables = dict(GOLDEN)
    tables.update(overrides or {})
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
