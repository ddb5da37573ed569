"""Landing raw exports: CSV folders and JSON arrays typed into tables.

The source system hands over saved-query results as headed CSV text and JSON
arrays. These jobs read them by column name and type them explicitly, so a
renamed, reordered or extra column does not silently shift values.
``land_exports`` writes all six as the Parquet tables the publishing run reads::

    python -m snapweave.plans.ingest --raw DIR --tables DIR

with ``DIR`` holding one folder per export (``waitlist/``, ``enrolments/``,
``vacancies/``, ``school_units/``, ``school_contacts/`` of CSV files, and
``status_updates/`` holding the JSON array document).
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.functions.coerce import integral_or_fail, null_tokens_to_null, number_or_fail
from snapweave.operators.reshape import MissingColumnError, rename_columns
from snapweave.plans.schools import CONTACT_NAMES, SCHOOL_NAMES
from snapweave.sources.csv_export import read_csv_export
from snapweave.sources.json_records import read_json_records
from snapweave.sources.tables import CONTACTS, DEMAND, ENROLMENT, FRESHNESS, PLACES, REQUIRED, SCHOOLS, table_path


def _empty_to_null(name: str):
    c = F.col(name)
    return F.when(c != F.lit(""), c)


def _int(name: str, dtype: str = "bigint"):
    return integral_or_fail(name, dtype, name, signed=True).alias(name)


def _seq(raw: DataFrame):
    """``seq`` typed from export text, or kept when it was derived from row order."""
    if dict(raw.dtypes)["seq"] == "string":
        return _int("seq")
    return F.col("seq").cast("bigint").alias("seq")


def _fact_columns(key: str, value: str):
    return [_int(key), _int("cd_serie_ensino", "int"), _int(value)]


def _positioned(spark: SparkSession, path: str, columns: Sequence[str], multiline: bool, what: str) -> DataFrame:
    """Columns other than ``seq`` as text, with ``seq`` from the export or its order."""
    try:
        return read_csv_export(spark, path, columns, multiline=multiline, what=what)
    except MissingColumnError as missing:
        if missing.columns != ["seq"]:
            raise
    data = [c for c in columns if c != "seq"]
    return read_csv_export(spark, path, data, multiline=multiline, what=what, position="seq")


def scan_demand_export(spark: SparkSession, path: str) -> DataFrame:
    """A folder of demand CSV exports as ``cd_unidade_educacao, cd_serie_ensino, count``."""
    raw = read_csv_export(spark, path, REQUIRED[DEMAND], what="demand export")
    return raw.select(*_fact_columns("cd_unidade_educacao", "count"))


def scan_enrolment_export(spark: SparkSession, path: str) -> DataFrame:
    """A folder of enrolment CSV exports as ``cd_escola, cd_serie_ensino, sum``."""
    raw = read_csv_export(spark, path, REQUIRED[ENROLMENT], what="enrolment export")
    return raw.select(*_fact_columns("cd_escola", "sum"))


def scan_places_export(spark: SparkSession, path: str) -> DataFrame:
    """A folder of places CSV exports, kept as text for the publishing checks."""
    return read_csv_export(spark, path, REQUIRED[PLACES], what="places export")


def scan_freshness_export(spark: SparkSession, path: str) -> DataFrame:
    """The freshness export (a JSON array) as ``position, dt_status_solicitacao``."""
    return read_json_records(spark, path, [REQUIRED[FRESHNESS][1]], what="freshness export")


def type_directory(raw: DataFrame) -> DataFrame:
    """The school directory's text columns typed, under their export names.

    Null tokens become NULL in every field (a NaN latitude comes back NULL);
    other text is verbatim.
    """
    return raw.select(
        _seq(raw),
        _int("cd_unidade_educacao"),
        null_tokens_to_null("nm_exibicao_unidade_educacao").alias("nm_exibicao_unidade_educacao"),
        _int("tp_escola"),
        null_tokens_to_null("sg_tp_escola").alias("sg_tp_escola"),
        number_or_fail("cd_latitude", "double", "cd_latitude").alias("cd_latitude"),
        number_or_fail("cd_longitude", "double", "cd_longitude").alias("cd_longitude"),
        null_tokens_to_null("endereco_completo").alias("endereco_completo"),
    )


def type_contacts(raw: DataFrame) -> DataFrame:
    """The contacts export typed: codes as integers, every contact field as text.

    All-digit numbers keep their leading zeros. An empty field becomes NULL.
    """
    return raw.select(
        _seq(raw),
        _int("cd_unidade_educacao"),
        _empty_to_null("dc_tipo_dispositivo_comunicacao").alias("dc_tipo_dispositivo_comunicacao"),
        _empty_to_null("dc_dispositivo").alias("dc_dispositivo"),
        _empty_to_null("cd_ramal").alias("cd_ramal"),
    )


def scan_directory_export(spark: SparkSession, path: str) -> DataFrame:
    """The directory CSV export typed, with ``seq`` from the export or its row order.

    Addresses may hold line breaks inside quotes, so each file is read whole.
    """
    return type_directory(_positioned(spark, path, REQUIRED[SCHOOLS], True, "school directory"))


def scan_contacts_export(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """The contacts CSV export typed, with ``seq`` from the export or its row order.

    Fields may hold line breaks inside quotes, so each file is read whole; pass
    ``multiline=False`` for an export without them, whose files are then split.
    """
    return type_contacts(_positioned(spark, path, REQUIRED[CONTACTS], multiline, "contacts export"))


def ingest_school_directory(spark: SparkSession, path: str) -> DataFrame:
    """The school directory CSV export, typed and renamed to its short names."""
    return rename_columns(scan_directory_export(spark, path), SCHOOL_NAMES)


def ingest_contacts_export(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """The contacts CSV export with short names; numbers and extensions stay text."""
    return rename_columns(scan_contacts_export(spark, path, multiline), CONTACT_NAMES)


def land_exports(spark: SparkSession, raw_dir: str, tables_dir: str) -> dict[str, str]:
    """Read the six raw exports under ``raw_dir`` and write them as tables.

    Each lands as ``<tables_dir>/<name>.parquet``, overwriting the previous run.
    The places export stays text, so that the publishing checks can report any
    field that is not a number. Returns the paths written.
    """
    raw = raw_dir.rstrip("/")
    freshness = scan_freshness_export(spark, f"{raw}/{FRESHNESS}").select(
        F.col("position").alias("seq"), "dt_status_solicitacao"
    )
    tables = {
        DEMAND: scan_demand_export(spark, f"{raw}/{DEMAND}"),
        ENROLMENT: scan_enrolment_export(spark, f"{raw}/{ENROLMENT}"),
        PLACES: scan_places_export(spark, f"{raw}/{PLACES}"),
        FRESHNESS: freshness,
        SCHOOLS: scan_directory_export(spark, f"{raw}/{SCHOOLS}"),
        CONTACTS: scan_contacts_export(spark, f"{raw}/{CONTACTS}"),
    }
    written = {}
    for name, df in tables.items():
        path = table_path(tables_dir, name)
        df.write.mode("overwrite").parquet(path)
        written[name] = path
    return written


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Land raw CSV and JSON exports as Parquet tables.")
    parser.add_argument("--raw", required=True, help="folder with one sub-folder per export")
    parser.add_argument("--tables", required=True, help="destination folder for <name>.parquet tables")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("snapweave-ingest").config("spark.ui.enabled", "false").getOrCreate()
    for name, path in land_exports(spark, args.raw, args.tables).items():
        print(f"{name}: {path}")


if __name__ == "__main__":
    main()
