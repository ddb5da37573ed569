"""Checks that must pass before a snapshot is published.

Publishing replaces what readers see, so a run stops on input that would make
a document wrong rather than publishing it. Each problem is one row; no rows
means the run may publish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.functions.coerce import is_bad_number
from snapweave.operators import aggregate as agg
from snapweave.sources.tables import FRESHNESS, PLACES, SCHOOLS, read_table


class InvalidSnapshotError(RuntimeError):
    """Input problems that stop a publishing run."""


def repeated_schools(directory: DataFrame, key: str = "cd_unidade_educacao") -> DataFrame:
    """A school code in two directory rows makes the keyed documents invalid."""
    return agg.duplicate_keys(directory, key).select(
        F.lit("repeated_school").alias("check"), F.col("cod").cast("string").alias("value"), "rows"
    )


def empty_freshness(freshness: DataFrame) -> DataFrame:
    """One problem row when the freshness export has no records: no stamp to publish."""
    return (
        freshness.agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") == 0)
        .select(F.lit("empty_freshness").alias("check"), F.lit(None).cast("string").alias("value"), "rows")
    )


def bad_numbers(places_raw: DataFrame, fields=("cd_escola", "cd_serie_ensino", "sum")) -> DataFrame:
    """Distinct texts in numeric fields that are neither null tokens nor integers."""
    values = places_raw.select(F.explode(F.array(*[F.col(f) for f in fields])).alias("value"))
    return (
        values.where(is_bad_number("value"))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("bad_number").alias("check"), "value", "rows")
    )


def snapshot_problems(directory: DataFrame, freshness: DataFrame, places_raw: DataFrame) -> DataFrame:
    """``(check, value, rows)``: every problem that stops a run."""
    return repeated_schools(directory).unionByName(empty_freshness(freshness)).unionByName(bad_numbers(places_raw))


def snapshot_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every input problem that must stop a publishing run, one row per problem."""
    return snapshot_problems(
        read_table(spark, tables_dir, SCHOOLS),
        read_table(spark, tables_dir, FRESHNESS),
        read_table(spark, tables_dir, PLACES),
    )


def require_valid(problems: DataFrame, sample: int = 20) -> None:
    """Raise ``InvalidSnapshotError`` listing up to ``sample`` problems, if any.

    Only the sample reaches the driver, however many problems there are.
    """
    found = problems.limit(sample).collect()
    if found:
        lines = [f"{r['check']}: {r['value']} ({r['rows']} rows)" for r in found]
        total = problems.count() if len(found) == sample else len(found)
        if total > len(found):
            lines.append(f"... and {total - len(found)} more, {total} in all")
        raise InvalidSnapshotError("snapshot not published:\n" + "\n".join(lines))
