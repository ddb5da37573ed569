"""Demand, enrolment and places per school and grade, and the demand document.

The three fact exports hold one row per school, grade and (pre-grouped) batch
of requests. Each is summed per school and grade and spread into measures named
``dem_<grade>`` (waiting list), ``mat_<grade>`` (enrolled) and ``vag_<grade>``
(places). The demand document publishes them per school with a freshness stamp;
the totals report feeds the run log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.functions.coerce import checked_number, is_bad_number
from snapweave.functions.json_text import encode_json, json_member
from snapweave.operators import aggregate as agg
from snapweave.operators.joins import FactSource, attach_scalar, join_measures
from snapweave.operators.reshape import key_by
from snapweave.plans.documents import keyed_document_sizes, keyed_documents
from snapweave.sources.tables import DEMAND, ENROLMENT, FRESHNESS, PLACES, read_table

# Grades the totals report counts, and their order in it.
TOTAL_GRADES = (1, 4, 27, 28)

# Label prefix of each fact export's measures.
PREFIX = {DEMAND: "dem_", ENROLMENT: "mat_", PLACES: "vag_"}


def demand_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waiting-list rows: ``cd_unidade_educacao``, ``cd_serie_ensino``, ``count``."""
    return read_table(spark, tables_dir, DEMAND)


def enrolment_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolment rows: ``cd_escola``, ``cd_serie_ensino``, ``sum``."""
    return read_table(spark, tables_dir, ENROLMENT)


def type_places(raw: DataFrame) -> DataFrame:
    """Type the places export, which lands as raw text.

    Null tokens become NULL and integral text an integer; any other text in any
    of the three fields fails the job. Every field is checked, including those of
    rows a later step would drop.
    """
    types = {"cd_escola": "bigint", "cd_serie_ensino": "int", "sum": "bigint"}
    bad = reduce(Column.__or__, [is_bad_number(name, dtype) for name, dtype in types.items()])
    message = F.concat(F.lit("places export holds a field that is not an integer: "), F.to_json(F.struct(*types)))
    checked = raw.where(F.when(bad, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    return checked.select(*[checked_number(name, dtype).alias(name) for name, dtype in types.items()])


def places_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places rows, typed: ``cd_escola``, ``cd_serie_ensino``, ``sum``."""
    return type_places(read_table(spark, tables_dir, PLACES))


def fact_sources(spark: SparkSession, tables_dir: str) -> list[FactSource]:
    """The three fact exports in join order: demand first, as it picks the schools."""
    return [
        FactSource(demand_facts(spark, tables_dir), "cd_unidade_educacao", "cd_serie_ensino", "count", PREFIX[DEMAND]),
        FactSource(enrolment_facts(spark, tables_dir), "cd_escola", "cd_serie_ensino", "sum", PREFIX[ENROLMENT]),
        FactSource(places_facts(spark, tables_dir), "cd_escola", "cd_serie_ensino", "sum", PREFIX[PLACES]),
    ]


# ---- single-table steps ----------------------------------------------------


def select_required_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demand export's three required columns, every row kept."""
    return demand_facts(spark, tables_dir)


def coerce_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The places export typed: null tokens to NULL, integral text to integers."""
    return places_facts(spark, tables_dir)


def key_enrolment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrolment export with its school code named ``cod``."""
    return key_by(enrolment_facts(spark, tables_dir), "cd_escola", "cod")


def _pivot(source: FactSource) -> DataFrame:
    return agg.pivot_sum(source.df, source.key, source.category, source.value, source.prefix)


def pivot_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per school, waiting-list demand per grade as ``dem_<grade>`` measures."""
    return _pivot(fact_sources(spark, tables_dir)[0])


def pivot_enrolment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per school, enrolled children per grade as ``mat_<grade>`` measures."""
    return _pivot(fact_sources(spark, tables_dir)[1])


def pivot_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per school, places offered per grade as ``vag_<grade>`` measures."""
    return _pivot(fact_sources(spark, tables_dir)[2])


def measure_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measure labels each fact export contributes: prefix plus each grade."""
    names = (DEMAND, ENROLMENT, PLACES)
    parts = []
    for name, s in zip(names, fact_sources(spark, tables_dir)):
        grades = agg.usable_rows(s.df, s.key, s.category).select(F.col(s.category).cast("int").alias("grade")).distinct()
        parts.append(
            grades.select(
                F.lit(name).alias("source"),
                "grade",
                F.concat(F.lit(s.prefix), F.col("grade").cast("string")).alias("label"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---- totals ----------------------------------------------------------------


def _totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = fact_sources(spark, tables_dir)[0]
    return agg.column_totals(s.df, s.key, s.category, s.value, TOTAL_GRADES, s.prefix)


def _total_expr():
    total = F.lit(0).cast("bigint")
    for g in TOTAL_GRADES:
        total = total + F.col(agg.label(PREFIX[DEMAND], g))
    return total


def column_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total demand over all schools for grades 1, 4, 27 and 28; 0 when absent."""
    return _totals(spark, tables_dir)


def grand_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total demand as the sum of the four grade totals; other grades left out."""
    return _totals(spark, tables_dir).select(_total_expr().alias("dem_total"))


def report_text(columns: list[str]):
    """The lines the run log carries: a heading and one indented line per total."""
    parts = [F.lit("-->Waits are:")]
    for c in columns:
        parts.append(F.concat(F.lit(f"    -{c}: "), F.col(c).cast("string")))
    return F.concat_ws("\n", *parts)


def totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four grade totals, their sum, and the report text the run logs."""
    cols = [agg.label(PREFIX[DEMAND], g) for g in TOTAL_GRADES]
    with_total = _totals(spark, tables_dir).select(*cols, _total_expr().alias("dem_total"))
    return with_total.select("*", report_text(cols + ["dem_total"]).alias("report"))


# ---- freshness and the joined document ---------------------------------------


def freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the first freshness record's status date, verbatim, and the count."""
    df = read_table(spark, tables_dir, FRESHNESS)
    return agg.first_record(df, "seq", "dt_status_solicitacao", out="updated_at", what="freshness export")


def first_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The freshness stamp and the number of freshness records."""
    return freshness(spark, tables_dir)


def joined_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per school with demand: its demand, enrolment and places measures."""
    return join_measures(fact_sources(spark, tables_dir))


def measure_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(cod, src, grade, s)``: the three fact exports summed per cell.

    ``src`` is 0 for demand, 1 for enrolment and 2 for places. Both the demand
    document and the totals can be built from these cells, so a run that needs
    both reads the facts once.
    """
    sources = fact_sources(spark, tables_dir)
    return agg.cell_sums(agg.tagged_facts([(s.df, s.key, s.category, s.value) for s in sources]))


def measures_from_cells(cells: DataFrame) -> DataFrame:
    """``(cod, measures)`` for schools with demand, from ``measure_cells``."""
    return agg.pivot_cells(cells, [PREFIX[DEMAND], PREFIX[ENROLMENT], PREFIX[PLACES]], keep_src=0)


def totals_from_cells(cells: DataFrame) -> DataFrame:
    """The totals report computed from ``measure_cells``."""
    cols = [agg.label(PREFIX[DEMAND], g) for g in TOTAL_GRADES]
    totals = agg.cell_totals(cells, 0, TOTAL_GRADES, PREFIX[DEMAND])
    with_total = totals.select(*cols, _total_expr().alias("dem_total"))
    return with_total.select("*", report_text(cols + ["dem_total"]).alias("report"))


def attach_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined measures with the freshness stamp as ``updated_at``."""
    stamp = freshness(spark, tables_dir)
    # The check is a filter, so it also holds for a caller that never reads the stamp.
    rows = joined_measures(spark, tables_dir).where(agg.filled(stamp.select("records").scalar(), "freshness export"))
    return attach_scalar(rows, stamp.select("updated_at"), "updated_at")


def demand_documents(spark: SparkSession, measures: DataFrame, stamp: DataFrame, n: int = 1) -> DataFrame:
    """``(shard, document)``: per school its measures, plus ``updated_at``.

    ``measures`` is ``(cod, measures)`` and ``stamp`` a one-row frame whose
    ``updated_at`` is the freshness stamp. Every label is written, JSON null
    where a school has no value.
    """
    return keyed_documents(
        spark, measures, "cod", encode_json(F.col("measures")), n=n, members=[_stamp_member(stamp)],
        what="demand document",
    )


def _stamp_member(stamp: DataFrame):
    return stamp.select(json_member("updated_at", F.col("updated_at"))).scalar()


def demand_sizes(spark: SparkSession, measures: DataFrame, stamp: DataFrame, n: int = 1) -> DataFrame:
    """``(shard, entries, bytes)`` of ``demand_documents`` over the same inputs."""
    return keyed_document_sizes(spark, measures, "cod", encode_json(F.col("measures")), n, [_stamp_member(stamp)])


def demand_document_sizes(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """``(shard, entries, bytes)`` of the demand document, without building it."""
    return demand_sizes(spark, joined_measures(spark, tables_dir), freshness(spark, tables_dir), n)


def demand_document(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """The demand document in ``n`` shards."""
    return demand_documents(spark, joined_measures(spark, tables_dir), freshness(spark, tables_dir), n)


def run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line, text)``: the figures a publishing run logs, one row per line.

    The totals report (heading and one line per total) followed by the freshness
    stamp and the number of freshness records.
    """
    totals = totals_report(spark, tables_dir).select("report")
    stamp = freshness(spark, tables_dir)
    text = F.concat_ws(
        "\n",
        F.col("report"),
        F.concat(
            F.lit("Waiting list as of "),
            F.coalesce(stamp.select("updated_at").scalar(), F.lit("null")),
            F.lit(" ("),
            stamp.select("records").scalar().cast("string"),
            F.lit(" freshness records)."),
        ),
    )
    return totals.select(F.posexplode(F.split(text, "\n")).alias("line", "text")).select(
        F.col("line").cast("int").alias("line"), "text"
    )
