"""Grouped and global aggregations.

All of them aggregate partially before the shuffle, so a key holding a large
share of the rows sends one partial row per map task rather than all its rows.
The one exception is ``collect_ordered``, whose result is the full list of a key's
values by definition; it sorts in position chunks on many tasks and only
concatenates per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_rows(df: DataFrame, *names: str) -> DataFrame:
    """Rows whose ``names`` are all non-null: a fact row needs a key and a category."""
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return df.where(cond)


def label(prefix: str, category) -> str:
    """Measure label: prefix followed by the category in decimal digits."""
    return f"{prefix}{category}"


def cell_sum(value: str, condition: Column) -> Column:
    """Sum of ``value`` over rows meeting ``condition``; a null value counts as 0.

    The result is NULL when no row meets the condition and 0 when rows meet it
    but all their values are null, which is how a pivot tells "no rows" from
    "rows without a number".
    """
    return F.sum(F.when(condition, F.coalesce(F.col(value), F.lit(0).cast("bigint"))))


def tagged_facts(sources: Sequence[tuple[DataFrame, str, str, str]]) -> DataFrame:
    """``(cod, src, grade, v)``: usable rows of several fact tables, tagged 0, 1, ...

    Each source is ``(df, key, category, value)``; rows with a null key or
    category are dropped.
    """
    parts = []
    for i, (df, key, category, value) in enumerate(sources):
        parts.append(
            usable_rows(df, key, category).select(
                F.col(key).cast("bigint").alias("cod"),
                F.lit(i).alias("src"),
                F.col(category).cast("int").alias("grade"),
                F.col(value).cast("bigint").alias("v"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cell_sums(facts: DataFrame) -> DataFrame:
    """``(cod, src, grade, s)``: tagged facts summed per key, source and category.

    A null value counts as 0, so a cell whose rows all lack a value is 0. Sums
    are taken map-side first, so the shuffle carries at most one row per cell
    and map task, however many rows a key holds.
    """
    return facts.groupBy("cod", "src", "grade").agg(
        F.sum(F.coalesce(F.col("v"), F.lit(0).cast("bigint"))).alias("s")
    )


def pivot_cells(cells: DataFrame, prefixes: Sequence[str], keep_src: int | None = None) -> DataFrame:
    """``(cod, measures)`` from cell sums: one measure per source and category.

    Cells are folded per key into a map. The label set is the distinct (source,
    category) pairs of the same cells, attached as a scalar subquery, so no
    category list is needed up front and Spark reuses the cell shuffle rather
    than reading the facts again. Every key gets every label, NULL where it has
    no cell of that label. With ``keep_src``, only keys with a cell in that
    source are kept.
    """
    prefix = F.array(*[F.lit(p) for p in prefixes])

    def label_of(src: Column, grade: Column) -> Column:
        return F.concat(F.element_at(prefix, src + 1), grade.cast("string"))

    per_key = cells.groupBy("cod").agg(
        F.collect_list(F.struct("src", "grade", "s")).alias("cells"),
        F.max(F.col("src") == F.lit(keep_src if keep_src is not None else 0)).alias("_kept"),
    )
    # The label set is one global aggregate over the same cells. Its result
    # carries the largest sum as well, so the optimizer keeps the cell aggregate
    # whole and the subquery reuses the main plan's cell shuffle instead of
    # scanning the facts a second time.
    labels = cells.agg(
        F.sort_array(F.collect_set(F.struct("src", "grade"))).alias("pairs"),
        F.max("s").alias("max_s"),
    ).select(
        F.struct(
            F.transform("pairs", lambda x: label_of(x["src"], x["grade"])).alias("labels"),
            F.col("max_s"),
        ).alias("label_set")
    )
    entry = "array<struct<k:string,v:bigint>>"
    per_key = per_key.select(
        "cod",
        "_kept",
        F.transform("cells", lambda c: F.struct(label_of(c["src"], c["grade"]).alias("k"), c["s"].alias("v"))).cast(entry).alias("own"),
    )
    if keep_src is not None:
        per_key = per_key.where(F.col("_kept"))
    # A key's own cells plus a null for each other label, which takes one pass over the labels.
    absent = F.array_except("_labels", F.transform("own", lambda e: e["k"]))
    nulls = F.transform(absent, lambda k: F.struct(k.alias("k"), F.lit(None).cast("bigint").alias("v"))).cast(entry)
    measures = F.map_from_entries(F.sort_array(F.concat("own", nulls)))
    with_labels = per_key.withColumn("_label_set", labels.scalar()).withColumn("_labels", F.col("_label_set.labels"))
    return with_labels.select("cod", measures.alias("measures"))


def pivot_tagged(facts: DataFrame, prefixes: Sequence[str], keep_src: int | None = None) -> DataFrame:
    """``(cod, measures)`` from tagged facts; see ``cell_sums`` and ``pivot_cells``."""
    return pivot_cells(cell_sums(facts), prefixes, keep_src)


def cell_totals(cells: DataFrame, src: int, categories: Sequence, prefix: str) -> DataFrame:
    """One row: per listed category, the sum of one source's cells; 0 when absent.

    Equal to ``column_totals`` over that source's facts, computed from cells.
    """
    mine = cells.where(F.col("src") == F.lit(src))
    return mine.agg(*[
        F.coalesce(F.sum(F.when(F.col("grade") == F.lit(g), F.col("s"))), F.lit(0).cast("bigint")).alias(label(prefix, g))
        for g in categories
    ])


def pivot_sum(
    df: DataFrame,
    key: str,
    category: str,
    value: str,
    prefix: str,
    name: str = "cod",
) -> DataFrame:
    """Sum ``value`` per key and category, spread into labelled measures.

    Returns ``(name, measures)``, one row per key with a usable row (key and
    category both non-null). ``measures`` holds ``prefix<category>`` for every
    category found in any usable row, NULL where the key has no row of it, and 0
    where its rows of that category all have a null value.
    """
    out = pivot_tagged(tagged_facts([(df, key, category, value)]), [prefix])
    return out.withColumnRenamed("cod", name) if name != "cod" else out


def column_totals(
    df: DataFrame,
    key: str,
    category: str,
    value: str,
    categories: Sequence,
    prefix: str,
) -> DataFrame:
    """One row: the total of ``value`` per listed category over rows with a key.

    A listed category without rows totals 0, never NULL; unlisted categories are
    left out. This equals summing each pivot column over all keys.
    """
    facts = df.where(F.col(key).isNotNull())
    totals = [
        F.coalesce(cell_sum(value, F.col(category) == F.lit(g)), F.lit(0).cast("bigint")).alias(label(prefix, g))
        for g in categories
    ]
    return facts.agg(*totals)


# Positions per chunk when a key's values are gathered in two steps.
CHUNK_POSITIONS = 100_000


def collect_ordered(
    df: DataFrame,
    key: str,
    order: str,
    value: str | Column,
    name: str = "cod",
    out: str = "ct",
    chunk: int = CHUNK_POSITIONS,
) -> DataFrame:
    """Per non-null key, the values of its rows sorted by ``order``.

    Nulls and repeated values are kept: each value travels inside a struct with
    its position, and the structs are sorted by position before the values are
    taken out. ``order`` must be unique within a key for the order to be defined.
    ``value`` is a column name or any column expression, such as a struct of
    several fields.

    The work is split in two steps so that a key holding a large share of the
    rows is not sorted by one task: rows are first gathered and sorted per key
    and range of ``chunk`` positions, in parallel, and each key's sorted chunks
    are then concatenated in position order. The final list of a key is still
    one row, as the result requires.
    """
    v = F.col(value) if isinstance(value, str) else value
    pairs = F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), v.alias("v"))))
    chunks = (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(name), F.floor(F.col(order) / F.lit(chunk)).alias("_chunk"))
        .agg(F.transform(pairs, lambda p: p["v"]).alias("_values"))
    )
    ordered = F.sort_array(F.collect_list(F.struct("_chunk", "_values")))
    return chunks.groupBy(name).agg(F.flatten(F.transform(ordered, lambda c: c["_values"])).alias(out))


def duplicate_keys(df: DataFrame, key: str, name: str = "cod") -> DataFrame:
    """Keys found in more than one row, with their row counts; null keys ignored."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(name))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def first_record(df: DataFrame, order: str, value: str, out: str = "value", what: str = "input") -> DataFrame:
    """One row: ``value`` of the row with the lowest ``order``, and the row count.

    This is the first record by position, not the largest or smallest value, and
    it is returned verbatim, NULL included. An empty input fails the job, also when
    only rows are counted, since a snapshot without a freshness stamp must not publish.
    """
    agg = df.agg(
        F.min_by(F.col(value), F.col(order)).alias(out),
        F.count(F.lit(1)).alias("records"),
    )
    return agg.where(filled(F.col("records"), what))


def filled(records: Column, what: str) -> Column:
    """True for a positive count; an empty input fails the job."""
    return F.when(records > 0, F.lit(True)).otherwise(F.raise_error(F.lit(f"{what} is empty: no first record")).cast("boolean"))
