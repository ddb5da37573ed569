"""Joins of per-key tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from snapweave.operators.aggregate import pivot_tagged, tagged_facts


@dataclass(frozen=True)
class FactSource:
    """A long fact table: key, category and measure columns, and a label prefix."""

    df: DataFrame
    key: str
    category: str
    value: str
    prefix: str


def join_measures(sources: Sequence[FactSource]) -> DataFrame:
    """Left-join the pivots of several fact tables onto the keys of the first.

    Returns ``(cod, measures)``: one row per key with a usable row in the first
    source, and every label of every source, NULL where the key has no row of
    that label. Gaps are never filled with 0.

    Rather than pivoting each table and joining the results (three aggregations
    and two joins), the tables are tagged and unioned and aggregated together:
    once per cell with map-side partial sums, then once per key. A key holding a
    large share of the rows costs one partial row per cell and map task; keys
    absent from the first source are dropped after aggregation.
    """
    facts = tagged_facts([(s.df, s.key, s.category, s.value) for s in sources])
    return pivot_tagged(facts, [s.prefix for s in sources], keep_src=0)


def join_lists(left: DataFrame, lists: DataFrame, key: str = "cod") -> DataFrame:
    """Left-join per-key lists onto a table; keys only in ``lists`` drop out.

    Spark chooses the join strategy from the measured sizes of both sides
    (adaptive execution turns it into a broadcast join when the lists are small).
    """
    return left.join(lists, on=key, how="left")


def attach_scalar(df: DataFrame, scalar: DataFrame, name: str) -> DataFrame:
    """Attach the single value of a one-row, one-column DataFrame as ``name``.

    The value is a scalar subquery: Spark computes it once, before the main
    plan runs, and embeds it in every row without a join.
    """
    return df.withColumn(name, scalar.scalar())
