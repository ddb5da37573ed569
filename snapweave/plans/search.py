"""Suggestions for finding a school by the first letters of a word of its name."""

from __future__ import annotations

import os
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from snapweave.functions.geo import has_value
from snapweave.operators.aggregate import usable_rows
from snapweave.plans.demand import demand_facts
from snapweave.sources.tables import SCHOOLS, read_table

#: Schools offered for what a visitor has typed.
SUGGESTIONS = 10


def name_words(name: str | None) -> list[str]:
    """The distinct words of a name in order, in lower case and without accents or other marks."""
    letters = [(c, unicodedata.category(c)[0]) for c in unicodedata.normalize("NFD", (name or "").lower())]
    return sorted(set("".join(c if kind in "LN" else " " for c, kind in letters if kind != "M").split(" ")) - {""})


@F.pandas_udf(ArrayType(StructType().add("word", StringType()).add("shared", IntegerType())))
def search_words(names: pd.Series) -> pd.Series:
    """Each name's words, and how many first letters of each an earlier word of that name has too."""

    def shared(words: list[str]) -> list[dict]:
        return [{"word": w, "shared": len(os.path.commonprefix([before, w]))} for before, w in zip(["", *words], words)]

    return names.map(lambda name: shared(name_words(name)))


def name_prefixes(schools: DataFrame, name: str) -> DataFrame:
    """``schools`` with one row for each distinct ``prefix`` of a word of ``name``.

    In order, words with a common beginning are neighbours. Leaving out what a word
    shares with the one before it therefore gives each beginning once, without a shuffle.
    """
    words = schools.select("*", F.inline(search_words(name))).where("length(word) > shared")
    lengths = F.explode(F.sequence(F.col("shared") + 1, F.length("word")))
    return words.withColumn("_length", lengths).withColumn("prefix", F.expr("left(word, _length)")).drop("word", "shared", "_length")


def school_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(prefix, rank, cod, nome, waiting)``: up to ten schools on the map for every beginning of a word.

    Schools with the most children waiting come first. Each task ranks its own schools
    before the shuffle, so a beginning that most names have moves ten rows a task.
    """
    directory = read_table(spark, tables_dir, SCHOOLS).where("cd_unidade_educacao IS NOT NULL")
    first = F.min_by(F.struct(F.col("nm_exibicao_unidade_educacao").alias("nome"), F.col("cd_latitude").alias("lat")), "seq")
    schools = directory.groupBy(F.col("cd_unidade_educacao").alias("cod")).agg(first.alias("s")).select("cod", "s.*")
    demand = usable_rows(demand_facts(spark, tables_dir), "cd_unidade_educacao", "cd_serie_ensino")
    waiting = demand.groupBy(F.col("cd_unidade_educacao").alias("cod")).agg(F.sum("count").alias("waiting"))
    mapped = schools.where(has_value("lat")).join(waiting, "cod", "left")
    mapped = mapped.select("cod", "nome", F.coalesce("waiting", F.lit(0).cast("bigint")).alias("waiting"))
    best = F.row_number().over(Window.partitionBy("prefix").orderBy(F.desc("waiting"), "cod"))
    return name_prefixes(mapped, "nome").withColumn("rank", best).where(F.col("rank") <= SUGGESTIONS).select("prefix", "rank", "cod", "nome", "waiting")
