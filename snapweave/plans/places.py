"""Free places near waiting children, and overview tiles for maps with very many schools."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.operators.aggregate import cell_sum, tagged_facts, usable_rows
from snapweave.operators.reshape import select_required
from snapweave.operators.spatial import nearest, on_map
from snapweave.plans.demand import demand_facts, fact_sources
from snapweave.sources.shared import stored
from snapweave.sources.tables import SCHOOLS, table_path

#: The finest zoom level of the overview, and how many coarser ones are summed from one.
FINEST_ZOOM, ZOOM_STEP = 16, 4
#: Latitudes beyond this one lie outside a square web map.
MAP_EDGE = 85.05


def school_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(cod, lat, lon)``: every school's coordinates; of a repeated code, those of the first row."""
    directory = spark.read.parquet(table_path(tables_dir, SCHOOLS))
    rows = select_required(directory, ["seq", "cd_unidade_educacao", "cd_latitude", "cd_longitude"], SCHOOLS).toDF("seq", "cod", "lat", "lon")
    return rows.where("cod IS NOT NULL").groupBy("cod").agg(F.min_by(F.struct("lat", "lon"), "seq").alias("at")).select("cod", "at.lat", "at.lon")


def grade_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(cod, grade, waiting, free)``: children waiting, and places offered that no enrolled child takes."""
    facts = tagged_facts([(s.df, s.key, s.category, s.value) for s in fact_sources(spark, tables_dir)])
    waiting, enrolled, places = (F.coalesce(cell_sum("v", F.col("src") == i), F.lit(0).cast("long")) for i in range(3))
    return facts.groupBy("cod", "grade").agg(waiting.alias("waiting"), (places - enrolled).alias("free"))


def nearest_free_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per located school and grade with children waiting, the nearest other school with a free place in that grade.

    ``near_cod``, ``near_free`` and ``distance_m`` are null where no other located school has any.
    """
    located = school_points(spark, tables_dir).where(on_map("lat", "lon"))
    cells = stored(grade_balances(spark, tables_dir).where("waiting > 0 OR free > 0").join(located, "cod"), "grade-balances")
    free = cells.where("free > 0")
    found = nearest(cells.where("waiting > 0").select("cod", "grade", "waiting", "lat", "lon"), free, "cod", "grade")
    offered = free.select(F.col("cod").alias("near"), "grade", F.col("free").alias("near_free"))
    return found.join(offered, ["near", "grade"], "left").select("cod", "grade", "waiting", F.col("near").alias("near_cod"), "near_free", "distance_m")


def map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schools, waiting children and mean coordinates per web-map tile, at every zoom level from 0 to 16.

    The facts are read once, for the finest tiles. Coarser ones are sums of finer
    ones, four zoom levels at a time, so each step starts from fewer rows.
    """
    demand = usable_rows(demand_facts(spark, tables_dir), "cd_unidade_educacao", "cd_serie_ensino")
    waiting = demand.groupBy(F.col("cd_unidade_educacao").alias("cod")).agg(F.coalesce(F.sum("count"), F.lit(0)).alias("waiting"))
    mapped = school_points(spark, tables_dir).where(F.abs("lat") <= MAP_EDGE).where("lon >= -180 AND lon < 180")
    north = F.radians("lat")
    east_share = (F.col("lon") + 180) / 360
    south_share = (1 - F.log(F.tan(north) + 1 / F.cos(north)) / math.pi) / 2
    x, y = (F.floor(share * 2**FINEST_ZOOM).cast("int").alias(name) for name, share in (("x", east_share), ("y", south_share)))

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("zoom", "x", "y").agg(*[F.sum(c).alias(c) for c in ("schools", "waiting", "lat", "lon")])

    schools = mapped.join(waiting, "cod", "left").select(
        F.lit(FINEST_ZOOM).alias("zoom"), x, y, F.lit(1).cast("long").alias("schools"), F.coalesce("waiting", F.lit(0).cast("long")).alias("waiting"), "lat", "lon")
    levels = [stored(summed(schools), "map-tiles")]
    for zoom in range(FINEST_ZOOM, 0, -ZOOM_STEP):
        finer = levels[-1].where(F.col("zoom") == zoom).drop("zoom")
        up = finer.select("*", F.explode(F.array(*[F.lit(i) for i in range(1, ZOOM_STEP + 1)])).alias("up"))
        coarser = up.select(
            (F.lit(zoom) - F.col("up")).alias("zoom"), F.expr("shiftright(x, up)").alias("x"), F.expr("shiftright(y, up)").alias("y"), "schools", "waiting", "lat", "lon")
        levels.append(stored(summed(coarser), "map-tiles"))
    means = [(F.col(c) / F.col("schools")).alias(c) for c in ("lat", "lon")]
    return reduce(DataFrame.union, levels).select("zoom", "x", "y", "schools", "waiting", *means)
