"""Nearest points on the globe, found on grids of widening cells.

Points are placed in space rather than on a map, so neither the date line nor the poles
are special. Space is cut into cubes, and every point within one cube's width of
another lies in its cube or one of those around it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapweave.sources.shared import stored

EARTH_RADIUS_M = 6_371_008.8
#: Widths of the cubes in metres; the last ones are wider than the globe.
WIDTHS = [4.0**i for i in range(13)]
#: Points that a cube with any holds on average at the first width.
FILLED = 4
#: Digits of a metre to which distances are compared, so that rounding doesn't decide between equally near points.
EQUAL_DIGITS = 6


def on_map(lat: str, lon: str) -> Column:
    """True for a latitude and longitude in degrees that name a place; false for null and NaN."""
    return F.coalesce(F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180), F.lit(False))


def great_circle(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance in metres along the surface between two places in degrees."""
    a, b = F.radians(lat), F.radians(other_lat)
    across = F.cos(a) * F.cos(b) * F.sin(F.radians(other_lon - lon) / 2) ** 2
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.sin((b - a) / 2) ** 2 + across, F.lit(1.0))))


def _cube(width: float, lat: str, lon: str) -> list[Column]:
    lat, lon = F.radians(lat), F.radians(lon)
    places = {"cx": F.cos(lat) * F.cos(lon), "cy": F.cos(lat) * F.sin(lon), "cz": F.sin(lat)}
    return [F.floor(v * (EARTH_RADIUS_M / width)).alias(name) for name, v in places.items()]


def _first_width(points: DataFrame, by: str) -> int:
    """The widest cubes that hold few points each."""
    filled = [F.approx_count_distinct(F.struct(by, *_cube(width, "lat", "lon"))) for width in WIDTHS]
    total, *cubes = points.agg(F.count("*"), *filled).first()
    return max([i for i, n in enumerate(cubes) if total <= FILLED * n], default=0)


def nearest(seekers: DataFrame, offers: DataFrame, key: str, by: str) -> DataFrame:
    """``seekers`` with the nearest other point of ``offers`` that has the same ``by``.

    Both have ``key``, ``by``, ``lat`` and ``lon``, unique by ``key`` and ``by``. Adds ``near``, the
    point's key, and ``distance_m``; of equally near points the lowest key counts. Both
    are null where no other point has the same ``by``.

    Each round looks into the cubes around every seeker that is still without a nearest
    point. What it finds within one cube's width is final, since nothing outside is
    nearer; the others go on with cubes four times as wide. Of points at one place
    the two lowest keys are enough, as one may be the seeker itself.
    """
    place = Window.partitionBy(by, "lat", "lon").orderBy(key)
    offers = offers.select(F.col(key).alias("near"), by, F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"), F.row_number().over(place).alias("_rank"))
    offers = stored(offers.where("_rank <= 2").drop("_rank"), "offered-places")
    start = _first_width(offers.select(by, F.col("near_lat").alias("lat"), F.col("near_lon").alias("lon")), by)
    columns = seekers.columns
    waiting, found = stored(seekers, "seekers"), []
    distance = great_circle(F.col("lat"), F.col("lon"), F.col("near_lat"), F.col("near_lon"))
    steps = F.array(*[F.lit(i).cast("long") for i in (-1, 0, 1)])
    for width in WIDTHS[start:]:
        around = waiting.select("*", *_cube(width, "lat", "lon"))
        for side in ("cx", "cy", "cz"):
            around = around.withColumn("_step", F.explode(steps)).withColumn(side, F.col(side) + F.col("_step")).drop("_step")
        cubes = offers.select("*", *_cube(width, "near_lat", "near_lon"))
        pairs = around.join(cubes, [by, "cx", "cy", "cz"]).where(F.col("near") != F.col(key)).withColumn("distance_m", distance)
        best = F.min(F.struct(F.round("distance_m", EQUAL_DIGITS), "near", "distance_m"))
        best = pairs.groupBy(key, by).agg(best.alias("_best")).select(key, by, "_best.near", "_best.distance_m")
        seen = stored(waiting.join(best, [key, by], "left"), "nearest-places")
        last = width == WIDTHS[-1]
        final = F.lit(last) | F.coalesce(F.col("distance_m") <= width, F.lit(False))
        found.append(seen.where(final))
        waiting = seen.where(~final).select(*columns)
        if last or waiting.isEmpty():
            break
    return reduce(DataFrame.unionByName, found).select(*columns, "near", "distance_m")
