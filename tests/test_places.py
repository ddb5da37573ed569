"""Nearest places against a comparison of all points, and the totals of the tile pyramid."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from snapweave.operators import spatial
from snapweave.plans import places
from tests.tables import write_tables


def metres(a: tuple, b: tuple) -> float:
    (lat, lon), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    across = math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(math.sqrt(min(1.0, math.sin((lat2 - lat) / 2) ** 2 + across)))


def globe(draw: random.Random) -> dict:
    """Points all over, in a dense town, at both sides of the date line, near a pole, and several at one place."""
    points = {(i, i % 3): (math.degrees(math.asin(draw.uniform(-1, 1))), draw.uniform(-180, 180)) for i in range(60)}
    points |= {(100 + i, i % 3): (-23.5 + draw.gauss(0, 0.01), -46.6 + draw.gauss(0, 0.01)) for i in range(200)}
    points |= {(400 + i, 1): (10.0, x) for i, x in enumerate((179.9, -179.9, 180.0, -180.0, 179.5, -179.5))}
    points |= {(500 + i, 2): (89.9, 60.0 * i) for i in range(6)}
    points |= {(600 + i, 0): (48.0, 2.0) for i in range(5)} | {(700, 9): (0.0, 0.0), (701, 8): (1.0, 1.0), (702, 8): (-1.0, -179.0)}
    return points


def test_nearest_equals_a_comparison_of_all_points(spark):
    draw = random.Random(3)
    points = globe(draw)
    offered = {p for p in points if draw.random() < 0.4 or p[0] >= 400}
    rows = [(cod, kind, *place) for (cod, kind), place in points.items()]
    table = spark.createDataFrame(rows, "cod long, kind int, lat double, lon double")
    offers = table.where(F.struct("cod", "kind").isin([F.struct(F.lit(c).cast("long").alias("cod"), F.lit(k).alias("kind")) for c, k in offered]))
    found = {(r.cod, r.kind): (r.near, r.distance_m) for r in spatial.nearest(table, offers, "cod", "kind").collect()}
    assert found.keys() == points.keys()
    for (cod, kind), place in points.items():
        others = [(round(metres(place, points[o]), 6), o[0]) for o in offered if o[1] == kind and o[0] != cod]
        near, distance = found[cod, kind]
        if others:
            assert near == min(others)[1] and distance == pytest.approx(min(others)[0], abs=1e-5)
        else:
            assert (near, distance) == (None, None)


def test_each_seeker_meets_few_of_many_offers(spark):
    """A town of 3,000 places has nine million pairs; the first round's cubes hold a few places each."""
    town = spark.range(3_000).select(
        F.col("id").alias("cod"), F.lit(1).alias("kind"), (F.rand(1) / 2 - 23.8).alias("lat"), (F.rand(2) / 2 - 46.9).alias("lon"))
    width = spatial.WIDTHS[spatial._first_width(town, "kind")]
    most = town.groupBy(*spatial._cube(width, "lat", "lon")).count().agg(F.max("count")).first()[0]
    assert most < 60


def test_schools_without_a_free_place_nearby(spark, scratch):
    # Made-up schools: 104 has places left, 102 has the same position twice, 105 isn't located.
    tables = write_tables(spark, scratch, {
        "waitlist": [(101, 1, 5, None), (102, 1, None, None), (103, 4, 2, None), (104, 1, 1, None), (105, 1, 7, None), (None, 1, 3, None)],
        "enrolments": [(104, 1, 20), (104, 1, None), (101, 1, 9)],
        "vacancies": [("104", "1", "25.0"), ("101", "1", "9"), ("103", "4", "6")],
        "school_units": [(i, c, None, None, None, lat, lon, None) for i, (c, lat, lon) in enumerate(
            [(101, -23.5, -46.6), (102, -23.6, -46.6), (102, 0.0, 0.0), (103, 1.0, 1.0), (104, -23.5, -46.5), (105, float("nan"), 1.0)])],
    })
    rows = {(r.cod, r.grade): tuple(r)[2:5] for r in places.nearest_free_place(spark, tables).collect()}
    assert rows == {(101, 1): (5, 104, 5), (103, 4): (2, None, None), (104, 1): (1, None, None)}


def test_every_zoom_level_has_the_same_totals(spark, data_root):
    tiles = places.map_tiles(spark, f"{data_root}/sf0.01")
    totals = tiles.groupBy("zoom").agg(F.sum("schools"), F.sum("waiting")).collect()
    assert {r.zoom for r in totals} == set(range(17)) and len({tuple(r)[1:] for r in totals}) == 1
