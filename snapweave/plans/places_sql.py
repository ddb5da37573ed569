"""Reference SQL (DuckDB dialect) for nearby free places and map tiles, used by the tests.

Written for clarity, not speed: every seeker is compared with every school.
"""

from snapweave.plans.demand_sql import TYPED_PLACES_SQL

_POINTS = """
SELECT cd_unidade_educacao AS cod, cd_latitude AS lat, cd_longitude AS lon FROM school_units
QUALIFY row_number() OVER (PARTITION BY cd_unidade_educacao ORDER BY seq) = 1
"""

NEAREST_FREE_PLACE_SQL = f"""
WITH facts AS (
  SELECT cd_unidade_educacao AS cod, cd_serie_ensino AS grade, coalesce("count", 0) AS waiting, 0 AS free FROM waitlist
  UNION ALL SELECT cd_escola, cd_serie_ensino, 0, -coalesce("sum", 0) FROM enrolments
  UNION ALL SELECT cd_escola, cd_serie_ensino, 0, coalesce("sum", 0) FROM ({TYPED_PLACES_SQL})),
cells AS (
  SELECT cod, grade, sum(waiting)::BIGINT AS waiting, sum(free)::BIGINT AS free, any_value(lat) AS lat, any_value(lon) AS lon
  FROM facts JOIN ({_POINTS}) USING (cod)
  WHERE grade IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
  GROUP BY cod, grade),
pairs AS (
  SELECT s.cod, s.grade, s.waiting, o.cod AS near_cod, o.free AS near_free,
    2 * 6371008.8 * asin(sqrt(least(1, sin(radians(o.lat - s.lat) / 2) ** 2
      + cos(radians(s.lat)) * cos(radians(o.lat)) * sin(radians(o.lon - s.lon) / 2) ** 2))) AS distance_m
  FROM cells s LEFT JOIN cells o ON o.grade = s.grade AND o.cod <> s.cod AND o.free > 0
  WHERE s.waiting > 0)
SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY cod, grade ORDER BY round(distance_m, 6), near_cod) = 1
"""

MAP_TILES_SQL = f"""
WITH demand AS (
  SELECT cd_unidade_educacao AS cod, sum(coalesce("count", 0)) AS waiting FROM waitlist WHERE cd_serie_ensino IS NOT NULL GROUP BY cod)
SELECT z::INT AS zoom, floor(2 ** z * (lon + 180) / 360)::INT AS x,
  floor(2 ** z * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2)::INT AS y,
  count(*) AS schools, sum(coalesce(waiting, 0))::BIGINT AS waiting, avg(lat) AS lat, avg(lon) AS lon
FROM ({_POINTS}) LEFT JOIN demand USING (cod), range(0, 17) zooms(z)
WHERE lat BETWEEN -85.05 AND 85.05 AND lon >= -180 AND lon < 180
GROUP BY ALL
"""
