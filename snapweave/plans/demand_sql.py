"""Reference SQL (DuckDB dialect) for the demand queries, used by the tests.

Each constant states what a query returns over the landed exports, registered
as views under their export names. It is written for clarity, not speed: the
pivots enumerate every school and label explicitly.
"""

from snapweave.functions.coerce import NULL_TOKENS

# The null tokens as a SQL list.
NULL_TOKENS_SQL = ", ".join("'" + t + "'" for t in NULL_TOKENS)


def _integral(col: str, dtype: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL OR {col} IN ({NULL_TOKENS_SQL}) THEN NULL "
        f"WHEN regexp_full_match({col}, '[0-9]+(\\.0*)?') "
        f"THEN CAST(CAST(regexp_extract({col}, '^([0-9]+)', 1) AS DECIMAL(38,0)) AS {dtype}) "
        f"ELSE error('not an integer: ' || {col}) END"
    )


TYPED_PLACES_SQL = (
    f"SELECT {_integral('cd_escola', 'BIGINT')} AS cd_escola, "
    f"{_integral('cd_serie_ensino', 'INTEGER')} AS cd_serie_ensino, "
    f"{_integral('sum', 'BIGINT')} AS sum FROM vacancies"
)

_FACTS = {
    "dem_": ("waitlist", "cd_unidade_educacao", '"count"'),
    "mat_": ("enrolments", "cd_escola", '"sum"'),
    "vag_": (f"({TYPED_PLACES_SQL})", "cd_escola", '"sum"'),
}


def _usable(prefix: str) -> str:
    table, key, value = _FACTS[prefix]
    return (
        f"SELECT '{prefix}' AS p, {key} AS cod, cd_serie_ensino AS g, coalesce({value}, 0) AS v "
        f"FROM {table} WHERE {key} IS NOT NULL AND cd_serie_ensino IS NOT NULL"
    )


def _pivot(prefix: str) -> str:
    return f"""
WITH u AS ({_usable(prefix)}),
labels AS (SELECT DISTINCT g FROM u),
keys AS (SELECT DISTINCT cod FROM u),
cells AS (SELECT cod, g, CAST(sum(v) AS BIGINT) AS s FROM u GROUP BY cod, g)
SELECT k.cod, map_from_entries(list({{'k': '{prefix}' || CAST(l.g AS VARCHAR), 'v': c.s}} ORDER BY l.g)) AS measures
FROM keys k CROSS JOIN labels l LEFT JOIN cells c ON c.cod = k.cod AND c.g = l.g
GROUP BY k.cod
"""


PIVOT_DEMAND_SQL = _pivot("dem_")
PIVOT_ENROLMENT_SQL = _pivot("mat_")
PIVOT_PLACES_SQL = _pivot("vag_")

JOIN_MEASURES_SQL = f"""
WITH u AS ({_usable('dem_')} UNION ALL {_usable('mat_')} UNION ALL {_usable('vag_')}),
labels AS (SELECT DISTINCT p, g FROM u),
keys AS (SELECT DISTINCT cod FROM u WHERE p = 'dem_'),
cells AS (SELECT p, cod, g, CAST(sum(v) AS BIGINT) AS s FROM u GROUP BY p, cod, g)
SELECT k.cod, map_from_entries(list({{'k': l.p || CAST(l.g AS VARCHAR), 'v': c.s}} ORDER BY l.p, l.g)) AS measures
FROM keys k CROSS JOIN labels l LEFT JOIN cells c ON c.cod = k.cod AND c.p = l.p AND c.g = l.g
GROUP BY k.cod
"""

_TOTALS = """
SELECT
  CAST(coalesce(sum(CASE WHEN cd_serie_ensino = 1 THEN coalesce("count", 0) END), 0) AS BIGINT) AS dem_1,
  CAST(coalesce(sum(CASE WHEN cd_serie_ensino = 4 THEN coalesce("count", 0) END), 0) AS BIGINT) AS dem_4,
  CAST(coalesce(sum(CASE WHEN cd_serie_ensino = 27 THEN coalesce("count", 0) END), 0) AS BIGINT) AS dem_27,
  CAST(coalesce(sum(CASE WHEN cd_serie_ensino = 28 THEN coalesce("count", 0) END), 0) AS BIGINT) AS dem_28
FROM waitlist WHERE cd_unidade_educacao IS NOT NULL
"""

COLUMN_TOTALS_SQL = _TOTALS

GRAND_TOTAL_SQL = f"SELECT dem_1 + dem_4 + dem_27 + dem_28 AS dem_total FROM ({_TOTALS})"

TOTALS_REPORT_SQL = f"""
SELECT *, '-->Waits are:' || chr(10) || '    -dem_1: ' || dem_1 || chr(10) || '    -dem_4: ' || dem_4
  || chr(10) || '    -dem_27: ' || dem_27 || chr(10) || '    -dem_28: ' || dem_28
  || chr(10) || '    -dem_total: ' || dem_total AS report
FROM (SELECT *, dem_1 + dem_4 + dem_27 + dem_28 AS dem_total FROM ({_TOTALS}))
"""

FIRST_RECORD_SQL = """
SELECT CASE WHEN (SELECT count(*) FROM status_updates) = 0 THEN error('empty freshness export')
            ELSE (SELECT dt_status_solicitacao FROM status_updates ORDER BY seq LIMIT 1) END AS updated_at,
       (SELECT count(*) FROM status_updates) AS records
"""

ATTACH_FRESHNESS_SQL = f"""
SELECT j.cod, j.measures, f.updated_at FROM ({JOIN_MEASURES_SQL}) j CROSS JOIN ({FIRST_RECORD_SQL}) f
"""

MEASURE_LABELS_SQL = f"""
SELECT DISTINCT CASE p WHEN 'dem_' THEN 'waitlist' WHEN 'mat_' THEN 'enrolments' ELSE 'vacancies' END AS source,
       CAST(g AS INTEGER) AS grade, p || CAST(g AS VARCHAR) AS label
FROM ({_usable('dem_')} UNION ALL {_usable('mat_')} UNION ALL {_usable('vag_')})
"""

COERCE_TYPES_SQL = TYPED_PLACES_SQL

SELECT_REQUIRED_SQL = 'SELECT cd_unidade_educacao, cd_serie_ensino, "count" FROM waitlist'

KEY_BY_SQL = 'SELECT cd_escola AS cod, cd_serie_ensino, "sum" FROM enrolments'

RUN_LOG_SQL = f"""
WITH t AS ({TOTALS_REPORT_SQL}), f AS ({FIRST_RECORD_SQL}),
lines AS (
  SELECT string_split(t.report || chr(10) || 'Waiting list as of ' || coalesce(f.updated_at, 'null')
         || ' (' || CAST(f.records AS VARCHAR) || ' freshness records).', chr(10)) AS l FROM t, f)
SELECT CAST(i - 1 AS INTEGER) AS line, l[i] AS text FROM lines, range(1, len(l) + 1) r(i)
"""
