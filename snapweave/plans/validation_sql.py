"""Reference SQL (DuckDB dialect) for the snapshot checks, used by the tests."""

from snapweave.plans.demand_sql import NULL_TOKENS_SQL

SNAPSHOT_VALIDATION_SQL = f"""
SELECT 'repeated_school' AS "check", CAST(cd_unidade_educacao AS VARCHAR) AS value, count(*) AS rows
FROM school_units WHERE cd_unidade_educacao IS NOT NULL GROUP BY cd_unidade_educacao HAVING count(*) > 1
UNION ALL
SELECT 'empty_freshness', CAST(NULL AS VARCHAR), count(*) FROM status_updates HAVING count(*) = 0
UNION ALL
SELECT 'bad_number', v, count(*) FROM (
  SELECT cd_escola AS v FROM vacancies UNION ALL SELECT cd_serie_ensino FROM vacancies
  UNION ALL SELECT "sum" FROM vacancies)
WHERE v IS NOT NULL AND v NOT IN ({NULL_TOKENS_SQL}) AND NOT regexp_full_match(v, '[0-9]+(\\.0*)?')
GROUP BY v
"""
