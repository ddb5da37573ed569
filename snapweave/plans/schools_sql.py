"""Reference SQL (DuckDB dialect) for the school directory queries, used by the tests."""

CONTACT_LISTS_SQL = """
SELECT cd_unidade_educacao AS cod, list(dc_dispositivo ORDER BY seq) AS ct
FROM school_contacts WHERE cd_unidade_educacao IS NOT NULL GROUP BY cd_unidade_educacao
"""

COLLECT_ORDERED_SQL = CONTACT_LISTS_SQL

CONTACT_RECORDS_SQL = """
SELECT cd_unidade_educacao AS cod,
       list({'tipo': dc_tipo_dispositivo_comunicacao, 'num': dc_dispositivo, 'ramal': cd_ramal} ORDER BY seq) AS ct
FROM school_contacts WHERE cd_unidade_educacao IS NOT NULL GROUP BY cd_unidade_educacao
"""

DECODE_JSON_ARRAY_SQL = CONTACT_LISTS_SQL

ENCODE_JSON_ARRAY_SQL = f"SELECT cod, CAST(to_json(ct) AS VARCHAR) AS ct_json FROM ({CONTACT_LISTS_SQL})"

DUPLICATE_KEYS_SQL = """
SELECT 'school_units' AS source, cd_unidade_educacao AS cod, count(*) AS rows FROM school_units
WHERE cd_unidade_educacao IS NOT NULL GROUP BY cd_unidade_educacao HAVING count(*) > 1
UNION ALL
SELECT 'school_contacts' AS source, cd_unidade_educacao AS cod, count(*) AS rows FROM school_contacts
WHERE cd_unidade_educacao IS NOT NULL GROUP BY cd_unidade_educacao HAVING count(*) > 1
"""

JOIN_CONTACTS_SQL = f"""
SELECT s.seq, s.cd_unidade_educacao AS cod, s.nm_exibicao_unidade_educacao AS nome, s.tp_escola AS tipo_cd,
       s.sg_tp_escola AS tipo, s.cd_latitude AS lat, s.cd_longitude AS lon, s.endereco_completo AS "end", c.ct
FROM school_units s LEFT JOIN ({CONTACT_LISTS_SQL}) c ON c.cod = s.cd_unidade_educacao
"""

DEFAULT_CONTACTS_SQL = f"""
SELECT seq, cod, coalesce(CAST(to_json(ct) AS VARCHAR), '""') AS ct FROM ({JOIN_CONTACTS_SQL})
"""

_LOCATED = "cd_latitude IS NOT NULL AND NOT isnan(cd_latitude)"

FILTER_LOCATED_SQL = f"SELECT * FROM school_units WHERE {_LOCATED}"

KEY_TO_STRING_SQL = "SELECT seq, cd_unidade_educacao AS cod, CAST(cd_unidade_educacao AS VARCHAR) AS cod_text FROM school_units"

RENAME_COLUMNS_SQL = """
SELECT seq, cd_unidade_educacao AS cod, dc_tipo_dispositivo_comunicacao AS tipo, dc_dispositivo AS num,
       cd_ramal AS ramal FROM school_contacts
"""

POINT_GEOMETRY_SQL = f"""
SELECT seq, cd_unidade_educacao AS cod,
       CASE WHEN cd_longitude IS NULL OR isnan(cd_longitude) THEN NULL
            ELSE {{'type': 'Point', 'coordinates': [cd_longitude, cd_latitude]}} END AS geometry
FROM school_units WHERE {_LOCATED}
"""

PACK_PROPERTIES_SQL = f"""
SELECT seq, {{'cod': CAST(cod AS VARCHAR), 'ct': ct, 'end': "end", 'nome': nome, 'tipo': tipo,
              'tipo_cd': tipo_cd}} AS properties
FROM ({JOIN_CONTACTS_SQL}) WHERE lat IS NOT NULL AND NOT isnan(lat)
"""

_FEATURE = """CAST(to_json({
  'geometry': CASE WHEN lon IS NULL OR isnan(lon) THEN NULL
                   ELSE {'coordinates': [lon, lat], 'type': 'Point'} END,
  'properties': {'cod': CAST(cod AS VARCHAR), 'ct': coalesce(to_json(ct), '""'::JSON), 'end': "end",
                 'nome': nome, 'tipo': tipo, 'tipo_cd': tipo_cd},
  'type': 'Feature'}) AS VARCHAR)"""

POINT_FEATURES_SQL = f"""
SELECT seq, cod, {_FEATURE} AS feature FROM ({JOIN_CONTACTS_SQL}) WHERE lat IS NOT NULL AND NOT isnan(lat)
"""

ENCODE_SORTED_JSON_SQL = f"""
SELECT seq, {_FEATURE} AS feature_json FROM ({JOIN_CONTACTS_SQL}) WHERE lat IS NOT NULL AND NOT isnan(lat)
"""
