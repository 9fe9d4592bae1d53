-- Every locality figure per 1,000 inhabitants.
WITH docs AS (
  SELECT code, from_json(body, '{"ultimaActualizare": "VARCHAR", "details": {"nomLoc": "BIGINT", "matTime": "BIGINT"}, "dimensionsMap": [{"dimCode": "BIGINT"}]}') AS d
  FROM indicator_meta
  WHERE http_status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC) = 1
),
layout AS (
  SELECT code, len(d.dimensionsMap) AS n_dims,
         list_position([x.dimCode FOR x IN d.dimensionsMap], nullif(d.details.nomLoc, 0)) AS loc,
         list_position([x.dimCode FOR x IN d.dimensionsMap], nullif(d.details.matTime, 0)) AS period
  FROM docs
),
placed AS (
  SELECT 'people' AS kind, code, slice_id, line_no, landed_at, labels, value_text FROM series_cells WHERE code = 'POP0000H' QUALIFY row_number() OVER (PARTITION BY slice_id, line_no ORDER BY landed_at DESC) = 1
  UNION ALL
  SELECT 'figure', code, slice_id, line_no, landed_at, labels, value_text FROM obs_cells WHERE code <> 'POP0000H' QUALIFY row_number() OVER (PARTITION BY code, slice_id, line_no ORDER BY landed_at DESC) = 1
),
dated AS (
  SELECT p.*, TRY_CAST(nullif(regexp_extract(labels[loc], '^([0-9]+)\s', 1), '') AS BIGINT) AS siruta, TRY_CAST(nullif(regexp_extract(labels[period], '(^|[^0-9A-Za-z_])([0-9]{4})($|[^0-9A-Za-z_])', 2), '') AS INTEGER) AS year, CASE WHEN regexp_matches(regexp_replace(value_text, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
            THEN CAST(regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
  FROM placed p JOIN layout l ON l.code = p.code WHERE loc IS NOT NULL
),
people AS (
  SELECT siruta, year, value FROM dated
  WHERE kind = 'people' AND len(list_filter(labels[1:3], lambda x: x = 'Total')) = 3
  QUALIFY row_number() OVER (PARTITION BY siruta, year ORDER BY landed_at DESC, slice_id DESC, line_no DESC) = 1
)
SELECT d.code, d.slice_id, d.line_no, d.siruta, d.year, d.value, p.value AS population,
       CASE WHEN p.value <> 0 THEN 1000 * d.value / p.value END AS rate
FROM dated d LEFT JOIN people p ON p.siruta = d.siruta AND p.year = d.year
WHERE kind = 'figure' AND d.siruta IS NOT NULL AND d.year IS NOT NULL
