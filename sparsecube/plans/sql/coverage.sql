-- Years covered and missing, and extremes, per unit of every indicator.
WITH docs AS (
  SELECT code, fetched_at, from_json(body, '{"matrixName": "VARCHAR", "definitie": "VARCHAR", "metodologie": "VARCHAR",
      "observatii": "VARCHAR", "ultimaActualizare": "VARCHAR", "periodicitati": ["VARCHAR"],
      "ancestors": [{"name": "VARCHAR", "code": "VARCHAR"}],
      "details": {"nomJud": "BIGINT", "nomLoc": "BIGINT", "matRegJ": "BIGINT", "matTime": "BIGINT", "matCaen1": "BIGINT",
                  "matCaen2": "BIGINT", "matSiruta": "BIGINT"},
      "dimensionsMap": [{"dimCode": "BIGINT", "label": "VARCHAR",
                         "options": [{"label": "VARCHAR", "nomItemId": "BIGINT", "offset": "INTEGER", "parentId": "BIGINT"}]}]}') AS d
  FROM indicator_meta
  WHERE http_status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC) = 1
),
dims AS (
  SELECT code, d.details AS det, CAST(i AS INTEGER) AS dim_index, d.dimensionsMap[i + 1] AS dim
  FROM (SELECT code, d, unnest(range(len(coalesce(d.dimensionsMap, [])))) AS i FROM docs)
),
opts AS (
  SELECT code, dim_index, det, dim.dimCode AS dim_code, dim.label AS dim_label, CAST(j AS INTEGER) AS option_pos,
         dim.options[j + 1] AS o
  FROM (SELECT *, unnest(range(len(coalesce(dim.options, [])))) AS j FROM dims)
)
, gaz AS (SELECT DISTINCT translate(lower(regexp_replace(county_name, '^\s+|\s+$', '', 'g')), 'ăâîșşțţ', 'aaisstt') AS k FROM county_gazetteer),
places AS (
  SELECT o.*, t,
         CASE WHEN regexp_matches(t, '^[0-9]+\s') THEN 'localitate'
              WHEN upper(t) LIKE 'TOTAL%' OR translate(lower(t), 'ăâîșşțţ', 'aaisstt') IN ('nivel national', 'total national') THEN 'national'
              WHEN upper(t) LIKE 'MACROREGIUNEA%' THEN 'macroregiune'
              WHEN upper(t) LIKE 'REGIUNEA%' THEN 'regiune'
              WHEN translate(lower(t), 'ăâîșşțţ', 'aaisstt') IN (SELECT k FROM gaz) THEN 'judet'
              ELSE 'necunoscut' END AS level,
         CASE WHEN NOT regexp_matches(t, '^[0-9]+\s') THEN NULL
              WHEN regexp_matches(upper(regexp_replace(t, '^[0-9]+\s+', '')), '^MUNICIPIUL ') THEN 'municipiu'
              WHEN regexp_matches(upper(regexp_replace(t, '^[0-9]+\s+', '')), '^(ORASUL|ORAS) ') THEN 'oras'
              WHEN regexp_matches(upper(regexp_replace(t, '^[0-9]+\s+', '')), '^(SECTORUL|SECTOR) ') THEN 'sector'
              ELSE 'comuna' END AS type,
         regexp_matches(t, '^[0-9]+(\s|$)') AS numeric_first,
         upper(t) = 'TOTAL' AS exact_total
  FROM (SELECT *, regexp_replace(coalesce(o.label, ''), '^\s+|\s+$', '', 'g') AS t FROM opts) o
),
sampled AS (
  SELECT * FROM places WHERE NOT exact_total
  QUALIFY row_number() OVER (PARTITION BY code, dim_index ORDER BY option_pos) <= 20
),
votes AS (
  SELECT code, dim_index, count(*) AS n_sample,
         count(*) FILTER (WHERE type IN ('municipiu', 'oras', 'sector') OR level IN ('judet', 'regiune', 'macroregiune')) AS n_place,
         count(*) FILTER (WHERE numeric_first) AS n_numeric,
         count(*) FILTER (WHERE level = 'localitate') AS n_settlement
  FROM sampled GROUP BY code, dim_index
),
roles AS (
  SELECT dm.code, dm.dim_index, dm.dim.label AS label, dm.dim.dimCode AS dim_code, dm.det,
         translate(lower(coalesce(dm.dim.label, '')), 'ăâîșşțţ', 'aaisstt') AS folded,
         coalesce(v.n_sample, 0) AS n_sample, coalesce(v.n_place, 0) AS n_place,
         coalesce(v.n_numeric, 0) AS n_numeric, coalesce(v.n_settlement, 0) AS n_settlement,
         CASE WHEN dm.dim.dimCode IN (nullif(dm.det.nomJud, 0), nullif(dm.det.nomLoc, 0), nullif(dm.det.matRegJ, 0))
                   OR regexp_matches(translate(lower(coalesce(dm.dim.label, '')), 'ăâîșşțţ', 'aaisstt'), 'judet|localit|macroregiun|regiun')
                   OR coalesce(v.n_place, 0) * 2 > coalesce(v.n_sample, 0) AND coalesce(v.n_sample, 0) > 0 THEN 'teritoriu'
              WHEN dm.dim.dimCode = nullif(dm.det.matTime, 0) THEN 'timp'
              WHEN dm.dim.dimCode IN (nullif(dm.det.matCaen1, 0), nullif(dm.det.matCaen2, 0))
                   OR contains(translate(lower(coalesce(dm.dim.label, '')), 'ăâîșşțţ', 'aaisstt'), 'caen') THEN 'caen'
              WHEN lower(regexp_replace(coalesce(dm.dim.label, ''), '^\s+|\s+$', '', 'g')) LIKE 'um:%' THEN 'um'
              ELSE 'alt' END AS role
  FROM dims dm LEFT JOIN votes v ON v.code = dm.code AND v.dim_index = dm.dim_index
),
terr AS (
  SELECT *,
         coalesce(dim_code = nullif(det.nomLoc, 0), false)
         OR (contains(folded, 'localit') AND (coalesce(det.matSiruta, 0) <> 0 OR n_numeric * 2 > n_sample AND n_sample > 0))
         OR (NOT contains(folded, 'localit') AND n_sample > 0 AND n_numeric * 2 > n_sample AND n_settlement * 2 > n_sample)
         AS is_locality
  FROM roles WHERE role = 'teritoriu'
)
, unit_dim AS (
  SELECT code, arg_min(dim_index, (NOT coalesce(is_locality, false), dim_index)) AS unit_pos FROM terr GROUP BY code
),
time_dim AS (SELECT code, min(dim_index) AS time_pos FROM roles WHERE dim_code = nullif(det.matTime, 0) GROUP BY code),
latest AS (
  SELECT * FROM obs_cells
  QUALIFY row_number() OVER (PARTITION BY code, slice_id, line_no ORDER BY landed_at DESC) = 1
),
rows AS (
  SELECT c.code,
         CASE WHEN u.unit_pos IS NULL THEN '(all)'
              WHEN regexp_matches(regexp_replace(c.labels[u.unit_pos + 1], '^\s+|\s+$', '', 'g'), '^[0-9]+\s')
              THEN regexp_extract(regexp_replace(c.labels[u.unit_pos + 1], '^\s+|\s+$', '', 'g'), '^([0-9]+)', 1)
              ELSE c.labels[u.unit_pos + 1] END AS unit,
         CAST(nullif(regexp_extract(c.labels[t.time_pos + 1], '(^|[^0-9A-Za-z_\x{00C0}-\x{024F}])([0-9]{4})([^0-9A-Za-z_\x{00C0}-\x{024F}]|$)', 2), '') AS INTEGER) AS year,
         CASE WHEN regexp_matches(regexp_replace(value_text, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
  FROM latest c JOIN time_dim t ON t.code = c.code LEFT JOIN unit_dim u ON u.code = c.code
),
y AS (SELECT * FROM rows WHERE year IS NOT NULL),
code_years AS (SELECT code, count(DISTINCT year) AS n FROM y GROUP BY code)
SELECT y.code, y.unit, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS n_years,
       max(cy.n) - count(DISTINCT year) AS missing_years,
       min(value) AS min_value, min(year) FILTER (WHERE value IS NOT NULL AND value = mn) AS min_year,
       max(value) AS max_value, min(year) FILTER (WHERE value IS NOT NULL AND value = mx) AS max_year
FROM (SELECT *, min(value) OVER (PARTITION BY code, unit) AS mn, max(value) OVER (PARTITION BY code, unit) AS mx FROM y) y
JOIN code_years cy ON cy.code = y.code
GROUP BY y.code, y.unit
