-- A small probe slice of every indicator: one row per chosen option.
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
, all_dims AS (
  SELECT r.code, r.dim_index, r.role, r.dim_code, r.det, coalesce(t.is_locality, false) AS is_loc
  FROM roles r LEFT JOIN terr t ON t.code = r.code AND t.dim_index = r.dim_index
),
paired AS (
  SELECT code FROM all_dims WHERE role = 'teritoriu' GROUP BY code
  HAVING bool_or(dim_code = nullif(det.nomLoc, 0)) AND count(*) FILTER (WHERE dim_code IS DISTINCT FROM nullif(det.nomLoc, 0)) > 0
),
loc_dim AS (
  SELECT a.code, min(a.dim_index) AS dim_index FROM all_dims a SEMI JOIN paired p ON p.code = a.code
  WHERE a.dim_code = nullif(a.det.nomLoc, 0) GROUP BY a.code
),
county_dim AS (
  SELECT a.code, min(a.dim_index) AS dim_index FROM all_dims a SEMI JOIN paired p ON p.code = a.code
  WHERE a.role = 'teritoriu' AND a.dim_code IS DISTINCT FROM nullif(a.det.nomLoc, 0) GROUP BY a.code
),
first_county AS (
  SELECT c.code, arg_min(x.o.nomItemId, x.option_pos) AS id
  FROM county_dim c JOIN opts x ON x.code = c.code AND x.dim_index = c.dim_index
  WHERE upper(regexp_replace(coalesce(x.o.label, ''), '^\s+|\s+$', '', 'g')) <> 'TOTAL' GROUP BY c.code
),
loc_pick AS (
  SELECT x.code, x.dim_index, x.option_pos, x.o.label AS label
  FROM opts x JOIN loc_dim l ON l.code = x.code AND l.dim_index = x.dim_index LEFT JOIN first_county f ON f.code = x.code
  WHERE (f.id IS NOT NULL AND x.o.parentId = f.id)
     OR (f.id IS NULL AND x.option_pos < 20)
),
county_pick AS (
  SELECT x.code, x.dim_index, x.option_pos, x.o.label AS label
  FROM opts x JOIN county_dim c ON c.code = x.code AND c.dim_index = x.dim_index JOIN first_county f ON f.code = x.code
  WHERE x.o.nomItemId = f.id
  QUALIFY row_number() OVER (PARTITION BY x.code ORDER BY x.option_pos) = 1
),
time_years AS (
  SELECT x.code, x.dim_index, x.option_pos, x.o.label AS label,
         CAST(nullif(regexp_extract(x.o.label, '(^|[^0-9A-Za-z_\x{00C0}-\x{024F}])([0-9]{4})([^0-9A-Za-z_\x{00C0}-\x{024F}]|$)', 2), '') AS INTEGER) AS year
  FROM opts x JOIN all_dims a ON a.code = x.code AND a.dim_index = x.dim_index
  WHERE a.dim_code = nullif(a.det.matTime, 0)
),
time_pick AS (
  SELECT code, dim_index, option_pos, label FROM (
    SELECT *, count(year) OVER (PARTITION BY code, dim_index) AS n_years FROM time_years)
  QUALIFY row_number() OVER (PARTITION BY code, dim_index ORDER BY year DESC NULLS LAST,
                             CASE WHEN n_years = 0 THEN -option_pos ELSE option_pos END) = 1
),
terr_pick AS (
  SELECT x.code, x.dim_index, x.option_pos, x.o.label AS label
  FROM opts x JOIN all_dims a ON a.code = x.code AND a.dim_index = x.dim_index
  WHERE a.role = 'teritoriu' AND a.dim_code IS DISTINCT FROM nullif(a.det.matTime, 0)
    AND NOT EXISTS (SELECT 1 FROM loc_dim l WHERE l.code = x.code AND l.dim_index = x.dim_index)
    AND NOT EXISTS (SELECT 1 FROM county_dim c WHERE c.code = x.code AND c.dim_index = x.dim_index)
),
other_pick AS (
  SELECT x.code, x.dim_index, x.option_pos, x.o.label AS label
  FROM opts x JOIN all_dims a ON a.code = x.code AND a.dim_index = x.dim_index
  WHERE a.role <> 'teritoriu' AND a.dim_code IS DISTINCT FROM nullif(a.det.matTime, 0) AND x.option_pos = 0
)
SELECT * FROM loc_pick UNION ALL SELECT * FROM county_pick UNION ALL SELECT * FROM time_pick
UNION ALL SELECT * FROM terr_pick UNION ALL SELECT * FROM other_pick
