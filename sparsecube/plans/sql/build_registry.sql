-- One registry record per catalogued indicator.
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
, per_code AS (
  SELECT k.code,
         bool_or(coalesce(t.is_locality, false)) AS has_localities,
         bool_or(r.dim_code IN (nullif(r.det.matCaen1, 0), nullif(r.det.matCaen2, 0)) OR contains(r.folded, 'caen')) AS has_caen,
         bool_or(contains(lower(coalesce(r.label, '')), 'sex')) AS has_sex,
         bool_or(r.dim_code IN (nullif(r.det.nomJud, 0), nullif(r.det.nomLoc, 0), nullif(r.det.matRegJ, 0))
                 OR regexp_matches(r.folded, 'judet|localit|macroregiun|regiun')) AS declared_territory,
         count(r.code) AS n_dims
  FROM docs k LEFT JOIN roles r ON r.code = k.code LEFT JOIN terr t ON t.code = r.code AND t.dim_index = r.dim_index
  GROUP BY k.code
),
cells AS (SELECT code, product(len(coalesce(dim.options, []))) AS c FROM dims GROUP BY code),
rec AS (
  SELECT l.code, k.code IS NOT NULL AS ok, k.d,
         coalesce(p.has_localities, false) AS has_localities, coalesce(p.has_caen, false) AS has_caen,
         coalesce(p.has_sex, false) AS has_sex, coalesce(p.declared_territory, false) AS territory,
         coalesce(p.n_dims, 0) AS n_dims, c.c AS cells
  FROM indicator_list l LEFT JOIN docs k ON k.code = l.code LEFT JOIN per_code p ON p.code = l.code
  LEFT JOIN cells c ON c.code = l.code
)
SELECT code, CASE WHEN ok THEN 'ok' ELSE 'error' END AS status,
       CASE WHEN NOT ok OR n_dims = 0 THEN 'alt' WHEN has_localities THEN 'judet_localitate'
            WHEN territory AND has_caen THEN 'teritorial_caen' WHEN territory THEN 'teritorial_simplu' ELSE 'neteritorial' END AS family,
       has_localities, has_caen, has_sex, coalesce(d.details.matSiruta, 0) <> 0 AS has_siruta,
       CAST(coalesce(cells, 0) AS BIGINT) AS total_cells,
       CASE WHEN ok AND len(coalesce(d.ancestors, [])) >= 2 THEN regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(coalesce(d.ancestors[2].name, ''), '&#537;', 'ș'), '&#539;', 'ț'), '&#351;', 'ş'), '&#355;', 'ţ'), '&#259;', 'ă'), '&#226;', 'â'), '&#238;', 'î'), '&quot;', '"'), '&apos;', ''''), '&#39;', ''''), '&lt;', '<'), '&gt;', '>'), '&nbsp;', ' '), '&amp;', '&'), '(?is)<a\b[^>]*>.*?</a>', ' ', 'g'), '<[^>]+>', ' ', 'g'), '\(\s*\)|\[\s*\]', ' ', 'g'), '\s+', ' ', 'g'), '^[ ;,\-]+|[ ;,\-]+$', '', 'g') END AS domain
FROM rec
