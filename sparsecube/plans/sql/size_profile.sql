-- Cells, default level and split plan of every indicator with dimensions.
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
, opt_levels AS (
  SELECT t.code, t.dim_index, t.is_locality, p.option_pos, p.o, p.t AS trimmed,
         CASE WHEN t.is_locality THEN 'localitate' ELSE p.level END AS level
  FROM terr t JOIN places p ON p.code = t.code AND p.dim_index = t.dim_index
)
, lv AS (
  SELECT code, arg_max(level, list_position(['national', 'macroregiune', 'regiune', 'judet', 'localitate', 'necunoscut'], level)) FILTER (WHERE level <> 'necunoscut') AS finest
  FROM opt_levels GROUP BY code
),
sizes AS (
  SELECT r.code, r.dim_index, r.label, r.role, len(coalesce(d.dim.options, [])) AS n
  FROM roles r JOIN dims d ON d.code = r.code AND d.dim_index = r.dim_index
),
per AS (
  SELECT code, CAST(product(n) AS BIGINT) AS cells,
         bool_or(role IN ('teritoriu', 'timp')) AS tidy_ready,
         arg_max(label, (n, -dim_index)) AS big_label, max(n) AS big_n,
         count(*) FILTER (WHERE role = 'teritoriu') AS n_terr
  FROM sizes GROUP BY code
),
terr_big AS (SELECT code, arg_max(dim_index, (n, -dim_index)) AS big_dim FROM sizes WHERE role = 'teritoriu' GROUP BY code),
county AS (
  SELECT s.code, arg_min(s.n, s.dim_index) AS county_n FROM sizes s JOIN terr_big b ON b.code = s.code AND s.dim_index <> b.big_dim
  WHERE s.role = 'teritoriu' GROUP BY s.code
),
loc AS (SELECT code, bool_or(is_locality) AS has_loc FROM terr GROUP BY code)
SELECT p.code, p.cells, lv.finest AS default_level, p.tidy_ready,
       CASE WHEN p.cells <= 100000 THEN 'single'
            WHEN coalesce(l.has_loc, false) AND p.n_terr >= 2 THEN 'by_county'
            ELSE 'split:' || p.big_label END AS split,
       CAST(CASE WHEN p.cells <= 100000 THEN 1
            WHEN coalesce(l.has_loc, false) AND p.n_terr >= 2 THEN c.county_n
            ELSE ceil(p.big_n / greatest(1, 100000 // greatest(1, p.cells // p.big_n))) END AS BIGINT) AS slices
FROM per p LEFT JOIN lv ON lv.code = p.code LEFT JOIN loc l ON l.code = p.code LEFT JOIN county c ON c.code = p.code
