-- Role, sizes and first labels of groups, leaves and totals per dimension.
WITH RECURSIVE docs AS (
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
, nodes AS (
  SELECT x.code, x.dim_index, x.option_pos, x.o.label AS label,
         (SELECT min(y.option_pos) FROM opts y
          WHERE y.code = x.code AND y.dim_index = x.dim_index AND y.o.nomItemId = x.o.parentId
            AND coalesce(x.o.parentId, 0) <> 0 AND x.o.parentId IS DISTINCT FROM x.o.nomItemId) AS parent_pos,
         length(regexp_extract(coalesce(x.o.label, ''), '^\s*', 0)) AS indent
  FROM opts x
),
edge_dims AS (SELECT DISTINCT code, dim_index FROM nodes WHERE parent_pos IS NOT NULL),
walk(code, dim_index, option_pos, depth) AS (
  SELECT n.code, n.dim_index, n.option_pos, 0 FROM nodes n SEMI JOIN edge_dims e USING (code, dim_index)
  WHERE n.parent_pos IS NULL
  UNION ALL
  SELECT n.code, n.dim_index, n.option_pos, w.depth + 1
  FROM nodes n JOIN walk w ON n.code = w.code AND n.dim_index = w.dim_index AND n.parent_pos = w.option_pos
),
by_parents AS (
  SELECT n.code, n.dim_index, n.option_pos, w.depth, w.depth IS NULL AS in_cycle
  FROM nodes n SEMI JOIN edge_dims e USING (code, dim_index)
  LEFT JOIN walk w USING (code, dim_index, option_pos)
),
by_indent AS (
  SELECT n.code, n.dim_index, n.option_pos, CAST(n.indent AS INTEGER) AS indent,
         CAST(CASE WHEN count(DISTINCT n.indent) OVER (PARTITION BY n.code, n.dim_index) < 2 THEN 0
              ELSE dense_rank() OVER (PARTITION BY n.code, n.dim_index ORDER BY n.indent) - 1 END AS INTEGER) AS depth
  FROM nodes n ANTI JOIN edge_dims e USING (code, dim_index)
),
depths AS (
  SELECT n.code, n.dim_index, n.option_pos, n.label, coalesce(p.depth, i.depth) AS depth,
         coalesce(upper(regexp_replace(n.label, '^\s+|\s+$', '', 'g')) LIKE 'TOTAL%', false) AS is_total
  FROM nodes n LEFT JOIN by_parents p USING (code, dim_index, option_pos) LEFT JOIN by_indent i USING (code, dim_index, option_pos)
),
shaped AS (
  SELECT *, max(depth) OVER (PARTITION BY code, dim_index) AS deepest,
         count(DISTINCT depth) OVER (PARTITION BY code, dim_index) AS n_depths
  FROM depths
)
, flags AS (
  SELECT *, n_depths >= 2 AND (depth < deepest OR is_total) AS is_group,
         n_depths >= 2 AND depth = deepest AND NOT is_total AS is_leaf,
         regexp_replace(label, '^\s+|\s+$', '', 'g') AS trimmed
  FROM shaped
)
SELECT r.code, r.dim_index, r.role, CAST(count(f.option_pos) AS INTEGER) AS n_options,
       CAST(count(DISTINCT f.depth) AS INTEGER) AS n_depths,
       CAST(count(*) FILTER (WHERE f.is_group) AS INTEGER) AS n_groups,
       CAST(count(*) FILTER (WHERE f.is_leaf) AS INTEGER) AS n_leaves,
       CAST(count(*) FILTER (WHERE f.is_total) AS INTEGER) AS n_totals,
       coalesce(array_to_string(list(f.trimmed ORDER BY f.option_pos) FILTER (WHERE f.is_group)[1:3], ' | '), '') AS first_groups,
       coalesce(array_to_string(list(f.trimmed ORDER BY f.option_pos) FILTER (WHERE f.is_leaf)[1:3], ' | '), '') AS first_leaves,
       coalesce(array_to_string(list(f.trimmed ORDER BY f.option_pos) FILTER (WHERE f.is_total)[1:3], ' | '), '') AS first_totals
FROM roles r LEFT JOIN flags f ON f.code = r.code AND f.dim_index = r.dim_index
GROUP BY r.code, r.dim_index, r.role
