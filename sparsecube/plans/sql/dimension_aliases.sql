-- A short alias per dimension: its first label word of four or more letters that names only it.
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
, labs AS (SELECT code, dim_index, coalesce(dim.label, '') AS label, lower(regexp_replace(coalesce(dim.label, ''), '^\s+|\s+$', '', 'g')) AS lt FROM dims),
words AS (
  SELECT code, dim_index, label, lt, w, pos FROM (
    SELECT code, dim_index, label, lt, regexp_replace(ws[i], '[,.:()]', '', 'g') AS w, i AS pos
    FROM (SELECT *, string_split_regex(regexp_replace(label, '^\s+|\s+$', '', 'g'), '\s+') AS ws FROM labs),
         LATERAL (SELECT unnest(range(1, len(ws) + 1)) AS i)
  ) WHERE length(w) >= 4
),
good AS (
  SELECT w.code, w.dim_index, w.w, w.pos FROM words w
  WHERE NOT EXISTS (SELECT 1 FROM labs o WHERE o.code = w.code AND o.dim_index <> w.dim_index AND o.lt = lower(w.w))
    AND (w.lt = lower(w.w)
         OR (contains(lower(w.label), lower(w.w))
             AND NOT EXISTS (SELECT 1 FROM labs o WHERE o.code = w.code AND o.dim_index <> w.dim_index AND contains(lower(o.label), lower(w.w)))))
)
SELECT l.code, l.dim_index, coalesce(lower(arg_min(g.w, g.pos)), any_value(l.label)) AS alias
FROM labs l LEFT JOIN good g ON g.code = l.code AND g.dim_index = l.dim_index
GROUP BY l.code, l.dim_index
