-- Indicators claiming locality codes that show none on a non-total locality label.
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
, loc AS (
  SELECT code, min(dim_index) AS pos FROM dims
  WHERE coalesce(det.matSiruta, 0) <> 0 AND dim.dimCode = nullif(det.nomLoc, 0) GROUP BY code
),
l AS (
  SELECT c.code, regexp_replace(c.labels[loc.pos + 1], '^\s+|\s+$', '', 'g') AS t
  FROM obs_cells c JOIN loc ON loc.code = c.code
)
SELECT loc.code,
       count(l.t) FILTER (WHERE upper(l.t) <> 'TOTAL') AS non_total,
       count(l.t) FILTER (WHERE upper(l.t) <> 'TOTAL' AND regexp_matches(l.t, '^[0-9]+\s')) AS with_code,
       count(l.t) FILTER (WHERE upper(l.t) <> 'TOTAL' AND regexp_matches(l.t, '^[0-9]+\s')) > 0 AS ok
FROM loc LEFT JOIN l ON l.code = loc.code GROUP BY loc.code
