-- Note years inside each indicator's observed year range.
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
, notes AS (
  SELECT DISTINCT code, CAST(y[2] AS INTEGER) AS y
  FROM (SELECT code, unnest(regexp_extract_all(coalesce(d.observatii, ''), '(?:^|[^0-9A-Za-z_\x{00C0}-\x{024F}])((?:19|20)[0-9]{2})(?:[^0-9A-Za-z_\x{00C0}-\x{024F}]|$)', 1)) AS y0 FROM docs) s,
       LATERAL (SELECT [NULL, y0] AS y)
),
time_dim AS (SELECT code, min(dim_index) AS pos FROM dims WHERE dim.dimCode = nullif(det.matTime, 0) GROUP BY code),
years AS (
  SELECT c.code, min(yr) AS first_year, max(yr) AS last_year FROM (
    SELECT c.code, CAST(nullif(regexp_extract(c.labels[t.pos + 1], '(^|[^0-9A-Za-z_\x{00C0}-\x{024F}])([0-9]{4})([^0-9A-Za-z_\x{00C0}-\x{024F}]|$)', 2), '') AS INTEGER) AS yr
    FROM obs_cells c JOIN time_dim t ON t.code = c.code) c
  GROUP BY c.code
)
SELECT y.code, y.first_year, y.last_year, string_agg(CAST(n.y AS VARCHAR), ',' ORDER BY n.y) AS break_years
FROM years y JOIN notes n ON n.code = y.code AND n.y BETWEEN y.first_year AND y.last_year
GROUP BY y.code, y.first_year, y.last_year
