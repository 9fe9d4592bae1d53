-- Landed lines set aside per indicator, by reason.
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
, n_dims AS (SELECT code, len(coalesce(d.dimensionsMap, [])) AS n FROM docs),
tagged AS (
  SELECT c.code,
         n.n IS NULL OR n.n <> len(c.labels) AS wrong,
         regexp_replace(c.value_text, '^\s+|\s+$', '', 'g') AS t, c.value_text
  FROM obs_cells c LEFT JOIN n_dims n ON n.code = c.code
),
counts AS (
  SELECT code,
         count(*) FILTER (WHERE wrong) AS wrong_labels,
         count(*) FILTER (WHERE NOT wrong AND t <> '' AND NOT regexp_matches(t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')) AS marker,
         count(*) FILTER (WHERE NOT wrong AND t = '') AS blank,
         count(*) FILTER (WHERE NOT wrong AND value_text IS NULL) AS null_value
  FROM tagged GROUP BY code
)
SELECT * FROM counts WHERE wrong_labels + marker + blank + null_value > 0
