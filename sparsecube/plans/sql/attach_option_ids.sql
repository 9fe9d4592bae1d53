-- Every observed label mapped to the id of its first option with an equal match key.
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
, keyed AS (
  SELECT code, dim_index, option_pos, o.nomItemId AS option_id,
         lower(regexp_replace(regexp_replace(replace(o.label, ',', ' '), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g')) AS k
  FROM opts
),
firsts AS (SELECT code, dim_index, k, arg_min(option_id, option_pos) AS option_id FROM keyed GROUP BY ALL),
observed AS (
  SELECT DISTINCT code, CAST(i - 1 AS INTEGER) AS dim_index, labels[i] AS label
  FROM (SELECT code, labels, unnest(range(1, len(labels) + 1)) AS i FROM obs_cells)
)
SELECT b.code, b.dim_index, b.label, f.option_id, f.option_id IS NOT NULL AS mapped
FROM observed b LEFT JOIN firsts f ON f.code = b.code AND f.dim_index = b.dim_index
  AND f.k = lower(regexp_replace(regexp_replace(replace(b.label, ',', ' '), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g'))
