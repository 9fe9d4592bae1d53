-- Saved validation kept for records whose metadata date is unchanged.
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
SELECT k.code, k.d.ultimaActualizare AS last_updated,
       CASE WHEN r.code IS NOT NULL AND r.last_updated IS NOT DISTINCT FROM k.d.ultimaActualizare THEN r.validation END AS validation,
       CASE WHEN r.code IS NOT NULL AND r.last_updated IS NOT DISTINCT FROM k.d.ultimaActualizare THEN r.validated_at END AS validated_at,
       CASE WHEN r.code IS NOT NULL AND r.last_updated IS NOT DISTINCT FROM k.d.ultimaActualizare THEN r.validated_version END AS validated_version,
       CASE WHEN r.code IS NOT NULL AND r.last_updated IS NOT DISTINCT FROM k.d.ultimaActualizare THEN r.slice_cells END AS slice_cells
FROM docs k LEFT JOIN registry_prev r ON r.code = k.code
