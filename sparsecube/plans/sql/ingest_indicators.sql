-- One indicator record per current metadata document.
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
SELECT code, coalesce(d.matrixName, '') AS name, coalesce(d.definitie, '') AS definition,
       coalesce(d.metodologie, '') AS methodology, coalesce(d.observatii, '') AS notes,
       d.ultimaActualizare AS last_updated,
       CAST(try_strptime(d.ultimaActualizare, '%d-%m-%Y') AS DATE) AS updated_on,
       coalesce(d.periodicitati, []) AS periodicity,
       CAST(len(coalesce(d.dimensionsMap, [])) AS INTEGER) AS n_dims,
       CAST(len(list_filter(coalesce(d.ancestors, []), lambda a: a.code IS NOT NULL AND a.code <> '')) AS INTEGER) AS n_ancestors,
       coalesce(d.details.matSiruta, 0) <> 0 AS has_siruta
FROM docs
