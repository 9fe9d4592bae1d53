-- Per indicator: first sentence of the definition, units and note years.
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
)
, units AS (
  SELECT code, string_agg(u, '; ' ORDER BY first_dim) AS units FROM (
    SELECT code, regexp_replace(substr(label, strpos(label, ':') + 1), '^\s+|\s+$', '', 'g') AS u, min(dim_index) AS first_dim
    FROM (SELECT code, dim_index, regexp_replace(coalesce(dim.label, ''), '^\s+|\s+$', '', 'g') AS label FROM dims)
    WHERE lower(label) LIKE 'um:%' GROUP BY ALL
  ) GROUP BY code
),
notes AS (
  SELECT code, string_agg(y, ',' ORDER BY y) AS note_years FROM (
    SELECT DISTINCT code, y FROM (
      SELECT code, unnest(regexp_extract_all(coalesce(d.observatii, ''), '(?:^|[^0-9A-Za-z_\x{00C0}-\x{024F}])((?:19|20)[0-9]{2})(?:[^0-9A-Za-z_\x{00C0}-\x{024F}]|$)', 1)) AS y FROM docs)
  ) GROUP BY code
)
SELECT k.code,
       left(regexp_replace(
         CASE WHEN regexp_matches(coalesce(k.d.definitie, ''), '\.\s') THEN regexp_extract(coalesce(k.d.definitie, ''), '^(?s)(.*?\.)\s', 1)
              ELSE coalesce(k.d.definitie, '') END, '^\s+|\s+$', '', 'g'), 400) AS first_sentence,
       coalesce(u.units, '') AS units, coalesce(n.note_years, '') AS note_years
FROM docs k LEFT JOIN units u ON u.code = k.code LEFT JOIN notes n ON n.code = k.code
