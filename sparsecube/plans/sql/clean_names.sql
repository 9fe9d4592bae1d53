-- Cleaned breadcrumb and domain of every indicator.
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
, crumbs AS (
  SELECT code, i, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(coalesce(d.ancestors[i].name, ''), '&#537;', 'ș'), '&#539;', 'ț'), '&#351;', 'ş'), '&#355;', 'ţ'), '&#259;', 'ă'), '&#226;', 'â'), '&#238;', 'î'), '&quot;', '"'), '&apos;', ''''), '&#39;', ''''), '&lt;', '<'), '&gt;', '>'), '&nbsp;', ' '), '&amp;', '&'), '(?is)<a\b[^>]*>.*?</a>', ' ', 'g'), '<[^>]+>', ' ', 'g'), '\(\s*\)|\[\s*\]', ' ', 'g'), '\s+', ' ', 'g'), '^[ ;,\-]+|[ ;,\-]+$', '', 'g') AS nm
  FROM (SELECT code, d, unnest(range(2, len(coalesce(d.ancestors, [])) + 1)) AS i FROM docs)
)
SELECT k.code,
       coalesce((SELECT string_agg(c.nm, ' > ' ORDER BY c.i) FROM crumbs c WHERE c.code = k.code AND c.nm <> ''), '') AS breadcrumb,
       CASE WHEN len(coalesce(k.d.ancestors, [])) >= 2 THEN regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(coalesce(k.d.ancestors[2].name, ''), '&#537;', 'ș'), '&#539;', 'ț'), '&#351;', 'ş'), '&#355;', 'ţ'), '&#259;', 'ă'), '&#226;', 'â'), '&#238;', 'î'), '&quot;', '"'), '&apos;', ''''), '&#39;', ''''), '&lt;', '<'), '&gt;', '>'), '&nbsp;', ' '), '&amp;', '&'), '(?is)<a\b[^>]*>.*?</a>', ' ', 'g'), '<[^>]+>', ' ', 'g'), '\(\s*\)|\[\s*\]', ' ', 'g'), '\s+', ' ', 'g'), '^[ ;,\-]+|[ ;,\-]+$', '', 'g') END AS domain
FROM docs k
