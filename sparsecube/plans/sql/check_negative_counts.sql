-- Negative values in person-count indicators that are not balances.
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
, flags AS (
  SELECT k.code,
         bool_or(starts_with(lower(coalesce(dm.dim.label, '')), 'um') AND contains(lower(coalesce(dm.dim.label, '')), 'persoane')) AS persons,
         bool_or(regexp_matches(translate(lower(coalesce(dm.dim.label, '')), 'ăâîșşțţ', 'aaisstt'), 'spor|sold|migrat|crestere|variatia|diferenta')) AS balance_dim,
         regexp_matches(translate(lower(coalesce(any_value(k.d.matrixName), '')), 'ăâîșşțţ', 'aaisstt'), 'spor|sold|migrat|crestere|variatia|diferenta') AS balance_name
  FROM docs k JOIN dims dm ON dm.code = k.code GROUP BY k.code
),
checked AS (SELECT code FROM flags WHERE persons AND NOT balance_dim AND NOT balance_name)
SELECT k.code, count(c.code) FILTER (WHERE CASE WHEN regexp_matches(regexp_replace(value_text, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS DOUBLE) END < 0) AS negatives,
       count(c.code) FILTER (WHERE CASE WHEN regexp_matches(regexp_replace(value_text, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS DOUBLE) END < 0) = 0 AS ok
FROM checked k LEFT JOIN obs_cells c ON c.code = k.code GROUP BY k.code
