-- Every figure beside that of the same period a year before.
WITH docs AS (
  SELECT code, from_json(body, '{"ultimaActualizare": "VARCHAR", "details": {"nomLoc": "BIGINT", "matTime": "BIGINT"}, "dimensionsMap": [{"dimCode": "BIGINT"}]}') AS d
  FROM indicator_meta
  WHERE http_status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC) = 1
),
layout AS (
  SELECT code, len(d.dimensionsMap) AS n_dims,
         list_position([x.dimCode FOR x IN d.dimensionsMap], nullif(d.details.nomLoc, 0)) AS loc,
         list_position([x.dimCode FOR x IN d.dimensionsMap], nullif(d.details.matTime, 0)) AS period
  FROM docs
),
lines AS (
  SELECT o.code, slice_id, line_no, landed_at, labels, labels[period] AS label, period, TRY_CAST(nullif(regexp_extract(labels[period], '(^|[^0-9A-Za-z_])([0-9]{4})($|[^0-9A-Za-z_])', 2), '') AS INTEGER) AS year, CASE WHEN regexp_matches(regexp_replace(value_text, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
            THEN CAST(regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
  FROM (SELECT * FROM obs_cells QUALIFY row_number() OVER (PARTITION BY code, slice_id, line_no ORDER BY landed_at DESC) = 1) o JOIN layout l ON l.code = o.code
  WHERE len(labels) = n_dims AND period IS NOT NULL
),
dated AS (SELECT * FROM lines WHERE year IS NOT NULL),
asked AS (
  SELECT *, list_transform(labels, lambda x, i: CASE WHEN i = period THEN replace(x, CAST(year AS VARCHAR), CAST(year - 1 AS VARCHAR)) ELSE x END) AS before
  FROM dated
),
figures AS (SELECT code, labels, value FROM dated QUALIFY row_number() OVER (PARTITION BY code, labels ORDER BY landed_at DESC, slice_id DESC, line_no DESC) = 1)
SELECT a.code, slice_id, line_no, year, a.value, f.value AS previous, a.value - f.value AS change,
       CASE WHEN f.value > 0 THEN 100 * (a.value - f.value) / f.value END AS change_pct
FROM asked a LEFT JOIN figures f ON f.code = a.code AND f.labels = a.before
