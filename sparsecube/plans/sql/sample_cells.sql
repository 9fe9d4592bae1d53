-- For 10 seeded (seed 42) validated indicators, the middle landed line of their first slice.
WITH picks AS (
  SELECT code FROM registry_prev WHERE validation = 'ok' ORDER BY md5('42:' || code), code LIMIT 10
),
first_slice AS (
  SELECT c.code, min(c.slice_id) AS slice_id FROM obs_cells c SEMI JOIN picks p ON p.code = c.code GROUP BY c.code
),
lines AS (
  SELECT c.* FROM obs_cells c JOIN first_slice f ON f.code = c.code AND f.slice_id = c.slice_id
  QUALIFY row_number() OVER (PARTITION BY c.code, c.line_no ORDER BY c.landed_at DESC) = 1
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY line_no) - 1 AS i, count(*) OVER (PARTITION BY code) AS n
  FROM lines
)
SELECT code, line_no, array_to_string(labels, ' | ') AS labels,
       CASE WHEN regexp_matches(regexp_replace(value_text, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
            THEN CAST(regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
FROM numbered WHERE i = n // 2
