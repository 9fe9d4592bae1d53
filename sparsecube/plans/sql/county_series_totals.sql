-- Yearly county totals of the largest locality cube, selected at every other total.
WITH latest AS (
  SELECT * FROM obs_cells WHERE code = 'POP0000H'
  QUALIFY row_number() OVER (PARTITION BY slice_id, line_no ORDER BY landed_at DESC) = 1
),
kept AS (
  SELECT labels[4] AS county,
         CAST(regexp_extract(labels[6], '([0-9]{4})', 1) AS INTEGER) AS year,
         CASE WHEN regexp_matches(regexp_replace(value_text, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
              THEN CAST(regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value,
         landed_at, slice_id, line_no
  FROM latest
  WHERE labels[1] = 'Total' AND labels[2] = 'Total' AND labels[3] = 'Total' AND labels[5] = 'TOTAL'
)
SELECT county, year, value FROM kept WHERE year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY county, year ORDER BY landed_at DESC, slice_id DESC, line_no DESC) = 1
