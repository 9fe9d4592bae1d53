-- Figures that changed between successive landings of a cell.
WITH lines AS (
  SELECT 'obs_cells' AS source, code, labels, landed_at, slice_id, line_no, CASE WHEN regexp_matches(regexp_replace(value_text, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
            THEN CAST(regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM obs_cells
  UNION ALL
  SELECT 'series_cells', code, labels, landed_at, slice_id, line_no, CASE WHEN regexp_matches(regexp_replace(value_text, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
            THEN CAST(regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM series_cells
),
figures AS (
  SELECT source, code, labels, landed_at, value AS new_value FROM lines
  WHERE len(list_filter(labels, lambda x: coalesce(x, '') = '')) = 0
  QUALIFY row_number() OVER (PARTITION BY source, code, labels, landed_at ORDER BY slice_id DESC, line_no DESC) = 1
),
steps AS (
  SELECT *, lag(new_value) OVER w AS old_value, row_number() OVER w AS n FROM figures
  WINDOW w AS (PARTITION BY source, code, labels ORDER BY landed_at)
)
SELECT source, code, labels, landed_at, old_value, new_value,
       CASE WHEN new_value IS NULL THEN 'withdrawn' WHEN old_value IS NULL THEN 'filled' ELSE 'revised' END AS kind
FROM steps WHERE n > 1 AND new_value IS DISTINCT FROM old_value
