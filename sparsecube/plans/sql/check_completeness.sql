-- Per indicator: slices the landing log expects against slices landed.
WITH expected AS (SELECT DISTINCT code, slice_id FROM slice_log),
present AS (SELECT DISTINCT code, slice_id FROM obs_cells),
per_code AS (
  SELECT e.code,
         count(*) AS n_expected,
         count(p.slice_id) AS n_present,
         coalesce(string_agg(CASE WHEN p.slice_id IS NULL THEN CAST(e.slice_id AS VARCHAR) END, ','
                             ORDER BY e.slice_id), '') AS missing
  FROM expected e LEFT JOIN present p ON p.code = e.code AND p.slice_id = e.slice_id
  GROUP BY e.code
),
unlogged AS (
  SELECT p.code, count(*) AS n_unlogged
  FROM present p ANTI JOIN expected e ON e.code = p.code AND e.slice_id = p.slice_id
  GROUP BY p.code
)
SELECT c.code, c.n_expected, c.n_present, coalesce(u.n_unlogged, 0) AS n_unlogged, c.missing,
       c.missing = '' AS complete
FROM per_code c LEFT JOIN unlogged u ON u.code = c.code
