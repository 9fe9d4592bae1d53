-- Per indicator: rows the log reported for its ok slices against rows landed in them.
WITH ok_log AS (
  SELECT code, selection_hash, slice_id, n_rows
  FROM slice_log WHERE status = 'ok'
  QUALIFY row_number() OVER (PARTITION BY code, selection_hash, slice_id ORDER BY logged_at DESC) = 1
),
reported AS (SELECT code, sum(n_rows) AS reported FROM ok_log GROUP BY code),
ok_slices AS (SELECT DISTINCT code, slice_id FROM ok_log),
landed AS (
  SELECT c.code, count(*) AS landed FROM obs_cells c SEMI JOIN ok_slices s ON s.code = c.code AND s.slice_id = c.slice_id
  GROUP BY c.code
)
SELECT r.code, r.reported, coalesce(l.landed, 0) AS landed, r.reported IS NOT DISTINCT FROM coalesce(l.landed, 0) AS ok
FROM reported r LEFT JOIN landed l ON l.code = r.code
