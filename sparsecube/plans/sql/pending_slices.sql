-- Logged slices not yet done: no ok log row, or an ok row but no landed cells.
WITH slices AS (
  SELECT code, selection_hash, slice_id, count(*) AS attempts, bool_or(status = 'ok') AS any_ok
  FROM slice_log GROUP BY code, selection_hash, slice_id
),
landed AS (SELECT DISTINCT code, slice_id FROM obs_cells)
SELECT s.code, s.selection_hash, s.slice_id,
       CASE WHEN NOT s.any_ok THEN 'failed' ELSE 'no_cells' END AS reason, s.attempts
FROM slices s LEFT JOIN landed l ON l.code = s.code AND l.slice_id = s.slice_id
WHERE NOT (s.any_ok AND l.slice_id IS NOT NULL)
