-- Which indicators the next run must land again, and why.
WITH docs AS (
  SELECT code, from_json(body, '{"ultimaActualizare": "VARCHAR", "details": {"nomLoc": "BIGINT", "matTime": "BIGINT"}, "dimensionsMap": [{"dimCode": "BIGINT"}]}') AS d
  FROM indicator_meta
  WHERE http_status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC) = 1
),
slices AS (
  SELECT code, selection_hash, slice_id, bool_or(status = 'ok') AS ok
  FROM slice_log GROUP BY ALL
),
pending AS (
  SELECT code, count(*) AS n FROM slices s
  WHERE NOT ok OR NOT EXISTS (SELECT 1 FROM obs_cells o WHERE o.code = s.code AND o.slice_id = s.slice_id)
  GROUP BY code
),
reasons AS (
  SELECT coalesce(l.code, r.code) AS code, d.d.ultimaActualizare AS last_updated, r.last_updated AS saved_updated, coalesce(p.n, 0) AS pending,
         CASE WHEN l.code IS NULL THEN 'gone' WHEN d.code IS NULL THEN 'no_metadata' WHEN r.code IS NULL THEN 'new'
              WHEN r.status IS DISTINCT FROM 'ok' THEN 'failed'
              WHEN d.d.ultimaActualizare IS DISTINCT FROM r.last_updated THEN 'updated'
              WHEN coalesce(p.n, 0) > 0 THEN 'incomplete' ELSE 'current' END AS reason
  FROM (SELECT DISTINCT code FROM indicator_list) l FULL JOIN registry_prev r ON r.code = l.code
  LEFT JOIN docs d ON d.code = coalesce(l.code, r.code)
  LEFT JOIN pending p ON p.code = coalesce(l.code, r.code)
)
SELECT code, reason, reason IN ('new', 'failed', 'updated', 'incomplete') AS land, last_updated, saved_updated, pending FROM reasons
