-- Depth by leading white-space width, for dimensions without parent links.
WITH RECURSIVE docs AS (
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
, nodes AS (
  SELECT x.code, x.dim_index, x.option_pos, x.o.label AS label,
         (SELECT min(y.option_pos) FROM opts y
          WHERE y.code = x.code AND y.dim_index = x.dim_index AND y.o.nomItemId = x.o.parentId
            AND coalesce(x.o.parentId, 0) <> 0 AND x.o.parentId IS DISTINCT FROM x.o.nomItemId) AS parent_pos,
         length(regexp_extract(coalesce(x.o.label, ''), '^\s*', 0)) AS indent
  FROM opts x
),
edge_dims AS (SELECT DISTINCT code, dim_index FROM nodes WHERE parent_pos IS NOT NULL),
walk(code, dim_index, option_pos, depth) AS (
  SELECT n.code, n.dim_index, n.option_pos, 0 FROM nodes n SEMI JOIN edge_dims e USING (code, dim_index)
  WHERE n.parent_pos IS NULL
  UNION ALL
  SELECT n.code, n.dim_index, n.option_pos, w.depth + 1
  FROM nodes n JOIN walk w ON n.code = w.code AND n.dim_index = w.dim_index AND n.parent_pos = w.option_pos
),
by_parents AS (
  SELECT n.code, n.dim_index, n.option_pos, w.depth, w.depth IS NULL AS in_cycle
  FROM nodes n SEMI JOIN edge_dims e USING (code, dim_index)
  LEFT JOIN walk w USING (code, dim_index, option_pos)
),
by_indent AS (
  SELECT n.code, n.dim_index, n.option_pos, CAST(n.indent AS INTEGER) AS indent,
         CAST(CASE WHEN count(DISTINCT n.indent) OVER (PARTITION BY n.code, n.dim_index) < 2 THEN 0
              ELSE dense_rank() OVER (PARTITION BY n.code, n.dim_index ORDER BY n.indent) - 1 END AS INTEGER) AS depth
  FROM nodes n ANTI JOIN edge_dims e USING (code, dim_index)
),
depths AS (
  SELECT n.code, n.dim_index, n.option_pos, n.label, coalesce(p.depth, i.depth) AS depth,
         coalesce(upper(regexp_replace(n.label, '^\s+|\s+$', '', 'g')) LIKE 'TOTAL%', false) AS is_total
  FROM nodes n LEFT JOIN by_parents p USING (code, dim_index, option_pos) LEFT JOIN by_indent i USING (code, dim_index, option_pos)
),
shaped AS (
  SELECT *, max(depth) OVER (PARTITION BY code, dim_index) AS deepest,
         count(DISTINCT depth) OVER (PARTITION BY code, dim_index) AS n_depths
  FROM depths
)
SELECT code, dim_index, option_pos, indent, depth FROM by_indent
