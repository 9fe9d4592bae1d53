-- Probe responses against landed cells, per indicator.
WITH lines AS (SELECT code, slice_id, fetched_at, body, string_split(body, chr(10)) AS ls FROM responses),
exploded AS (
  SELECT code, slice_id, fetched_at, body, len(string_split(ls[1], ',')) AS n_header, ls[i] AS line
  FROM (SELECT *, unnest(range(2, len(ls) + 1)) AS i FROM lines)
),
data AS (
  SELECT *, list_transform(string_split(line, ','), lambda f: regexp_replace(f, '^\s+', '')) AS fields
  FROM exploded WHERE line <> ''
),
checked AS (
  SELECT *, len(fields) = n_header
            AND regexp_matches(regexp_replace(fields[len(fields)], '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AS good
  FROM data
),
parsing AS (SELECT code, slice_id, fetched_at, body FROM checked GROUP BY ALL HAVING bool_and(good)),
probe AS (
  SELECT DISTINCT c.code, c.fields[1:len(c.fields) - 1] AS labels,
         CAST(regexp_replace(c.fields[len(c.fields)], '^\s+|\s+$', '', 'g') AS DOUBLE) AS value
  FROM checked c SEMI JOIN parsing p ON p.code = c.code AND p.slice_id = c.slice_id AND p.fetched_at = c.fetched_at AND p.body = c.body
),
cells AS (
  SELECT code, labels,
         CASE WHEN regexp_matches(regexp_replace(value_text, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
              THEN CAST(regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
  FROM obs_cells
  QUALIFY row_number() OVER (PARTITION BY code, slice_id, line_no ORDER BY landed_at DESC) = 1
),
hits AS (
  SELECT c.code, c.labels, count(*) AS n, any_value(c.value) AS cell_value
  FROM cells c SEMI JOIN (SELECT DISTINCT code, labels FROM probe) k ON k.code = c.code AND k.labels = c.labels
  GROUP BY c.code, c.labels
),
matched AS (
  SELECT k.code, k.labels, coalesce(any_value(h.n), 0) AS n,
         bool_or(h.cell_value IS NULL OR k.value <> h.cell_value) AS differs
  FROM probe k LEFT JOIN hits h ON h.code = k.code AND h.labels = k.labels
  GROUP BY k.code, k.labels
)
SELECT code, count(*) AS probed, count(*) FILTER (WHERE n = 0) AS missing, count(*) FILTER (WHERE n > 1) AS repeated,
       count(*) FILTER (WHERE n = 1 AND differs) AS changed,
       count(*) FILTER (WHERE n = 0) + count(*) FILTER (WHERE n > 1) + count(*) FILTER (WHERE n = 1 AND differs) = 0 AS ok
FROM matched GROUP BY code
