-- Observation rows of every landed response body that parses as a whole.
WITH lines AS (
  SELECT code, slice_id, fetched_at, body, string_split(body, chr(10)) AS ls FROM responses
),
exploded AS (
  SELECT code, slice_id, fetched_at, body, len(string_split(ls[1], ',')) AS n_header, i, ls[i] AS line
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
parsing AS (SELECT code, slice_id, fetched_at, body FROM checked GROUP BY ALL HAVING bool_and(good))
SELECT c.code, c.slice_id, c.fetched_at,
       CAST(row_number() OVER (PARTITION BY c.code, c.slice_id, c.fetched_at, c.body ORDER BY c.i) AS INTEGER) AS line_no,
       c.fields[1:len(c.fields) - 1] AS labels,
       CAST(regexp_replace(c.fields[len(c.fields)], '^\s+|\s+$', '', 'g') AS DOUBLE) AS value
FROM checked c SEMI JOIN parsing p ON p.code = c.code AND p.slice_id = c.slice_id AND p.fetched_at = c.fetched_at AND p.body = c.body
