-- Every distinct observed label with the first standalone four-digit number it holds.
WITH l AS (SELECT DISTINCT unnest(labels) AS label FROM obs_cells),
m AS (SELECT label, regexp_extract(label, '(^|[^0-9A-Za-z_\x{00C0}-\x{024F}])([0-9]{4})([^0-9A-Za-z_\x{00C0}-\x{024F}]|$)', 2) AS y FROM l)
SELECT label, CASE WHEN y <> '' THEN CAST(y AS INTEGER) END AS year FROM m
