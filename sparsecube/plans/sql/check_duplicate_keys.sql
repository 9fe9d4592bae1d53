-- Per indicator: rows beyond the first for each whole label array.
WITH keys AS (SELECT code, labels, count(*) AS n FROM obs_cells GROUP BY code, labels)
SELECT code, sum(n) AS n_rows, sum(n - 1) AS duplicates FROM keys GROUP BY code
