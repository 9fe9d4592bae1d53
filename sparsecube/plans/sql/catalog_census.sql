-- Registry counts per family, per domain and in all.
WITH r AS (SELECT *, count(*) OVER () AS n_all FROM registry_prev)
SELECT CASE WHEN grouping(family) = 0 THEN 'family' WHEN grouping(domain) = 0 THEN 'domain' ELSE 'all' END AS grouping,
       family, domain, count(*) AS n, 100.0 * count(*) / max(n_all) AS pct,
       count(*) FILTER (WHERE has_siruta) AS with_siruta,
       count(*) FILTER (WHERE total_cells > 100000) AS over_limit,
       count(*) FILTER (WHERE family = 'alt') AS alt,
       count(*) FILTER (WHERE status <> 'ok') AS failed
FROM r GROUP BY GROUPING SETS ((family), (domain), ())
