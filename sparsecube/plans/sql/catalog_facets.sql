-- The values each search filter accepts, over ok registry records.
WITH ok AS (SELECT * FROM registry_prev WHERE status = 'ok')
SELECT 'level' AS facet, lv AS value, count(DISTINCT code) AS n FROM (SELECT code, unnest(levels) AS lv FROM ok) GROUP BY lv
UNION ALL
SELECT 'domain', domain, count(*) FROM ok GROUP BY domain
UNION ALL
SELECT 'periodicity', p, count(DISTINCT code) FROM (SELECT code, unnest(periodicity) AS p FROM ok) GROUP BY p
UNION ALL
SELECT 'total', 'indicators', count(*) FROM ok
UNION ALL
SELECT 'total', 'domains', count(DISTINCT domain) FROM ok
