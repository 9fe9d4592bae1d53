-- Seeded sample of 15 ok records by family (seed 42), with per-family quotas.
WITH ok AS (SELECT code, family FROM registry_prev WHERE status = 'ok'),
sizes AS (SELECT family, count(*) AS s, sum(count(*)) OVER () AS t FROM ok GROUP BY family),
quota AS (SELECT family, CAST(least(s, greatest(3, round_even(15.0 * s / t, 0))) AS INTEGER) AS quota FROM sizes),
ranked AS (
  SELECT o.code, o.family, q.quota,
         row_number() OVER (PARTITION BY o.family ORDER BY md5('42:' || o.code), o.code) AS rn
  FROM ok o JOIN quota q ON q.family = o.family
)
SELECT code, family, quota FROM ranked WHERE rn <= quota
