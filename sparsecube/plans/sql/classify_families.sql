-- The family of every saved registry record, recomputed from its flags.
WITH r AS (
  SELECT code, family AS saved,
         CASE WHEN status <> 'ok' OR total_cells = 0 THEN 'alt'
              WHEN has_localities THEN 'judet_localitate'
              WHEN len(levels) > 0 AND has_caen THEN 'teritorial_caen'
              WHEN len(levels) > 0 THEN 'teritorial_simplu'
              ELSE 'neteritorial' END AS family
  FROM registry_prev
)
SELECT code, family, family IS DISTINCT FROM saved AS changed FROM r
