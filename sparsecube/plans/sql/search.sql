-- Catalogue rows holding the word 'a' whose ok registry record reaches county level, in list order.
WITH f AS (
  SELECT l.code, l.name, l.list_pos,
         translate(lower(l.name || ' ' || l.code), 'ăâîșşțţ', 'aaisstt') AS hay, r.levels
  FROM indicator_list l LEFT JOIN (SELECT * FROM registry_prev WHERE status = 'ok') r ON r.code = l.code
)
SELECT code, name, row_number() OVER (ORDER BY list_pos, code) AS pos
FROM f WHERE contains(hay, 'a') AND coalesce(list_contains(levels, 'judet'), false)
