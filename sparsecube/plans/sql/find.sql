-- Catalogue rows whose folded name and code hold the word 'populatia', in list order.
WITH f AS (
  SELECT code, name, list_pos,
         translate(lower(name || ' ' || code), 'ăâîșşțţ', 'aaisstt') AS hay
  FROM indicator_list
)
SELECT code, name, row_number() OVER (ORDER BY list_pos, code) AS pos
FROM f WHERE contains(hay, 'populatia')
