-- The published catalogue with trimmed, upper-cased codes and 1-based positions.
SELECT upper(regexp_replace(code, '^\s+|\s+$', '', 'g')) AS code, name,
       row_number() OVER (ORDER BY list_pos, upper(regexp_replace(code, '^\s+|\s+$', '', 'g'))) AS catalog_pos
FROM indicator_list
