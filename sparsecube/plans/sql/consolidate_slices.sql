-- Every landed row, typed, without de-duplication.
SELECT code, slice_id, line_no, labels,
       CASE WHEN regexp_matches(regexp_replace(value_text, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
            THEN CAST(regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value,
       landed_at
FROM obs_cells
