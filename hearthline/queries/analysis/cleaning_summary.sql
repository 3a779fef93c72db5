SELECT count(*) AS rows_before, count(*) FILTER ({{is_valid}}) AS rows_after,
    rows_before - rows_after AS rows_removed
FROM sold_history WHERE propertytype = 'Residential'
