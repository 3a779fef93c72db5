WITH {{screened}}
SELECT count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
    rows_before - rows_after AS rows_removed,
    round_even(rows_removed / nullif(rows_before, 0) * 100 * 100, 0) / 100 AS percent_removed
FROM screened
