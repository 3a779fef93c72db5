WITH cells AS (
    SELECT 'sold' AS kind, * FROM (SELECT COLUMNS(*)::VARCHAR FROM sold_history)
        UNPIVOT (cell FOR field_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'listing', * FROM (SELECT COLUMNS(*)::VARCHAR FROM listing_history)
        UNPIVOT (cell FOR field_name IN (COLUMNS(*)))
),
fields AS (
    SELECT 'sold' AS kind, column_name AS field_name, (SELECT count(*) FROM sold_history) AS row_count
    FROM (DESCRIBE sold_history)
    UNION ALL
    SELECT 'listing', column_name, (SELECT count(*) FROM listing_history) FROM (DESCRIBE listing_history)
)
SELECT kind, field_name, row_count, row_count - count(cell) AS null_count,
    count(*) FILTER (cell IN {{missing_tokens}}) AS token_count,
    (null_count + token_count) / nullif(row_count, 0) AS missing_share
FROM fields LEFT JOIN cells USING (kind, field_name)
WHERE field_name NOT IN ('extract_month', 'extracted_at')
GROUP BY kind, field_name, row_count
