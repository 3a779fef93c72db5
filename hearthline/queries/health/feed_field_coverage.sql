WITH {{feed}},
expected AS (
    SELECT column_name AS field FROM (DESCRIBE sold_history)
    WHERE column_name NOT IN ('extract_month', 'extracted_at')
)
SELECT field AS field_name, field IN (FROM expected) AS is_expected,
    (SELECT count(*) FROM objects) - count(DISTINCT (page_id, record_no)) FILTER (page_id IS NOT NULL)
        AS absent_count,
    count(page_id) - count(cell) AS null_count, count(cell) AS filled_count
FROM (SELECT field, page_id, record_no, cell FROM feed_cells UNION ALL BY NAME FROM expected)
GROUP BY field
