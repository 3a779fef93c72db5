WITH {{files}},
declared AS (
    SELECT 'sold' AS kind, column_name AS field FROM (DESCRIBE sold_history)
    UNION ALL SELECT 'listing', column_name FROM (DESCRIBE listing_history)
),
expected AS (FROM declared WHERE field NOT IN ('extract_month', 'extracted_at')),
shapes AS (
    SELECT file_name, kind,
        coalesce((SELECT len(cells) FROM lines l WHERE l.file_name = e.file_name AND line_no = 1), 0)
            AS width,
        (SELECT count(*) FROM header_fields h WHERE h.file_name = e.file_name) AS named,
        (
            SELECT count(*) FROM header_fields h JOIN expected USING (kind, field)
            WHERE h.file_name = e.file_name
        ) AS known,
        (SELECT count(*) FROM expected x WHERE x.kind = e.kind) AS wanted
    FROM extracts e
)
SELECT file_name, kind, width::INT AS header_cells, (width - named)::INT AS repeated_names,
    (wanted - known)::INT AS absent_fields, (named - known)::INT AS extra_fields,
    count(*) FILTER (line_no > 1) AS record_count, count(*) FILTER (len(cells) < width) AS short_records
FROM shapes LEFT JOIN lines USING (file_name, kind) GROUP BY ALL
