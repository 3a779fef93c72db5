WITH {{files}}
SELECT file_name, d.cell AS cell_text, d.field AS field_name, count(*) AS record_count
FROM file_cells d JOIN file_cells t USING (file_name, kind, line_no)
WHERE t.field = 'propertytype' AND t.cell = 'Residential'
    AND d.field = if(kind = 'sold', 'closedate', 'listingcontractdate')
    AND d.cell IS NOT NULL AND d.as_date IS NULL
GROUP BY ALL
