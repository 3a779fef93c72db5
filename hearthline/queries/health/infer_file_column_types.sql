WITH {{files}},
typed AS (
    SELECT field AS field_name, count(cell) AS given,
        CASE given WHEN 0 THEN 'empty' WHEN count(as_boolean) THEN 'boolean'
            WHEN count(*) FILTER (regexp_full_match(cell, ' *[+-]?[0-9]+ *')) THEN 'integer'
            WHEN count(as_number) THEN 'double' ELSE 'string' END AS inferred_type
    FROM header_fields LEFT JOIN file_cells USING (file_name, kind, field)
    WHERE kind = 'sold' GROUP BY file_name, field
)
SELECT field_name, inferred_type, count(*) AS file_count, sum(given)::BIGINT AS value_count
FROM typed GROUP BY ALL
