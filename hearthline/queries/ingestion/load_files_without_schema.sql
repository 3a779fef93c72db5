WITH {{files}},
cells AS (
    SELECT *, CASE WHEN regexp_full_match(cell, ' *[+-]?[0-9]+ *') THEN try_cast(cell AS BIGINT) END
        AS as_integer
    FROM header_fields LEFT JOIN file_cells USING (file_name, kind, field)
),
sizes AS (SELECT kind, count(*) FILTER (line_no > 1) AS row_count FROM lines GROUP BY kind)
SELECT kind, field AS field_name,
    CASE count(cell) WHEN 0 THEN 'empty' WHEN count(as_boolean) THEN 'boolean'
        WHEN count(as_integer) THEN 'integer' WHEN count(as_number) THEN 'double'
        ELSE 'string' END AS inferred_type,
    row_count, count(cell) AS value_count,
    CASE inferred_type WHEN 'boolean' THEN count(DISTINCT as_boolean)
        WHEN 'integer' THEN count(DISTINCT as_integer) WHEN 'double' THEN count(DISTINCT as_number)
        ELSE count(DISTINCT cell) END AS distinct_count,
    CASE WHEN inferred_type IN ('integer', 'double') THEN min(as_number) END AS min_number,
    CASE WHEN inferred_type IN ('integer', 'double') THEN max(as_number) END AS max_number
FROM cells JOIN sizes USING (kind) GROUP BY kind, field, row_count
