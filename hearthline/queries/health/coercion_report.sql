WITH {{files}},
counts AS (
    SELECT field, count(cell) AS given,
        if(field LIKE '%date', count(as_date), count(as_number)) AS parsed
    FROM (
        SELECT unnest([
            'closedate', 'purchasecontractdate', 'listingcontractdate', 'contractstatuschangedate',
            'closeprice', 'livingarea', 'daysonmarket', 'bedroomstotal', 'bathroomstotalinteger'
        ]) AS field
    )
    LEFT JOIN (FROM file_cells WHERE kind = 'sold') USING (field) GROUP BY field
)
SELECT field AS field_name,
    (SELECT count(*) FROM lines WHERE kind = 'sold' AND line_no > 1) - given AS missing_count,
    parsed AS parsed_count, given - parsed AS unreadable_count
FROM counts
