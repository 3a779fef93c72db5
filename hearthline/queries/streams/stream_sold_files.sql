WITH {{files}}
SELECT file_name, count(*) AS record_count,
    count(*) FILTER (propertytype = 'Residential') AS residential_count,
    sum(closeprice) FILTER (propertytype = 'Residential') AS price_sum,
    max(closedate) FILTER (propertytype = 'Residential') AS last_closedate
FROM file_records WHERE kind = 'sold' GROUP BY file_name
