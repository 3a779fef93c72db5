SELECT 'sold' AS kind, count(*) AS row_count,
    count(*) FILTER (propertytype = 'Residential') AS residential_count
FROM sold_history
UNION ALL
SELECT 'listing', count(*), count(*) FILTER (propertytype = 'Residential') FROM listing_history
