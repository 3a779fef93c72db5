WITH {{sales}}
SELECT countyorparish, yrmo, count(*) AS sale_count,
    count(*) FILTER (extracted_at >= '2026-01-01') AS added_count,
    avg(closeprice) AS mean_closeprice, avg(price_per_sqft) AS mean_price_per_sqft
FROM sales WHERE countyorparish IS NOT NULL AND yrmo IS NOT NULL GROUP BY ALL
