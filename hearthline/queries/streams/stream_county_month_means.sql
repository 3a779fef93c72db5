WITH {{sales}}
SELECT countyorparish, strftime(closedate, '%Y-%m') AS yrmo, count(*) AS sale_count,
    avg(closeprice) AS mean_closeprice, avg(closeprice / livingarea) AS mean_price_per_sqft
FROM (SELECT DISTINCT listingkey, countyorparish, closedate, closeprice, livingarea FROM sales)
WHERE countyorparish IS NOT NULL AND closedate IS NOT NULL GROUP BY ALL
