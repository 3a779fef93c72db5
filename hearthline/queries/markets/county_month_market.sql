WITH {{sales}}
SELECT countyorparish, yrmo, count(*) AS sale_count, sum(closeprice) AS dollar_volume,
    median(closeprice) AS median_closeprice, median(price_per_sqft) AS median_price_per_sqft,
    median(daysonmarket) AS median_daysonmarket, avg(price_ratio) AS mean_price_ratio,
    avg((price_ratio > 1)::INT) AS above_asking_share
FROM sales WHERE countyorparish IS NOT NULL AND yrmo IS NOT NULL GROUP BY ALL
