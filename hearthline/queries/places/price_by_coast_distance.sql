WITH {{sales}}
SELECT (floor(coast_miles / 10) * 10)::INT AS band_start_miles, count(*) AS sale_count,
    median(closeprice) AS median_closeprice, median(price_per_sqft) AS median_price_per_sqft
FROM (SELECT *, {{coast_miles}} AS coast_miles FROM sales home) GROUP BY ALL
