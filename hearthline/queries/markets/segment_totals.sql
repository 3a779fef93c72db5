WITH {{sales}}
SELECT countyorparish, propertysubtype, year, count(*) AS sale_count,
    avg(closeprice) AS mean_closeprice, avg(price_per_sqft) AS mean_price_per_sqft,
    avg(price_ratio) AS mean_price_ratio,
    avg(listing_to_contract_days) AS mean_listing_to_contract_days
FROM (SELECT *, year(closedate)::INT AS year FROM sales)
GROUP BY CUBE (countyorparish, propertysubtype, year)
HAVING count(*) > 0
    AND (grouping(countyorparish) = 1 OR countyorparish IS NOT NULL)
    AND (grouping(propertysubtype) = 1 OR propertysubtype IS NOT NULL)
    AND (grouping(year) = 1 OR year IS NOT NULL)
