WITH {{sales}}, {{monthly}},
supply AS (
    SELECT strftime(listingcontractdate, '%Y-%m') AS year_month, count(DISTINCT listingkey) AS listed
    FROM listing_history WHERE propertytype = 'Residential' GROUP BY ALL
),
demand AS (
    SELECT yrmo AS year_month, count(*) AS sold, median(closeprice) AS median_closeprice
    FROM sales GROUP BY ALL
)
SELECT year_month, coalesce(listed, 0) AS new_listings, coalesce(sold, 0) AS sale_count,
    median_closeprice, rate_30yr_fixed
FROM supply FULL JOIN demand USING (year_month) LEFT JOIN monthly ON rate_month = year_month
WHERE year_month IS NOT NULL AND new_listings + sale_count > 0
