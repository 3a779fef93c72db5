WITH {{sales}},
used AS (
    SELECT countyorparish, yrmo, date_trunc('month', closedate) AS first_day, price_per_sqft FROM sales
    WHERE countyorparish IS NOT NULL AND yrmo IS NOT NULL AND price_per_sqft IS NOT NULL
),
aged AS (
    SELECT m.countyorparish, m.yrmo, date_diff('month', u.first_day, m.first_day) AS age, price_per_sqft
    FROM (SELECT DISTINCT countyorparish, yrmo, first_day FROM used) m JOIN used u USING (countyorparish)
)
SELECT countyorparish, yrmo, count(*) FILTER (age = 0) AS sale_count,
    avg(price_per_sqft) FILTER (age = 0) AS mean_price_per_sqft,
    avg(price_per_sqft) FILTER (age BETWEEN 0 AND 2) AS rolling_mean,
    mean_price_per_sqft / avg(price_per_sqft) FILTER (age = 1) AS month_ratio,
    mean_price_per_sqft / avg(price_per_sqft) FILTER (age = 12) AS year_ratio
FROM aged GROUP BY countyorparish, yrmo
