WITH {{sales}}, {{monthly}},
points AS (
    SELECT countyorparish, rate_30yr_fixed AS x, ln(price_per_sqft) AS y
    FROM sales JOIN monthly ON rate_month = yrmo
    WHERE countyorparish IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
)
SELECT countyorparish, count(*) AS sale_count,
    CASE WHEN least(max(x) - min(x), max(y) - min(y)) > 0.000001 THEN regr_slope(y, x) END AS slope,
    CASE WHEN slope IS NOT NULL THEN corr(y, x) END AS correlation
FROM points GROUP BY countyorparish
