WITH {{files}}, {{monthly}},
enriched AS (
    SELECT * FROM file_records
    LEFT JOIN monthly
        ON rate_month = strftime(if(kind = 'sold', closedate, listingcontractdate), '%Y-%m')
    WHERE propertytype = 'Residential'
),
cleaned AS (SELECT * FROM enriched WHERE kind = 'sold' AND {{is_valid}}),
quartiles AS (
    SELECT quantile_cont(closeprice, [0.25, 0.75]) AS p, quantile_cont(livingarea, [0.25, 0.75]) AS a,
        quantile_cont(daysonmarket, [0.25, 0.75]) AS d
    FROM cleaned
),
filtered AS (
    SELECT cleaned.* FROM cleaned, quartiles
    WHERE (
        closeprice BETWEEN p[1] - 1.5 * (p[2] - p[1]) AND p[2] + 1.5 * (p[2] - p[1])
        AND livingarea BETWEEN a[1] - 1.5 * (a[2] - a[1]) AND a[2] + 1.5 * (a[2] - a[1])
        AND daysonmarket BETWEEN d[1] - 1.5 * (d[2] - d[1]) AND d[2] + 1.5 * (d[2] - d[1])
    ) IS NOT FALSE
),
contents AS (
    SELECT kind AS content, closeprice, rate_30yr_fixed FROM enriched
    UNION ALL SELECT 'cleaned', closeprice, rate_30yr_fixed FROM cleaned
    UNION ALL SELECT 'filtered', closeprice, rate_30yr_fixed FROM filtered
)
SELECT stage, count(content) AS row_count,
    count(content) FILTER (rate_30yr_fixed IS NULL) AS rows_without_rate, sum(closeprice) AS price_sum
FROM (
    VALUES ('enriched_sales', 'sold'), ('enriched_listings', 'listing'), ('cleaned', 'cleaned'),
        ('engineered', 'cleaned'), ('flagged', 'cleaned'), ('filtered', 'filtered'),
        ('spatial', 'cleaned')
) stages(stage, holds)
LEFT JOIN contents ON content = holds
GROUP BY stage
