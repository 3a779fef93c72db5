WITH {{sales}}, {{inventory}},
covered AS (SELECT DISTINCT try_cast(extract_month || '-01' AS DATE) AS first_day FROM sold_history),
closings AS (
    SELECT countyorparish, closedate FROM sales
    WHERE countyorparish IS NOT NULL AND closedate IS NOT NULL
    QUALIFY listingkey IS NULL OR 1 = row_number() OVER (
        PARTITION BY listingkey ORDER BY extracted_at DESC, closedate DESC, countyorparish DESC
    )
)
SELECT i.countyorparish, month_end, active_listings, count(closedate) AS recent_sales,
    count(DISTINCT first_day)::INT AS months_counted,
    active_listings / nullif(recent_sales / months_counted, 0) AS months_of_supply
FROM inventory i
JOIN covered ON date_diff('month', first_day, month_end) BETWEEN 0 AND 2
LEFT JOIN closings c ON c.countyorparish = i.countyorparish AND date_trunc('month', closedate) = first_day
GROUP BY i.countyorparish, month_end, active_listings
HAVING last_day(max(first_day)) = month_end
