WITH {{lives}},
waits AS (
    SELECT started, (
        SELECT min(closedate) FROM sold_history s
        WHERE s.listingkey = lives.listingkey AND closedate >= started
    ) - started AS wait
    FROM lives WHERE started IS NOT NULL
)
SELECT strftime(started, '%Y-%m') AS year_month, count(*) AS listing_count, count(wait) AS closed_count,
    count(*) FILTER (wait <= 90) AS closed_in_90_days, closed_count / listing_count AS closed_share,
    median(wait::DOUBLE) AS median_days_to_close
FROM waits GROUP BY year_month
