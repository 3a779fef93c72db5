-- The listings on the market in each county at each month's end.
{{lives}},
month_ends AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(listingcontractdate)), max(extracted_at), INTERVAL 1 MONTH
    ))) AS month_end, max(extracted_at)::DATE AS horizon
    FROM listing_history
),
inventory AS (
    SELECT countyorparish, month_end, count(*) AS active_listings,
        avg(month_end - started) AS mean_age_days
    FROM lives JOIN month_ends
        ON started <= month_end AND month_end < coalesce(contracted, deactivated, 'infinity'::DATE)
    WHERE countyorparish IS NOT NULL AND month_end <= horizon GROUP BY ALL
)
