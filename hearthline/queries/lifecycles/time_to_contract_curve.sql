WITH {{lives}},
durations AS (
    SELECT year(started)::INT AS listing_year, contracted,
        (coalesce(contracted, deactivated, last_seen) - started)::INT AS duration_days
    FROM lives WHERE duration_days >= 0
),
steps AS (
    SELECT listing_year, duration_days, (
        SELECT count(*) FROM durations d
        WHERE d.listing_year = e.listing_year AND d.duration_days >= e.duration_days
    ) AS at_risk, count(*) AS contract_count
    FROM durations e WHERE contracted IS NOT NULL GROUP BY listing_year, duration_days
)
SELECT *,
    product(1 - contract_count / at_risk) OVER (PARTITION BY listing_year ORDER BY duration_days)
        AS waiting_share
FROM steps
