WITH {{feed}},
stored AS (
    SELECT extract_month, listingkey, closeprice
    FROM sold_history WHERE extract_month NOT IN ('2026-02', '2023-01')
    UNION ALL
    SELECT '2026-02', listingkey, closeprice
    FROM feed WHERE mlsstatus = 'Closed' AND strftime(closedate, '%Y-%m') = '2026-02'
)
SELECT extract_month, count(*) AS record_count, count(DISTINCT listingkey) AS distinct_keys,
    sum(closeprice) AS price_sum
FROM stored GROUP BY ALL
