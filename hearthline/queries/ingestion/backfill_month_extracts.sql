WITH {{feed}},
filed AS (
    SELECT 'sold' AS kind, closedate AS dated, listingkey, closeprice AS price
    FROM feed WHERE mlsstatus = 'Closed'
    UNION ALL
    SELECT 'listing', listingcontractdate, listingkey, listprice FROM feed
)
SELECT kind, strftime(dated, '%Y-%m') AS extract_month, count(*) AS record_count,
    count(DISTINCT listingkey) AS distinct_keys, sum(price) AS price_sum
FROM filed WHERE dated IS NOT NULL GROUP BY ALL
