WITH {{monthly}},
records AS (
    SELECT 'sold' AS kind, propertytype, strftime(closedate, '%Y-%m') AS own_month FROM sold_history
    UNION ALL
    SELECT 'listing', propertytype, strftime(listingcontractdate, '%Y-%m') FROM listing_history
)
SELECT kind, count(propertytype) AS row_count,
    count(propertytype) FILTER (rate_30yr_fixed IS NULL) AS unmatched_count,
    count(propertytype) FILTER (own_month IS NULL) AS undated_count,
    count(DISTINCT own_month) FILTER (rate_30yr_fixed IS NULL) AS unmatched_months
FROM (SELECT unnest(['sold', 'listing']) AS kind)
LEFT JOIN (FROM records WHERE propertytype = 'Residential') USING (kind)
LEFT JOIN monthly ON rate_month = own_month
GROUP BY kind
