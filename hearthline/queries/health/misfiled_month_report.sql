SELECT kind, extract_month, count(*) AS row_count, count(*) - count(dated) AS undated_count,
    count(*) FILTER (strftime(dated, '%Y-%m') != extract_month) AS misfiled_count,
    max(12 * (year(extracted_at) - year(dated)) + month(extracted_at) - month(dated))::INT
        AS max_delay_months
FROM (
    SELECT 'sold' AS kind, extract_month, extracted_at, closedate AS dated FROM sold_history
    UNION ALL
    SELECT 'listing', extract_month, extracted_at, listingcontractdate FROM listing_history
)
GROUP BY ALL
