WITH {{monthly}}
SELECT listingkey, closedate, closeprice, strftime(closedate, '%Y-%m') AS year_month, rate_30yr_fixed,
    CASE WHEN {{is_valid}} THEN 'clean' ELSE 'quarantine' END AS destination
FROM sold_history LEFT JOIN monthly ON rate_month = strftime(closedate, '%Y-%m')
WHERE propertytype = 'Residential'
