WITH {{monthly}}
SELECT listingkey, mlsstatus, listingcontractdate, listprice,
    strftime(listingcontractdate, '%Y-%m') AS year_month, rate_30yr_fixed
FROM listing_history LEFT JOIN monthly ON rate_month = strftime(listingcontractdate, '%Y-%m')
WHERE propertytype = 'Residential'
