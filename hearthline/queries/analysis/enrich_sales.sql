WITH {{monthly}}
SELECT listingkey, countyorparish, closedate, closeprice,
    strftime(closedate, '%Y-%m') AS year_month, rate_30yr_fixed
FROM sold_history LEFT JOIN monthly ON rate_month = strftime(closedate, '%Y-%m')
WHERE propertytype = 'Residential'
