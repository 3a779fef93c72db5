WITH {{feed}}
SELECT page_id, strftime(closedate, '%Y-%m') AS extract_month, listingkey, propertytype, closedate,
    closeprice
FROM feed WHERE mlsstatus = 'Closed' AND closedate IS NOT NULL
