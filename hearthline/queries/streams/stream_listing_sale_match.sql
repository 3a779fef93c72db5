SELECT DISTINCT listingkey, l.listingcontractdate, s.closedate,
    (s.closedate - l.listingcontractdate)::INT AS days_to_close
FROM listing_history l JOIN sold_history s USING (listingkey)
WHERE l.propertytype = 'Residential' AND s.propertytype = 'Residential'
    AND days_to_close BETWEEN 0 AND 365
