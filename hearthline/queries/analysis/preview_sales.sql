SELECT (row_number() OVER (ORDER BY listingkey, closedate, closeprice, latitude, longitude))::INT
        AS row_no,
    listingkey, closedate, closeprice, latitude, longitude
FROM sold_history WHERE propertytype = 'Residential' QUALIFY row_no <= 5
