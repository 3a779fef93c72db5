WITH {{files}}
SELECT file_name, listingkey, listingcontractdate, purchasecontractdate, closedate,
    contractstatuschangedate, closeprice, originallistprice, livingarea, daysonmarket,
    bedroomstotal, bathroomstotalinteger, latitude, longitude
FROM file_records WHERE kind = 'sold' AND propertytype = 'Residential' AND {{is_valid}}
