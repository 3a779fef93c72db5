WITH {{files}}
SELECT file_name, listingkey, poolprivateyn, closedate, closeprice, latitude, longitude,
    unparsedaddress, propertytype, livingarea, listofficename, countyorparish, subdivisionname,
    listingcontractdate, lotsizedimensions, originatingsystemsubname
FROM file_records WHERE kind = 'sold'
