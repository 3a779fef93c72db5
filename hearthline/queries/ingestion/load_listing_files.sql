WITH {{files}}
SELECT file_name, listingkey, closedate, latitude, longitude, unparsedaddress, propertytype,
    livingarea, listprice, daysonmarket, countyorparish, mlsstatus, subdivisionname,
    listingcontractdate, lotsizedimensions, newconstructionyn
FROM file_records WHERE kind = 'listing'
