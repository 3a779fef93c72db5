WITH {{feed}}
SELECT listingkey, originallistprice, closedate, latitude, longitude, unparsedaddress, propertytype,
    livingarea, listprice, daysonmarket, listofficename, countyorparish, mlsstatus, subdivisionname,
    listingcontractdate, newconstructionyn
FROM feed WHERE strftime(listingcontractdate, '%Y-%m') = '2026-04'
