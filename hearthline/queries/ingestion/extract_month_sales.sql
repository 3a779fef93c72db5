WITH {{feed}}
SELECT listingkey, poolprivateyn, closedate, closeprice, latitude, longitude, unparsedaddress,
    propertytype, livingarea, daysonmarket, listofficename, countyorparish, mlsstatus,
    subdivisionname, purchasecontractdate, listingcontractdate
FROM feed WHERE mlsstatus = 'Closed' AND strftime(closedate, '%Y-%m') = '2026-02'
