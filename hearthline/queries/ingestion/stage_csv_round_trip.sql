SELECT listingkey, closedate, closeprice, latitude, longitude, viewyn,
    CASE WHEN propertytype NOT IN {{missing_tokens}} THEN propertytype END AS propertytype,
    CASE WHEN unparsedaddress NOT IN {{missing_tokens}} THEN unparsedaddress END AS unparsedaddress,
    CASE WHEN postalcode NOT IN {{missing_tokens}} THEN postalcode END AS postalcode,
    CASE WHEN listofficename NOT IN {{missing_tokens}} THEN listofficename END AS listofficename,
    CASE WHEN subdivisionname NOT IN {{missing_tokens}} THEN subdivisionname END AS subdivisionname,
    CASE WHEN flooring NOT IN {{missing_tokens}} THEN flooring END AS flooring,
    CASE WHEN lotsizedimensions NOT IN {{missing_tokens}} THEN lotsizedimensions END
        AS lotsizedimensions
FROM sold_history
