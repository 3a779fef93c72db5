-- Holds for a sale that passes every quality check.
latitude BETWEEN 32 AND 43 AND longitude BETWEEN -125 AND -114
AND NOT coalesce(
    closeprice <= 0 OR livingarea <= 0
    OR daysonmarket < 0 OR bedroomstotal < 0 OR bathroomstotalinteger < 0
    OR listingcontractdate > closedate
    OR purchasecontractdate > closedate
    OR listingcontractdate > purchasecontractdate,
    false
)
