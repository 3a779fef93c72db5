-- The residential sales with their quality flags.
flagged AS (
    SELECT *,
        coalesce(
            closeprice <= 0 OR livingarea <= 0
            OR daysonmarket < 0 OR bedroomstotal < 0 OR bathroomstotalinteger < 0, false
        ) AS invalid_numeric_flag,
        coalesce(listingcontractdate > closedate, false) AS listing_after_close_flag,
        coalesce(purchasecontractdate > closedate, false) AS purchase_after_close_flag,
        coalesce(listingcontractdate > purchasecontractdate, false) AS negative_timeline_flag,
        latitude IS NULL OR longitude IS NULL AS missing_coord_flag,
        coalesce(latitude = 0 OR longitude = 0, false) AS zero_coord_flag,
        coalesce(longitude > 0, false) AS positive_lon_flag,
        coalesce(
            latitude < 32 OR latitude > 43 OR longitude < -125 OR longitude > -114, false
        ) AS out_of_state_flag
    FROM sold_history WHERE propertytype = 'Residential'
)
